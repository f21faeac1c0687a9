import gzip
from itertools import product

import pytest

from tallyhouse.sources.csv_records import split_records
from tallyhouse.sources.delimited import (
    MALFORMED_RECORD_COLUMN,
    Dialect,
    load_delimited,
    read_source,
)
from tallyhouse.sources.publishing import Publisher
from tests.comparison import assert_rows

# All files in this module, including the malformed ones, are synthetic test data.
HEADER = "id,name,category,address,district,hours,rating,chain,seats"


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that writes each text as a CSV file of source ``name`` and loads them all."""

    def write_and_load(name, *texts, dialect=Dialect(), compress=False):
        source_dir = tmp_path / f"{name}.csv"
        source_dir.mkdir(exist_ok=True)
        for i, text in enumerate(texts):
            content = gzip.compress(text.encode()) if compress else text.encode()
            (source_dir / f"{i}.csv{'.gz' * compress}").write_bytes(content)
        publisher = Publisher(spark, str(tmp_path / "out"))
        loaded_df = load_delimited(
            publisher, str(tmp_path), name, dialect, target="loaded"
        )
        rejects_df = spark.read.parquet(
            str(tmp_path / "out" / f"{name}_rejects.parquet")
        )
        return loaded_df, sorted(
            row[MALFORMED_RECORD_COLUMN] for row in rejects_df.collect()
        )

    return write_and_load


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_quoted_fields(load, ending):
    text = ' a,b "c"\r\nd\ne\rЁ\\ '
    quoted = '"' + text.replace('"', '""') + '"'
    lines = ["id,price,avg_bill", f"1,{quoted}, padded ", ",,", "#2,x,y", ""]
    loaded_df, rejects = load("venue_prices", ending.join(lines))
    assert_rows(
        loaded_df, [("1", text, " padded "), (None, None, None), ("#2", "x", "y")]
    )
    assert rejects == []


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_normalised_name(load, multiline):
    text = "\N{ZERO WIDTH NO-BREAK SPACE}Avg Bill; ID ;note;PRICE\nbill;7;ignored;low\n"
    dialect = Dialect(";", multiline)
    loaded_df, _ = load("venue_prices", text, text, dialect=dialect, compress=True)
    assert loaded_df.columns == ["id", "price", "avg_bill"]
    assert_rows(loaded_df, [("7", "low", "bill")] * 2)


@pytest.mark.parametrize("multiline", [True, False])
def test_quarantines_malformed_records_with_raw_text(load, multiline):
    malformed = ["2,short", "3,n,c,a,d,h,4.5,1,20,extra", "4,n,c,a,d,h,superb,1,20"]
    text = "\n".join([HEADER, "1,n,c,a,d,h,4.5,1,20", *malformed])
    loaded_df, rejects = load("venues", text, dialect=Dialect(multiline=multiline))
    assert_rows(loaded_df, [("1", "n", "c", "a", "d", "h", 4.5, 1, 20.0)])
    assert rejects == malformed


def test_rerun_on_fixed_files_clears_rejects(load):
    assert load("venue_prices", "id,price,avg_bill\n1,x\n")[1] == ["1,x"]
    loaded_df, rejects = load("venue_prices", "id,price,avg_bill\n1,x,y\n")
    assert (loaded_df.count(), rejects) == (1, [])


@pytest.mark.parametrize(
    ("header", "complaint"),
    [("id,price", "lacks"), ("id,price,avg_bill,Avg Bill", "collide"), ("", "lacks")],
)
def test_invalid_header_raises(load, header, complaint):
    with pytest.raises(ValueError, match=complaint):
        load("venue_prices", header)


def test_header_mismatch_between_files_raises(load):
    with pytest.raises(Exception, match="header does not conform"):
        load("venue_prices", "id,price,avg_bill\n1,a,b\n", "id,avg_bill,price\n1,b,a\n")


def test_unsupported_input_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="input format"):
        read_source(Publisher(spark), str(tmp_path), "venue_prices", "xlsx")


@pytest.mark.parametrize("separator", ",;")
@pytest.mark.parametrize("last", ['"quoted, or; so"', "plain"])
def test_unbalanced_quote_rejects_only_affected_line(load, separator, last):
    malformed = [
        separator.join(fields)
        for fields in (("a", '"open', "y"), ("b", '5" disc', "y"))
    ]
    valid_rows = [(str(i), "x", "y") for i in range(1000)]
    header = ("id", "price", "avg_bill")
    lines = [
        header,
        malformed[:1],
        *valid_rows,
        ("z", last, '"two\nlines"'),
        malformed[1:],
    ]
    text = "\n".join(map(separator.join, lines))
    unclosed_text = f"{separator.join(header)}\n{malformed[0]}\n{separator.join('cxy')}"
    loaded_df, rejects = load(
        "venue_prices", text, unclosed_text, dialect=Dialect(separator)
    )
    assert_rows(
        loaded_df, [*valid_rows, ("z", last.strip('"'), "two\nlines"), ("c", "x", "y")]
    )
    assert rejects == [malformed[0], *malformed]


@pytest.mark.parametrize("separator", ",;")
def test_handles_mixed_line_endings_within_and_across_files(load, separator):
    endings = product(["\n", "\r\n"], repeat=2)
    texts = [
        f'id,price,avg_bill{head}1,x,y{body}2,x,"y\r\nz"{body}'
        for head, body in endings
    ]
    texts = [text.replace(",", separator) for text in texts]
    loaded_df, rejects = load("venue_prices", *texts, dialect=Dialect(separator))
    assert_rows(loaded_df, [("1", "x", "y"), ("2", "x", "y\r\nz")] * 4)
    assert rejects == []


def test_quote_left_open_past_size_limit_is_malformed():
    lines = ['1,"a', "2,b", "3,c", 'd"']
    assert list(split_records(lines, ",", 2, 100)) == [("\n".join(lines), True)]
    assert [valid for _, valid in split_records(lines, ",", 2, 5)] == [
        False,
        True,
        True,
        False,
    ]
