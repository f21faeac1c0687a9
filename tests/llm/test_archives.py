import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.archive_reader import (
    list_archives,
    locate_records,
    read_archives,
    read_records,
    resolve_revisits,
)
from tallyhouse.llm.archive_writer import write_archives
from tallyhouse.llm.warc_records import payload_digest
from tallyhouse.llm.zip_directory import list_members
from tests.comparison import assert_rows
from tests.llm.corpus import make_df, make_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(
    payload: bytes, record_type: str = "response", digest: str | None = None
) -> bytes:
    """Build a synthetic WARC record in the style of a third-party crawler."""
    block = b"HTTP/1.0 200 OK\r\nServer: folded\r\n  line\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Type: application/http\r\n"
        f"WARC-Payload-Digest: {digest or payload_digest(payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def build_index(filename: str, records: list[bytes]) -> bytes:
    offset, lines = 0, ["!meta 0 {}\n"]
    for record_bytes in records:
        entry = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record_bytes)),
        }
        lines.append(f"com,example)/ 20200101000000 {json.dumps(entry)}\n")
        offset += len(record_bytes)
    return "".join(lines).encode()


def write_zip(
    target, stored: dict, deflated: dict | None = None, comment: bytes = b""
) -> None:
    with zipfile.ZipFile(target, "w") as package:
        package.comment = comment
        for name, content in stored.items():
            package.writestr(name, content)
        for name, content in (deflated or {}).items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED)


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 100, 0])
def test_list_members_reads_standard_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"a": b"PK\5\6" * 99, "é/b": b"", "c": b"third"}
    buffer = io.BytesIO()
    write_zip(buffer, contents, comment=b"PK\5\6 in a comment is no directory")
    data = buffer.getvalue()
    assert (b"PK\6\6" in data) == (zip64_from <= 100)
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.offset : m.offset + m.size] for m in members} == contents


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    large_html = make_text(400_000, "large")
    rows = [
        (5, "http://example.com/a b\r\nX: é", edge_case_html),
        (2, None, edge_case_html),
        (None, "", edge_case_html),
        (3, "u", None),
        (4, "u", ""),
        (6, "u", large_html),
        (6, "u", large_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "digest", "payload", "original"
    )
    manifest = write_archives(
        pages_df.coalesce(1), str(tmp_path), package_bytes=1000
    ).collect()
    assert len(manifest) > 1 and sum(package.records for package in manifest) == len(
        rows
    )
    for package in manifest:
        assert zipfile.ZipFile(tmp_path / package.name).testzip() is None

    records_df = read_archives(spark, str(tmp_path)).selectExpr(
        "*", "bigint(headers['page-id']) id"
    )
    result_df = resolve_revisits(records_df, "id", "payload").selectExpr(
        "id",
        "url",
        "record_type",
        "original.id",
        "string(nvl(original.payload, payload))",
        "error",
    )
    assert_rows(
        result_df,
        [
            (
                5,
                "http://example.com/a%20b%0D%0AX:%20%C3%A9",
                "revisit",
                2,
                edge_case_html,
                None,
            ),
            (2, "about:blank", "response", None, edge_case_html, None),
            (None, "about:blank", "revisit", 2, edge_case_html, None),
            (3, "u", "response", None, "", None),
            (4, "u", "revisit", 3, "", None),
            *[(6, "u", "response", None, large_html, None)] * 2,
        ],
    )


def test_reads_only_selected_byte_ranges_of_packages_in_manifest(spark, tmp_path):
    rows = [(page_id, f"http://example.com/{page_id}", "same") for page_id in range(50)]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).coalesce(1)
    package = (
        tmp_path
        / write_archives(pages_df, str(tmp_path), min_revisit_bytes=5).first().name
    )
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(package.read_bytes())
    locations_df = locate_records(list_archives(spark, str(tmp_path)))
    [location] = locations_df.filter("url = 'http://example.com/7'").collect()

    record_bytes = package.read_bytes()[
        location.offset : location.offset + location.length
    ]
    package.write_bytes(bytes(location.offset) + record_bytes)
    [actual] = read_records(
        spark.createDataFrame([location], locations_df.schema)
    ).collect()
    assert (actual.record_type, actual.payload) == ("response", b"same")
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(tmp_path))


def test_reads_third_party_packages_with_and_without_indexes(spark, tmp_path):
    def make_records(name):
        return [record(f"{name} {i}".encode() * 3000) for i in range(3)]

    def make_gzipped_records(name):
        return [gzip.compress(record_bytes) for record_bytes in make_records(name)]

    write_zip(
        tmp_path / "one one.wacz",
        {
            "archive/a.warc.gz": b"".join(make_gzipped_records("a")),
            "archive/b.warc": b"".join(make_records("b")),
            "indexes/a.cdx.gz": gzip.compress(
                build_index("a.warc.gz", make_gzipped_records("a"))
            ),
        },
        {"indexes/b.cdxj": build_index("archive/b.warc", make_records("b"))},
    )
    unindexed = {
        "c.warc.gz": b"".join(make_gzipped_records("c")),
        "d.warc": b"".join(make_records("d")),
    }
    write_zip(tmp_path / "two.zip", unindexed | {"empty.warc": b""})
    expected = [
        (f"{name} {n}" * 3000, "folded line") for name in "abcd" for n in range(3)
    ]
    for use_indexes in (True, False):
        locations_df = locate_records(list_archives(spark, str(tmp_path)), use_indexes)
        records_df = read_records(locations_df, split_bytes=100)
        assert_rows(
            records_df.selectExpr("string(payload)", "http_headers.server"), expected
        )


def test_reports_corruption_without_losing_valid_records(spark, tmp_path):
    # Deliberately corrupted for the test.
    records = [
        gzip.compress(record(b"sound")),
        gzip.compress(record(b"forged", digest=payload_digest(b"true"))),
        gzip.compress(record(b"cut short"))[:-20],
        gzip.compress(record(b"also sound")),
    ]
    index = b"not an index line\n" + build_index(
        "a.warc.gz", [*records, b"beyond the end"]
    )
    stored = {"a.warc.gz": b"".join(records), "index.cdxj": index}
    write_zip(
        tmp_path / "damaged.wacz", stored, {"deflated.warc": record(b"unreachable")}
    )
    (tmp_path / "truncated.wacz").write_bytes(
        (tmp_path / "damaged.wacz").read_bytes()[:-9]
    )
    results = read_archives(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in results if not row.error) == [
        b"also sound",
        b"sound",
    ]
    errors = [row.error for row in results if row.error]
    causes = [
        "digest",
        "decompressed",
        "JSON",
        "outside",
        "as a whole",
        "no central directory",
    ]
    assert [sum(cause in error for error in errors) for cause in causes] == [1] * len(
        errors
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    )
    assert read_archives(spark, str(tmp_path)).collect() == []
