from datetime import datetime

from tallyhouse.functions import parsing
from tests.comparison import assert_maps

# The malformed strings in this module are synthetic test data.


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"1.5": 1.5, " -0.25  ": -0.25, "+7": 7.0, "007": 7.0}
    invalid = [
        "tbd",
        "",
        " ",
        "1e3",
        ".5",
        "5.",
        "1,5",
        "\t1",
        "1\n",
        "NaN",
        "1d",
        "9" * 400,
        None,
    ]
    assert_maps(spark, parsing.parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_grouped_number_accepts_any_group_length(spark):
    cases = {
        " 9,00,00,000 ": 9e7,
        "1,234.5": 1234.5,
        " - ": None,
        ",": None,
        ", 5": None,
    }
    assert_maps(spark, parsing.parse_grouped_number, "string", cases)


def test_parse_year_accepts_whole_numbers_up_to_four_digits(spark):
    valid = {"2006.0": 2006, " 1980 ": 1980, "0": 0, "-0.0": 0, "+09999.00": 9999}
    invalid = ["2006.5", "10000", "-1", "unknown", "", None]
    assert_maps(spark, parsing.parse_year, "string", valid | dict.fromkeys(invalid))


def test_parse_day_accepts_only_valid_iso_dates_in_range(spark):
    valid = {
        day: datetime.fromisoformat(day)
        for day in ("2012-02-29", "1678-01-01", "2261-12-31")
    }
    invalid = [
        "2013-02-29",
        "1677-12-31",
        "2262-01-01",
        "2012-2-9",
        " 2012-02-09",
        "2012-02-09T10:00",
    ]
    assert_maps(
        spark,
        parsing.parse_day,
        "string",
        valid | dict.fromkeys([*invalid, "n/a", None]),
    )


def test_parse_price_returns_single_value_or_range_midpoint(spark):
    cases = {
        "Средний счёт: 450–600 ₽": 525.0,
        "от 1\N{NO-BREAK SPACE}500 ₽": 1500.0,
        "1 000-2\N{NARROW NO-BREAK SPACE}001": 1500.5,
        "100, 200 или 300": None,
        "по запросу": None,
        None: None,
    }
    assert_maps(spark, parsing.parse_price, "string", cases)
