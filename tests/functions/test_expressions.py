import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import desc, lit

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.sketches import distinct_estimate, distinct_sketch
from tests.comparison import assert_maps, assert_rows


def test_finite_returns_null_for_nan_and_infinity(spark):
    cases = {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None}
    assert_maps(spark, numbers.finite, "double", cases)


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = {45.124999999999993: 45.13, -1.005: -1.01, 2.675: 2.68, 45.1249: 45.12}
    assert_maps(spark, lambda x: numbers.round_measure(x, 2), "double", cases)


def test_out_of_range_values_are_clipped_or_set_to_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (10.0,), (11.0,), (None,)], "x double")
    result_df = df.select(
        numbers.clip(df.x, 0.0, 10.0), numbers.null_outside(df.x, 0, 10)
    )
    assert_rows(
        result_df, [(0.0, None), (0.0, 0.0), (10.0, 10.0), (10.0, None), (None, None)]
    )


def test_weighted_mean_ignores_the_weight_of_nulls(spark):
    df = spark.createDataFrame([(1.0, 3), (5.0, 1), (None, 100)], "x double, w long")
    assert_rows(df.agg(numbers.weighted_mean("x", "w")), [(2.0,)])


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE) == spaces - information_separators


def test_strips_only_leading_and_trailing_whitespace(spark):
    cases = {"\t Web  Apps\N{NO-BREAK SPACE}\n": "Web  Apps", " ": "", None: None}
    assert_maps(spark, text.strip_white_space, "string", cases)


def test_contains_phrase_is_case_insensitive(spark):
    cases = {
        "ЕЖЕДНЕВНО!": True,
        "почти ежедневно": True,
        "еже дневно": False,
        None: False,
    }
    assert_maps(spark, lambda x: text.contains_phrase(x, "Ежедневно"), "string", cases)


def test_placeholders_are_recognised_when_padded(spark):
    cases = {" TBD ": True, "  ": True, "N/A": True, "--": False, None: False}
    assert_maps(spark, text.is_placeholder, "string", cases)


def test_period_includes_entire_end_date(spark):
    june = dates.Period(date(2021, 6, 1), date(2021, 6, 30))
    cases = {
        datetime(2021, 6, 30, 23, 59): True,
        datetime(2021, 7, 1): False,
        None: None,
    }
    assert_maps(spark, june.holds, "timestamp_ntz", cases)


def test_ranges_reject_start_after_end():
    with pytest.raises(ValueError):
        dates.Period(date(2021, 6, 2), date(2021, 6, 1))
    with pytest.raises(ValueError):
        dates.Years(2018, 2015)


def test_add_days_rounds_half_to_even_and_returns_null_out_of_range(spark):
    cases = {2.5: date(2019, 1, 2), 3.5: date(2019, 1, 4), -1.0: date(2018, 12, 30)}
    cases |= dict.fromkeys([4e6, -1e6, 1e300, math.nan, None])
    assert_maps(
        spark, lambda x: dates.add_days(lit(date(2018, 12, 31)), x), "double", cases
    )


def test_midpoint_and_days_between_ignore_dst(spark):
    intervals_df = spark.createDataFrame(
        [
            (datetime(2014, 9, 27), datetime(2014, 9, 30)),
            (datetime(2014, 9, 30), datetime(2014, 9, 27, 12)),
            (datetime(1678, 1, 1), None),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows(
        intervals_df.select(dates.midpoint("a", "b"), dates.days_between("a", "b")),
        [(datetime(2014, 9, 28, 12), 3), (datetime(2014, 9, 28, 18), -2), (None, None)],
    )


def test_distinct_estimate_ignores_order_duplicates_and_partitioning(spark):
    ids_df = spark.range(0, 60_000, numPartitions=1)
    variants = [
        ids_df,
        ids_df.sortWithinPartitions(desc("id")),
        ids_df.union(ids_df).repartition(7),
    ]
    estimates = {
        df.agg(distinct_estimate(distinct_sketch("id"))).first()[0] for df in variants
    }
    assert list(estimates) == [pytest.approx(60_000, rel=0.03)]
