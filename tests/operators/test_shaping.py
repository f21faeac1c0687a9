from pyspark.sql.functions import col, lit

from tallyhouse.operators import binning, reshaping, series
from tallyhouse.operators.segments import SizeLimits, collapse_rare
from tests.comparison import assert_rows


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "x double")


def test_histogram_includes_empty_bins_and_last_bin_is_right_inclusive(spark):
    assert_rows(
        binning.histogram(numbers(spark, 0.0, 0.5, 1.0, 4.0, None), "x", 4),
        [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)],
    )


def test_histogram_has_one_bin_for_constant_input_and_none_for_all_nulls(spark):
    assert_rows(binning.histogram(numbers(spark, 3.0, 3.0), "x", 4), [(1, 3.0, 3.0, 2)])
    assert_rows(binning.histogram(numbers(spark, None), "x", 4), [])


def test_replace_by_bins_assigns_edge_value_to_lower_bin(spark):
    df = numbers(spark, 1.0, 2.2, 2.3, 5.0, None).withColumn("constant", lit(7.0))
    binned = binning.replace_by_bins(df, ["x", "constant"], 10)
    assert_rows(binned, [(1, 1), (3, 1), (4, 1), (10, 1), (None, 1)])


def test_segments_change_exactly_at_size_thresholds(spark):
    sizes = {"a": 34, "b": 35, "c": 120, "d": 121, "mid": 3, "niche": 121}
    df = spark.createDataFrame(
        [(key,) for key, n in sizes.items() for _ in range(n)], "key string"
    )
    expected = {
        "a": "niche",
        "b": "mid",
        "c": "mid",
        "d": "d",
        "mid": "niche",
        "niche": "niche",
    }
    assert_rows(collapse_rare(df, "key", SizeLimits()).distinct(), expected.items())


def test_fill_series_fills_gaps_with_zeros(spark):
    df = spark.createDataFrame(
        [("a", 2, 5.0), (None, 1, 1.0)], "g string, step int, x double"
    )
    assert_rows(
        reshaping.fill_series(df, ["g"], "step", lit([1, 2])),
        [("a", 1, 0.0), ("a", 2, 5.0), (None, 1, 1.0), (None, 2, 0.0)],
    )


def test_unpivot_keeps_nulls_and_skips_string_columns(spark):
    report = spark.createDataFrame(
        [(None, True, "x", 3, None)],
        "id long, open boolean, note string, n int, mean double",
    )
    assert_rows(
        reshaping.unpivot_reports({"r": report, "side": report}, {"r": ["id", "open"]}),
        [("r", "<null>|true", "n", 3.0), ("r", "<null>|true", "mean", None)],
    )


def test_growth_requires_positive_baseline_and_strict_increase(spark):
    history = {
        "up": (2.0, 3.0),
        "flat": (2.0, 2.0),
        "new": (None, 9.0),
        "gone": (1.0, None),
    }
    rows = [
        (key, 2013 + i, x)
        for key, values in history.items()
        for i, x in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "key string, year int, x double")
    assert_rows(
        series.find_growing_keys(df, "key", "year", "x", 2013, 2014),
        [("up", 2.0, 3.0, 0.5)],
    )


def test_min_max_scale_returns_null_for_constant_series(spark):
    rows = [("a", 2.0), ("a", 3.0), ("a", 6.0), ("a", None), ("b", 1.0), ("b", 1.0)]
    df = spark.createDataFrame(rows, "key string, x double")
    scaled = df.select(series.min_max_scale(col("x"), ["key"]))
    assert_rows(scaled, [(0.0,), (0.25,), (1.0,), (None,), (None,), (None,)])


def test_linear_trend_skips_years_with_null_values(spark):
    rows = [("a", 2000, 0.0), ("a", 2001, None), ("a", 2002, 1.0)]
    rows += [("b", 2000, 1.0), ("b", 2001, None)]
    df = spark.createDataFrame(rows, "key string, year int, x double")
    trends = series.fit_linear_trend(df, "key", "year", "x")
    assert_rows(trends, [("a", 2, 1, 0.5, 1.0), ("b", 1, 0, None, None)])
