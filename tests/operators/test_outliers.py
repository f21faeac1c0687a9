import math
import statistics

from tallyhouse.operators.outliers import (
    TrimRule,
    compute_box_plot_stats,
    flag_outliers,
    percentile_trim,
)
from tests.comparison import assert_rows


def test_percentile_trim_excludes_both_bounds(spark):
    df = spark.createDataFrame([(float(x),) for x in range(101)], "x double")
    trimmed_df = percentile_trim(df, [TrimRule("x", upper_pct=99, lower_pct=1)])
    assert_rows(trimmed_df, [(float(x),) for x in range(2, 99)])


def test_percentile_trim_applies_keep_null_per_rule(spark):
    rows = [(1.0, 1), (2.0, None), (None, 1), (-math.inf, 1), (3.0, 2), (4.0, 1)]
    rules = [TrimRule("x", 99, keep_null=False), TrimRule("y", 99, discrete=True)]
    trimmed_df = percentile_trim(spark.createDataFrame(rows, "x double, y int"), rules)
    assert_rows(trimmed_df, [(1.0, 1), (2.0, None)])


def test_flags_only_values_strictly_outside_group_iqr_fences(spark):
    groups = {
        "on the fences": [-1.0, 2.0, 3.0, 4.0, 7.0],
        None: [-1.1, 2.0, 3.0, 4.0, 7.1],
        "no spread": [5.0, 5.0, 5.0, 5.0, 6.0],
        "alone": [1e9, None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    flagged_df = flag_outliers(
        spark.createDataFrame(rows, "name string, x double"), "x", ["name"]
    )
    outliers = [(None, -1.1), (None, 7.1), ("no spread", 6.0)]
    assert_rows(
        flagged_df.select("name", "x", "is_outlier"),
        [(*r, r in outliers) for r in rows],
    )


def test_whiskers_end_at_most_extreme_values_inside_fences(spark):
    values = [1.0, 2.0, 3.0, 4.0, 100.0]
    rows = [("a", value) for value in values] + [
        ("a", None),
        ("one", 8.0),
        ("none", None),
    ]
    assert_rows(
        compute_box_plot_stats(
            spark.createDataFrame(rows, "name string, x double"), "x", ["name"]
        ),
        [
            (
                "a",
                5,
                22.0,
                statistics.stdev(values),
                1.0,
                2.0,
                3.0,
                4.0,
                100.0,
                1.0,
                4.0,
                1,
            ),
            ("one", 1, 8.0, None, *[8.0] * 7, 0),
            ("none", 0, *[None] * 9, 0),
        ],
    )
