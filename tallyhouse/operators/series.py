"""Compare and scale yearly time series. Each has one row per year, so it is always small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lit,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from tallyhouse.functions.dates import Years
from tallyhouse.functions.numbers import sum_or_zero


def find_growing_keys(
    df: DataFrame,
    key: str,
    year_col: str,
    value_col: str,
    base_year: int,
    end_year: int,
) -> DataFrame:
    """Find the keys whose total was positive in ``base_year`` and higher in ``end_year``.

    Returns ``key``, the two totals as ``before`` and ``after``, and ``growth`` as a fraction.
    """
    before, after = col("before"), col("after")
    return (
        df.filter(col(year_col).isin(base_year, end_year))
        .groupBy(key)
        .agg(
            sum_or_zero(when(col(year_col) == base_year, col(value_col))).alias(
                "before"
            ),
            sum_or_zero(when(col(year_col) == end_year, col(value_col))).alias("after"),
        )
        .filter((before > 0) & (after > before))
        .withColumn("growth", try_divide(after - before, before))
    )


def min_max_scale(value: Column, by: Sequence[str]) -> Column:
    """Scale ``value`` to [0, 1] within its series; null if the series is constant."""
    window = Window.partitionBy(*by)
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    return try_divide(value - min_value, max_value - min_value)


def fit_linear_trend(
    df: DataFrame, key: str, year_col: str, value_col: str
) -> DataFrame:
    """Fit a linear trend per series, and count its non-null ``years`` and increases (``rises``).

    ``slope`` is per year. It and ``r_squared`` are null with fewer than two non-null values.
    """
    preceding = (
        Window.partitionBy(key)
        .orderBy(year_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increased = col(value_col) > last(value_col, ignorenulls=True).over(preceding)
    observed_year = when(col(value_col).isNotNull(), col(year_col))
    return (
        df.select(
            key, value_col, observed_year.alias(year_col), increased.alias("rose")
        )
        .groupBy(key)
        .agg(
            count(value_col).alias("years"),
            count_if("rose").alias("rises"),
            regr_slope(value_col, year_col).alias("slope"),
            regr_r2(value_col, year_col).alias("r_squared"),
        )
    )


def pivot_years(
    df: DataFrame, key: str, year_col: str, value_col: str, years: Years
) -> DataFrame:
    """Pivot to one row per ``key``, with a sum column such as ``y2014`` for each of ``years``.

    Also returns ``other_years``, which includes null years, and ``total``. The schema is fixed by
    ``years``, so no scan is needed to discover pivot values and bad dates cannot add columns.
    """

    def sum_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col(value_col)))

    year_range = range(years.first, years.last + 1)
    return df.groupBy(key).agg(
        *[sum_where(col(year_col) == year).alias(f"y{year}") for year in year_range],
        sum_where(~years.holds(year_col) | col(year_col).isNull()).alias("other_years"),
        sum_or_zero(value_col).alias("total"),
    )


def rising_years(
    df: DataFrame, key: str, year_col: str, value_col: str, end_year: int
) -> DataFrame:
    """Count the consecutive year-over-year increases ending in ``end_year`` for each series."""
    window = Window.partitionBy(key).orderBy(year_col)
    is_consecutive = lag(year_col).over(window) == col(year_col) - 1
    increased = coalesce(
        is_consecutive & (col(value_col) > lag(value_col).over(window)), lit(False)
    )
    streak_length = end_year - F.max(when(~col("rose"), col(year_col)))
    return (
        df.filter(col(year_col) <= end_year)
        .withColumn("rose", increased)
        .groupBy(key)
        .agg(
            when(F.max(year_col) == end_year, streak_length)
            .otherwise(0)
            .alias("rising_years")
        )
    )
