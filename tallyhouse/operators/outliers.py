"""Outlier handling with percentile trimming and the interquartile range (IQR) rule."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, try_divide, when

from tallyhouse.functions.numbers import finite, sum_or_zero
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.operators.joins import null_safe_join, with_totals
from tallyhouse.operators.quantiles import column_percentiles, count_values, percentiles
from tallyhouse.sources.scratch import materialize

# Distance from the quartiles to the Tukey fences, in multiples of the IQR.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class TrimRule:
    """Keep rows whose ``column`` lies strictly between two of its own percentiles."""

    column: str
    upper_pct: int
    lower_pct: int | None = None
    discrete: bool = False
    keep_null: bool = True

    @property
    def percents(self) -> list[int]:
        """The upper percentile and, if set, the lower percentile."""
        return [pct for pct in (self.upper_pct, self.lower_pct) if pct is not None]


def percentile_trim(df: DataFrame, rules: Sequence[TrimRule]) -> DataFrame:
    """Return the rows that pass every rule, with all bounds computed on the unfiltered ``df``.

    The bounds are computed eagerly in one scan, collected as one row per column and inlined in
    the filter as literals, so later actions on the result don't recompute them.
    """
    columns = list(dict.fromkeys(rule.column for rule in rules))
    percents = [pct for rule in rules for pct in rule.percents]
    bounds = {
        row["column"]: row
        for row in column_percentiles(df, columns, percents).collect()
    }

    def get_bound(rule: TrimRule, pct: int) -> Column:
        percentile_col = f"p{pct}_discrete" if rule.discrete else f"p{pct}"
        return lit(bounds[rule.column][percentile_col] if bounds else None)

    for rule in rules:
        value = finite(col(rule.column).cast("double"))
        in_bounds = value < get_bound(rule, rule.upper_pct)
        if rule.lower_pct is not None:
            in_bounds &= value > get_bound(rule, rule.lower_pct)
        df = df.filter(in_bounds | value.isNull() if rule.keep_null else in_bounds)
    return df


def fence_columns(
    q1: Column, q3: Column, multiplier: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Build the ``lower_fence`` and ``upper_fence`` columns from the given quartiles."""
    margin = (q3 - q1) * float(multiplier)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def outside_fences(value_col: str) -> Column:
    """Return whether ``value_col`` is strictly outside its row's fences; false for null."""
    in_bounds = col(value_col).between(col("lower_fence"), col("upper_fence"))
    return coalesce(~in_bounds, lit(False))


def flag_outliers(
    df: DataFrame, value_col: str, by: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Add each group's fences and an ``is_outlier`` flag; single-row groups have no outliers.

    ``df`` is read several times, so pass a materialized table.
    """
    quartiles = percentiles(df, value_col, [25, 75], by, rescan=True)
    columns = fence_columns(col("p25"), col("p75"), multiplier) | {"_rows": col("n")}
    fences = quartiles.withColumns(columns).select(*by, *columns)
    joined = join_group_stats(df, fences, by, group_size="_rows").drop("_rows")
    return joined.withColumn("is_outlier", outside_fences(value_col))


def compute_box_plot_stats(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute summary and box plot statistics for a column.

    Returns one row per group: ``n``, ``mean``, the sample ``std``, ``min``, ``q1``, ``median``,
    ``q3``, ``max``, the most extreme values within the fences as ``whisker_low`` and
    ``whisker_high``, and the number of ``outliers`` outside the fences.
    """
    counts = materialize(count_values(df, value_col, by, weight), "values")
    quartiles = percentiles(counts, "value", [25, 50, 75], by, "frequency", rescan=True)
    quartiles = quartiles.withColumns(fence_columns(col("p25"), col("p75")))
    joined = (
        null_safe_join(counts, quartiles, by) if by else with_totals(counts, quartiles)
    )
    frequency = col("frequency")
    mean = try_divide("total", "n")
    observed_value = when(frequency > 0, col("value"))
    is_outlier = outside_fences("value")
    sum_of_squares = F.sum(F.pow(observed_value - mean, 2) * frequency)
    return joined.groupBy(*by).agg(
        sum_or_zero(frequency).alias("n"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(frequency) - 1)).alias("std"),
        F.min(observed_value).alias("min"),
        F.max("p25").alias("q1"),
        F.max("p50").alias("median"),
        F.max("p75").alias("q3"),
        F.max(observed_value).alias("max"),
        F.min(when(~is_outlier, observed_value)).alias("whisker_low"),
        F.max(when(~is_outlier, observed_value)).alias("whisker_high"),
        sum_or_zero(when(is_outlier, frequency)).alias("outliers"),
    )
