"""Operators that join aggregates back to rows without processing a whole group in one task.

A window partitioned by a key sorts all rows of that key in one task. These operators join an
aggregate instead, so Spark can broadcast it if it is small and split partitions that are skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of single-row ``totals`` via a scalar subquery; null if it is empty."""
    totals_subquery = totals.select(struct("*")).scalar()
    return (
        df.withColumn("_totals", totals_subquery)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Null-safe keys also force a separate shuffle on both sides, even if ``other`` was just
    grouped by the same keys. Spark needs this plan shape to apply its skew join optimization.
    """
    conflicting_cols = (set(df.columns) & set(other.columns)) - set(keys)
    if conflicting_cols:
        raise ValueError(
            f"both sides of the join have the columns {sorted(conflicting_cols)}"
        )
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(other.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_group_sum(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value_col`` over the row's group, or over all rows, as ``output_col``."""
    sums = df.groupBy(*by).agg(F.sum(value_col).alias(output_col))
    return null_safe_join(df, sums, by) if by else with_totals(df, sums)


def with_share(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``value_col`` as a fraction of its group's sum; null if that sum is 0."""
    summed = with_group_sum(df, value_col, output_col, by)
    return summed.withColumn(output_col, try_divide(value_col, output_col))
