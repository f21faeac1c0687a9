"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. This module locates the target
ranks with a cumulative count instead. For small inputs, the count runs directly over the values.
Otherwise it runs over coarse log-scale buckets, and only buckets that contain a target rank are
expanded, via fine buckets if they are still too large. Bucket boundaries depend on the double
format rather than the data, so a task never sorts more than about 2^23 rows of a group, regardless
of its size or distribution.

Throughout this module, a row represents ``frequency`` values: either a single ``value`` or a bucket
that starts at it. Its group has ``n`` values, of which ``before`` are smaller.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.numbers import finite
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import is_input_size_within

# Inputs up to this total file size are sorted directly, without bucketing.
SORTABLE_BYTES = 2 * 1024**2

# Buckets per factor of e. There are fewer than 2^20 coarse buckets. Each contains 2^22 fine
# buckets, and each fine bucket contains at most about 2^23 distinct doubles.
_COARSE_CELLS = 2**8
_FINE_CELLS = 2**30
# Offset that makes the logarithm of the smallest double, about -744.4, positive.
_LOG_SHIFT = 746


def count_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the ``frequency`` of each ``value`` of a numeric column per group.

    Null and non-finite values are mapped to 0 with zero frequency, so groups with no finite values
    are preserved. ``weight`` names a column of frequency weights.
    """
    return _sum_frequencies(
        df.select(*by, *_value_frequency_columns(value_col, weight))
    )


def percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    weight: str | None = None,
    rescan: bool = False,
) -> DataFrame:
    """Compute exact percentiles, returning one row per group.

    The columns are ``by``, ``n``, the ``total`` of the values, and two per integer in ``percents``.
    ``p25`` is interpolated at zero-based position 0.25 * (n - 1); ``p25_discrete`` is the
    smallest value with at least 25% of the values at or below it. A group without finite values
    has an ``n`` of 0 and null statistics.

    A large ``df`` is read once and its value counts are materialized. With ``rescan`` it is read
    twice with minimal shuffling, which is cheaper for a materialized table with high cardinality.
    """
    if not percents or any(pct not in range(101) for pct in percents):
        raise ValueError(
            f"percents must be whole numbers from 0 to 100, not {percents!r}"
        )
    percents = sorted({int(pct) for pct in percents})
    rank_filter = " OR ".join(
        [
            "n = 0",
            *[
                _contains_rank_sql(rank)
                for pct in percents
                for rank in _bounding_ranks_sql(pct)
            ],
        ]
    )

    # Temporarily alias the grouping keys to avoid name collisions with intermediate columns.
    keys = {f"key{i}": name for i, name in enumerate(by)}
    values = df.select(
        *[col(keys[key]).alias(key) for key in keys],
        *_value_frequency_columns(value_col, weight),
    )
    if not rescan and not _is_sortable(values):
        values = materialize(_sum_frequencies(values), "values")
    if _is_sortable(values):
        ranked = _with_cumulative_counts(
            _sum_frequencies(values), list(keys), "value * frequency"
        )
    else:
        ranked = _narrow_to_target_ranks(values, list(keys), rank_filter)

    agg_exprs = [expr for pct in percents for expr in _percentile_aggregates(pct)]
    return (
        ranked.filter(rank_filter)
        .groupBy(*[col(key).alias(name) for key, name in keys.items()], "n")
        .agg(F.expr("max(if(n > 0, total, null)) AS total"), *agg_exprs)
    )


def column_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute percentiles of several columns in one scan, with a row per group and ``column``."""
    id_cols = [*by, weight] if weight else list(by)
    unpivoted = df.unpivot(id_cols, list(columns), "column", "reading")
    return percentiles(unpivoted, "reading", percents, [*by, "column"], weight)


def medians(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the exact ``median_<column>`` for each of ``columns``."""
    median_exprs = [
        F.max(when(col("column") == name, col("p50"))).alias(f"median_{name}")
        for name in columns
    ]
    return (
        column_percentiles(df, columns, [50], by, weight)
        .groupBy(*by)
        .agg(*median_exprs)
    )


def _value_frequency_columns(
    value_col: str, weight: str | None
) -> tuple[Column, Column]:
    value = finite(col(value_col).cast("double"))
    frequency = when(value.isNull(), 0).otherwise(col(weight) if weight else lit(1))
    return coalesce(value, lit(0.0)).alias("value"), frequency.alias("frequency")


def _sum_frequencies(values: DataFrame) -> DataFrame:
    group_cols = [name for name in values.columns if name != "frequency"]
    return values.groupBy(*group_cols).agg(F.sum("frequency").alias("frequency"))


def _is_sortable(values: DataFrame) -> bool:
    return is_input_size_within(values, SORTABLE_BYTES)


def _with_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], amount: str
) -> DataFrame:
    """Add ``n``, ``before`` and the group's ``total`` of the SQL expression ``amount``."""
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "n": F.sum("frequency").over(group_window),
            "total": F.sum(F.expr(amount)).over(group_window),
            "before": F.sum("frequency").over(running_window) - col("frequency"),
        }
    )


def _narrow_to_target_ranks(
    values: DataFrame, keys: Sequence[str], rank_filter: str
) -> DataFrame:
    """Return :func:`_with_cumulative_counts` output for only the values near the target ranks."""
    bucket_aggs = F.min("value").alias("value"), F.sum("frequency").alias("frequency")

    def expand_buckets(
        rows: DataFrame, buckets: DataFrame, bucket_col: str
    ) -> DataFrame:
        """Return the rows in the target buckets, joined with their bucket's statistics."""
        target_buckets = buckets.filter(rank_filter).select(
            *keys, bucket_col, "n", "total", "before"
        )
        bucketed_values = rows.select(*keys, bucket_col, "value", "frequency")
        return join_group_stats(bucketed_values, target_buckets, [*keys, bucket_col])

    def refine_ranks(rows: DataFrame, bucket_col: str) -> DataFrame:
        """Increase ``before`` by the count of smaller values in the same bucket."""
        running_count = F.sum("frequency").over(
            Window.partitionBy(*keys, bucket_col).orderBy("value")
        )
        return rows.withColumn(
            "before", col("before") + running_count - col("frequency")
        )

    values = values.withColumn("coarse", _log_bucket(_COARSE_CELLS))
    coarse = values.groupBy(*keys, "coarse").agg(
        *bucket_aggs, F.expr("sum(value * frequency) AS sum")
    )
    candidates = expand_buckets(
        values, _with_cumulative_counts(coarse, keys, "sum"), "coarse"
    )
    candidates = materialize(_sum_frequencies(candidates), "near-values")
    if _is_sortable(candidates):
        return refine_ranks(candidates, "coarse")

    candidates = candidates.withColumn("fine", _log_bucket(_FINE_CELLS))
    fine = candidates.groupBy(*keys, "coarse", "n", "total", "before", "fine").agg(
        *bucket_aggs
    )
    return refine_ranks(
        expand_buckets(candidates, refine_ranks(fine, "coarse"), "fine"), "fine"
    )


def _log_bucket(buckets_per_e: int) -> Column:
    """Return a log-scale bucket index, non-decreasing in ``value``; zero has its own bucket."""
    magnitude = f"floor((ln(abs(value)) + {_LOG_SHIFT}) * {buckets_per_e})"
    return F.expr(f"coalesce(if(value < 0, -1, 1) * {magnitude}, 0)")


def _contains_rank_sql(rank: str) -> str:
    """Build a SQL predicate that checks whether ``rank`` falls within a row's rank range."""
    return f"(before < {rank} AND {rank} <= before + frequency)"


def _bounding_ranks_sql(pct: int) -> tuple[str, str]:
    """Build SQL for the one-based ranks that bound a percentile, using exact integer arithmetic."""
    return f"{pct} * (n - 1) div 100 + 1", f"({pct} * (n - 1) + 99) div 100 + 1"


def _percentile_aggregates(pct: int) -> tuple[Column, Column]:
    """Build aggregates for the interpolated and discrete percentile of a group's ranked values."""

    def value_at_rank(rank: str) -> str:
        return f"max(if({_contains_rank_sql(rank)}, value, null))"

    lower, upper = map(value_at_rank, _bounding_ranks_sql(pct))
    interpolated = f"{lower} + ({upper} - {lower}) * ({pct} * (n - 1) % 100 / 100)"
    # This rank is always one of the two bounding ranks.
    discrete = value_at_rank(f"greatest(({pct} * n + 99) div 100, 1)")
    return F.expr(f"{interpolated} AS p{pct}"), F.expr(f"{discrete} AS p{pct}_discrete")
