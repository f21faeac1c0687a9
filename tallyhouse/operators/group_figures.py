"""Joins that enrich rows with per-key data, such as group statistics or lookup values.

The right side of these joins has one row per key, and its materialized size determines the join
strategy. Below the session's broadcast threshold, Spark broadcasts it and avoids a shuffle. Above
the threshold, both sides are shuffled and hot keys are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.salting import (
    salted_join,
    find_hot_keys_from_counts,
    find_hot_keys,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.sizes import fits_broadcast


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    group_size: str | None = None,
) -> DataFrame:
    """Eagerly materialize ``stats`` and join it to ``df`` with a null-safe inner or left join.

    ``group_size`` names the column of ``stats`` that holds each group's row count. If omitted,
    ``df`` is scanned for hot keys when ``stats`` is too large to broadcast.
    """
    return join_materialized_stats(
        df, materialize(stats, "group-figures"), keys, how, group_size
    )


def join_materialized_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    group_size: str | None = None,
) -> DataFrame:
    """Join like :func:`join_group_stats`, for ``stats`` that are already materialized."""
    if fits_broadcast(stats):
        return null_safe_join(df, stats, keys, how)

    # The hash only identifies hot groups by a single column; the join still matches on the keys.
    hashed, stats = (side.withColumn("_group", xxhash64(*keys)) for side in (df, stats))
    if group_size:
        hot_keys = find_hot_keys_from_counts(stats, "_group", group_size)
    else:
        hot_keys = find_hot_keys(hashed, "_group")
    return salted_join(hashed, stats, ["_group", *keys], how, hot_keys).drop("_group")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup``, whose ``key`` must be unique and non-null.

    ``lookup`` should be a selection or aggregation of a materialized table. If that whole table
    is small enough to broadcast, ``lookup`` is not materialized again.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, key, how)
    return join_group_stats(df, lookup, [key], how)
