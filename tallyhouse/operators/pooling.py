"""Limit the number of partial sketches that a single task has to merge."""

from pyspark.sql import DataFrame

_MAX_PARTIAL_SKETCHES = 10_000


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a bounded number of partitions, without a shuffle.

    Each input partition sends a partial sketch per group to the task that merges that group.
    Each sketch is small, but a very large table can have a million partitions.
    """
    return df.coalesce(_MAX_PARTIAL_SKETCHES)
