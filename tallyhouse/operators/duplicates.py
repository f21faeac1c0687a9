"""Duplicate detection on full rows or key columns. All comparisons are null-safe."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.operators.bloom import MOST_WORDS, bloom_filter_rows
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.names import quoted
from tallyhouse.sources.scratch import materialize

_MAX_LONG = 2**63 - 1
# At this many keys, the largest Bloom filter has a 50% false positive rate.
_MAX_FILTERED_HASHES = 32 * MOST_WORDS


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``, using map-side aggregation."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))


def audit_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact duplicates; three identical rows count as two duplicates.

    Only candidate duplicates are shuffled and compared in full. ``df`` is counted and then read
    twice, so materialize it first if it is expensive to compute or may change between reads.
    """
    row_count = df.count()
    duplicate_count = sum_or_zero(col("copies") - 1)
    counts = count_copies(_find_duplicate_candidates(df, row_count)).agg(
        lit(row_count).cast("long").alias("row_count"),
        (row_count - duplicate_count).alias("distinct_rows"),
        duplicate_count.alias("duplicate_rows"),
        coalesce(F.max("copies"), lit(min(row_count, 1))).alias("largest_group"),
    )
    return counts.withColumn(
        "duplicate_percent", percent("duplicate_rows", "row_count")
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows of :func:`count_copies` that occur more than once.

    Intended for materialized tables that should have no duplicates. Row hashes are shuffled
    instead of full rows. Only rows that share a hash are then compared in full, so collisions
    affect performance but not correctness.
    """
    row_hash = xxhash64(*map(quoted, df.columns))
    duplicate_hashes = (
        df.groupBy(row_hash.alias("_hash")).count().filter(col("count") > 1)
    )
    candidate_hashes = materialize(duplicate_hashes.select("_hash"), "shared-hashes")
    if candidate_hashes.isEmpty():
        return count_copies(df.limit(0))
    counts = count_copies(
        df.join(candidate_hashes, row_hash == col("_hash"), "left_semi")
    )
    return counts.filter(col("copies") > 1)


def find_duplicates_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, along with their ``group_size``."""
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    duplicate_keys = group_sizes.filter(col("group_size") > 1)
    return join_group_stats(df, duplicate_keys, keys, group_size="group_size")


def _find_duplicate_candidates(df: DataFrame, row_count: int) -> DataFrame:
    """Return a superset of the duplicated rows in ``df``, which has ``row_count`` rows.

    Only hashes are shuffled. Collisions can cause false positives but never false negatives.
    """
    # Spark cannot hash maps, and strings that are equal under a collation may hash differently.
    hashable = [
        quoted(name)
        for name, dtype in df.dtypes
        if not re.search("map<|collate", dtype)
    ]
    # A smaller hash range reduces shuffle size. At this range, about sqrt(row_count) rows collide.
    num_buckets = min(int(row_count**1.5) + 1, _MAX_LONG)
    hashed = df.withColumn("_hash", pmod(xxhash64(lit(0), *hashable), lit(num_buckets)))
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    candidate_hashes = materialize(duplicate_hashes.select("_hash"), "shared-hashes")
    # A Bloom filter that passes half the rows or more is not worth broadcasting.
    if candidate_hashes.count() > min(row_count // 4, _MAX_FILTERED_HASHES):
        return df
    return bloom_filter_rows(hashed, candidate_hashes, "_hash").drop("_hash")
