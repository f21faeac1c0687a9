"""Salted joins for large tables with skewed keys on either side.

Spark only splits a skewed partition if it is large in bytes, which duplicate rows rarely are after
compression, and it never splits the right side of a left join. Salting handles both cases.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.pooling import limit_partitions
from tallyhouse.sources.names import quoted

# Minimum row count for a hot key. Only the most frequent are salted; the rest join as usual.
HOT_ROWS = 10_000
_MOST_SALTED = 100
# Large enough for the sketch to detect any value that accounts for 0.5% of the rows.
_TRACKED_VALUES = 1000


def find_hot_keys(df: DataFrame, key: str) -> set:
    """Find the hot values of ``key``, including null, in one pass without shuffling the rows."""
    top_keys = expr(f"approx_top_k({quoted(key)}, {_MOST_SALTED}, {_TRACKED_VALUES})")
    return {
        value
        for value, count in limit_partitions(df).agg(top_keys).first()[0]
        if count >= HOT_ROWS
    }


def find_hot_keys_from_counts(counts: DataFrame, key: str, rows: str) -> set:
    """Find the hot values of ``key`` from precomputed row counts in the ``rows`` column."""
    hot_key_counts = counts.filter(col(rows) >= HOT_ROWS).orderBy(desc(rows))
    return {row[key] for row in hot_key_counts.take(_MOST_SALTED)}


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    left_hot_keys: Collection = (),
    right_hot_keys: Collection = (),
) -> DataFrame:
    """Run an inner or left :func:`null_safe_join`, salting hot values of the first join key.

    For ``left_hot_keys``, rows of ``df`` are distributed across all salts and the matching rows of
    ``other`` are replicated to each salt. The roles are reversed for ``right_hot_keys``, which must
    occur in ``other``.
    """
    if not left_hot_keys and not right_hot_keys:
        return null_safe_join(df, other, keys, how)
    right_hot_keys = set(right_hot_keys) - set(left_hot_keys)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def is_key_in(values: Collection) -> Column:
        key = col(keys[0])
        return when(key.isNull(), None in values).otherwise(
            key.isin(set(values) - {None})
        )

    def add_salt(
        side: DataFrame, split_keys: Collection, replicated_keys: Collection
    ) -> DataFrame:
        # Hashing the values spreads distinct rows; the partition ID spreads identical rows.
        hash_salt = pmod(xxhash64(spark_partition_id(), "*"), num_salts).cast("int")
        first_salt = when(is_key_in(split_keys), hash_salt).otherwise(0)
        last_salt = when(is_key_in(replicated_keys), num_salts - 1).otherwise(
            col("_salt")
        )
        exploded_salts = explode(sequence("_salt", last_salt))
        return side.withColumn("_salt", first_salt).withColumn("_salt", exploded_salts)

    right = add_salt(other, right_hot_keys, left_hot_keys).withColumn(
        "_matched", lit(True)
    )
    joined = null_safe_join(
        add_salt(df, left_hot_keys, right_hot_keys), right, [*keys, "_salt"], how
    )
    # Drop unmatched replicas: the original row does have matches, but under other salts.
    return joined.filter(col("_matched") | ~is_key_in(right_hot_keys)).drop(
        "_salt", "_matched"
    )
