"""Referential integrity checks between tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallyhouse.functions.numbers import percent, sum_or_zero


def audit_foreign_key(foreign_keys: DataFrame, referenced_keys: DataFrame) -> DataFrame:
    """Return a one-row summary of how well ``foreign_keys`` match ``referenced_keys``.

    Both inputs must have a single column. Of the ``row_count`` foreign key rows, ``null_rows``
    have a null key and ``unmatched_rows`` have a non-null key with no match. ``unmatched_keys``
    counts the distinct unmatched keys. The inputs are unioned and aggregated by key instead of
    joined, so hot keys and duplicate referenced keys cause no skew or fan-out.
    """
    key, row_count = col("key"), col("rows")
    key_counts = (
        foreign_keys.select("*", lit(False))
        .union(referenced_keys.select("*", lit(True)))
        .toDF("key", "is_target")
        .groupBy("key")
        .agg(
            count_if(~col("is_target")).alias("rows"),
            bool_or("is_target").alias("found"),
        )
    )
    is_unmatched = key.isNotNull() & ~col("found")
    audit = key_counts.agg(
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(key.isNull(), row_count)).alias("null_rows"),
        sum_or_zero(when(is_unmatched, row_count)).alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_keys"),
    )
    return audit.withColumn("unmatched_percent", percent("unmatched_rows", "row_count"))
