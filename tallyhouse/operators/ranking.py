"""Top-k, ranking and running sums for tables too large to sort in a single task.

An unpartitioned window would move every row to one task. These operators instead sort rows into
range partitions in parallel, then offset each partition by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.scratch import materialize


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``k`` rows with their rank in a leading ``place`` column.

    End ``order_by`` with a unique key to break ties. Each task keeps its local top ``k``, and only
    the final ``k`` rows are numbered.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1; ``order_by`` must end with a unique key."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    partition_stats = sorted_df.groupBy("_slice").agg(
        count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (last_position - col("last_serial")).alias("_shift")
    )
    return _apply_partition_offsets(sorted_df, offsets, col("_serial"), output_col)


def with_running_sum(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``value_col``; ``order_by`` must end with a unique key."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    totals = sorted_df.groupBy("_slice").agg(sum_or_zero(value_col).alias("total"))
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", zeroifnull(F.sum("total").over(preceding)).alias("_shift")
    )
    local_sum = F.sum(zeroifnull(value_col)).over(
        Window.partitionBy("_slice").orderBy("_serial")
    )
    return _apply_partition_offsets(sorted_df, offsets, local_sum, output_col)


def with_dense_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global dense rank by ``value_col``, descending with nulls last.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    value_counts = df.groupBy(value_col).agg(count("*").alias("_rows"))
    ranks = with_row_number(value_counts, [desc(value_col)], output_col)
    return join_group_stats(df, ranks, [value_col], group_size="_rows").drop("_rows")


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort ``df``, adding a partition ID (``_slice``) and a per-partition sequence (``_serial``).

    The result is materialized because sorting again could produce different partition boundaries.
    """
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(df.orderBy(*order_by).withColumns(id_cols), "sorted")


def _apply_partition_offsets(
    sorted_df: DataFrame, offsets: DataFrame, local_value: Column, output_col: str
) -> DataFrame:
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    joined = sorted_df.join(broadcast(offsets), "_slice")
    return joined.withColumn(output_col, local_value + col("_shift")).drop(
        "_slice", "_serial", "_shift"
    )
