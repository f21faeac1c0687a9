"""Hilbert curve sharding over multiple columns, using only DataFrame functions.

Sorting by one column enables data skipping on that column alone. A Hilbert curve segment is
compact in every dimension, so each shard covers a narrow range of all of them, and a filter on any
dimension can prune shards using min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    floor,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tallyhouse.llm.rows import column
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.operators.ranking import with_row_number, with_running_sum
from tallyhouse.sources.tables import write_table


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str] = (),
    weight: str | None = None,
    bits: int = 7,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and zero-based ``slot`` in that shard.

    Each of the ``dimensions``, of any sortable type, is quantised into ``2 ** bits`` buckets by
    exact quantiles, nulls first. Rows are sorted by curve index, then by the dimensions and
    ``tie_breakers``; rows that still tie get adjacent slots in arbitrary order. Shard sizes differ
    by at most one row. Given an integer ``weight`` column (null and negative count as 0), each
    shard's weight instead deviates from the mean by less than the largest row weight. Shard
    boundaries can split a run of equal rows, so a hot key skews neither shards nor tasks.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 63:
        raise ValueError(
            "there must be a shard, and the curve index must have 1 to 62 bits"
        )
    row = col("row")
    row_weight = greatest(row[weight], lit(0)) if weight else lit(1)
    rows = df.select(struct("*").alias("row")).withColumn(
        "amount", row_weight.cast("long")
    )
    row_count, total_weight = rows.agg(count("*"), F.sum("amount")).first()

    point = array(*(_level(rows, row[name], row_count, 2**bits) for name in dimensions))
    indexed = rows.withColumn(
        "curve_index", hilbert_index(point, len(dimensions), bits)
    )
    sort_keys = ["curve_index", *(row[name] for name in (*dimensions, *tie_breakers))]
    # Salt the sort key with the partition id so that even identical rows can spread across tasks.
    indexed = indexed.withColumn("origin", spark_partition_id())
    ranked = with_row_number(indexed, [*sort_keys, "origin"], "position")
    if weight:
        ranked = with_running_sum(ranked, "amount", ["position"], "so_far")
    weight_before = col("so_far" if weight else "position") - col("amount")
    shard_id = call_function(
        "div", weight_before.cast("decimal(28)") * num_shards, lit(total_weight or 1)
    )
    assigned = ranked.withColumn(
        "shard", least(shard_id, lit(num_shards - 1)).cast("int")
    )

    shard_stats = assigned.groupBy("shard").agg(
        F.min("position").alias("first"), count("*").alias("rows")
    )
    sharded = join_group_stats(assigned, shard_stats, ["shard"], group_size="rows")
    sharded = sharded.withColumn("slot", col("position") - col("first"))
    for name in ("curve_index", "shard", "slot"):
        row = row.withField(name, col(name))
    return sharded.select(row.alias("row")).select("row.*")


def _level(df: DataFrame, value: Column, row_count: int, num_buckets: int) -> Column:
    """Map ``value`` to a quantile bucket by its midrank, preserving sort order."""
    value_counts = df.groupBy(value.alias("value")).agg(count("*").alias("rows"))
    ranked = with_running_sum(value_counts, "rows", ["value"], "so_far").filter(
        "value IS NOT NULL"
    )
    bucket = floor((col("so_far") - col("rows") / 2) * num_buckets / max(row_count, 1))
    lower_bounds = sorted(ranked.groupBy(bucket).agg(F.min("value")).collect())

    def binary_search(bounds: list) -> Column:
        if len(bounds) == 1:
            return lit(bounds[0][0])
        mid = len(bounds) // 2
        return when(value >= bounds[mid][1], binary_search(bounds[mid:])).otherwise(
            binary_search(bounds[:mid])
        )

    return binary_search([(0, None), *lower_bounds]).cast("long")


def hilbert_index(point: Column, num_dimensions: int, bits: int) -> Column:
    """Compute the Hilbert index of an array of coordinates below ``2 ** bits`` (Skilling, 2004).

    From the most significant bit down, each coordinate either inverts the first coordinate's lower
    bits or swaps its own with them. Interleaving the resulting bits gives the index's Gray code.
    """
    steps = sequence(lit(0), lit(bits * num_dimensions - 1))

    def axis(step: Column) -> Column:
        return step % num_dimensions

    def bit_position(step: Column) -> Column:
        return bits - 1 - (step / num_dimensions).cast("int")

    def invert_or_swap(coords: Column, step: Column) -> Column:
        low_mask = (
            call_function("shiftleft", lit(1).cast("long"), bit_position(step)) - 1
        )
        should_invert = getbit(coords[axis(step)], bit_position(step)) == 1
        swap_mask = coords[0].bitwiseXOR(coords[axis(step)]).bitwiseAND(low_mask)

        def update_coordinate(coordinate: Column, i: Column) -> Column:
            should_swap = ~should_invert & ((i == 0) | (i == axis(step)))
            xor_mask = (
                when(should_invert & (i == 0), low_mask)
                .when(should_swap, swap_mask)
                .otherwise(0)
            )
            return coordinate.bitwiseXOR(xor_mask)

        return transform(coords, update_coordinate)

    def decode_gray_code(code: Column) -> Column:
        def append_bit(index: Column, step: Column) -> Column:
            return (
                2 * index + (index + getbit(code[axis(step)], bit_position(step))) % 2
            )

        return aggregate(steps, lit(0).cast("long"), append_bit)

    return aggregate(steps, point.cast("array<long>"), invert_or_swap, decode_gray_code)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, in curve order.

    The output is partitioned by shard. A large shard has several files, each covering a contiguous
    segment of the curve.
    """
    return write_table(
        sharded.orderBy("shard", "slot"), path, "shard", mode="errorifexists"
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: ``rows`` and each dimension's ``min`` and ``max``."""

    def min_max_struct(name: str) -> Column:
        value = column(name)
        return struct(F.min(value).alias("min"), F.max(value).alias("max")).alias(name)

    return sharded.groupBy("shard").agg(
        count("*").alias("rows"), *map(min_max_struct, dimensions)
    )
