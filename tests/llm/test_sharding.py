from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit, nullif

from tallyhouse.llm.sharding import (
    hilbert_index,
    shard_bounds,
    assign_shards,
    write_shards,
)
from tests.llm.corpus import make_df, with_conflicting_columns


def assert_contiguous_ranges(rows):
    slots_by_shard = defaultdict(list)
    ordered = sorted((row.shard, row.slot, row.curve_index) for row in rows)
    for shard, slot, _ in ordered:
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(ordered))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, dimensions, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=dimensions)]
    df = make_df(spark, cells, "cell array<int>")
    path = sorted(df.select(hilbert_index(df.cell, dimensions, bits), "cell").collect())
    assert [index for index, _ in path] == list(range(len(cells)))
    for (_, prev), (_, curr) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(prev, curr, strict=True)) == 1


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "pow(1.2, id % 64) AS x", "lpad(id div 64, 2, '0') AS y"
    )
    sharded_df = write_shards(
        assign_shards(grid, ["x", "y"], 16), str(tmp_path / "shards")
    )
    bounds = shard_bounds(sharded_df, ["x", "y"]).collect()
    assert [row.rows for row in bounds] == [256] * 16
    assert sum(row.x.min <= 5 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= "40" <= row.y.max for row in bounds) == 4
    assert_contiguous_ranges(sharded_df.collect())


def test_shards_are_balanced_with_nulls_duplicates_and_conflicting_columns(spark):
    rows = [("hot", 1.0)] * 200 + [(None, None), ("a", float("nan")), ("b", None)] * 11
    df = with_conflicting_columns(
        make_df(spark, rows, "source string, amount double"), "shard", "value"
    )
    result = assign_shards(df, ["source", "amount", "a.b"], 7).collect()
    assert sorted(Counter(row.shard for row in result).values()) == [33] * 5 + [34] * 2
    assert {row.value for row in result} == {"extra"}
    assert_contiguous_ranges(result)


def test_shard_weights_deviate_from_mean_by_less_than_max_row_weight(spark):
    df = spark.range(500).withColumn("size", nullif(col("id") * 37 % 101, lit(5)))
    result = assign_shards(df, ["size"], 9, ["id"], weight="size").collect()
    weights = Counter()
    for row in result:
        weights[row.shard] += row.size or 0
    assert all(abs(weights[shard] - weights.total() / 9) < 100 for shard in range(9))
    assert_contiguous_ranges(result)


def test_handles_small_or_empty_input_and_rejects_too_many_dimensions(spark):
    result = assign_shards(spark.range(3), ["id"], 40).collect()
    assert len({row.shard for row in result}) == 3 and {row.slot for row in result} == {
        0
    }
    assert assign_shards(spark.range(0), ["id"], 40).collect() == []
    with pytest.raises(ValueError, match="62 bits"):
        assign_shards(spark.range(3), ["id"] * 9, 40)
