import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    dense_rank,
    desc,
    row_number,
    zeroifnull,
)

from tallyhouse.operators.joins import null_safe_join, with_share, with_totals
from tallyhouse.operators.ranking import (
    top_k,
    with_dense_rank,
    with_row_number,
    with_running_sum,
)
from tests.comparison import assert_rows
from tests.plan_shapes import settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scores(spark):
    """Return scores where a third of the rows tie and a few are null."""
    score_expr = "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 97 != 0 THEN id * 7919 % 401 END AS score"
    return spark.range(3000).selectExpr("id", score_expr)


def test_top_k_returns_exactly_k_rows_when_tied_at_cutoff(spark):
    df = spark.createDataFrame(
        [("c", 5), ("b", 5), ("a", 9), ("d", 1)], "name string, n int"
    )
    assert_rows(top_k(df, 2, [desc("n"), "name"]), [(1, "a", 9), (2, "b", 5)])


def test_row_numbers_across_partitions_match_global_window(spark, scores):
    order = [desc("score"), "id"]
    expected = scores.withColumn(
        "place", row_number().over(Window.orderBy(*order))
    ).collect()
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(with_row_number(scores, order, "place"), expected)


def test_running_sums_across_partitions_match_global_window(spark, scores):
    order = [asc_nulls_first("score"), "id"]
    running_sum = zeroifnull(F.sum("score").over(Window.orderBy(*order)))
    expected = scores.select("*", running_sum).collect()
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(with_running_sum(scores, "score", order, "so_far"), expected)


def test_dense_ranks_across_partitions_match_global_window(spark, scores):
    rank = dense_rank().over(Window.orderBy(desc("score")))
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_rows(
            with_dense_rank(scores, "score", "rank"), scores.select("*", rank).collect()
        )


def test_with_share_groups_null_keys_and_returns_null_for_zero_total(spark):
    df = spark.createDataFrame(
        [(None, 1), (None, 3), ("z", 2), ("z", -2)], "g string, x int"
    )
    assert_rows(
        with_share(df, "x", "share", ["g"]),
        [(None, 1, 0.25), (None, 3, 0.75), ("z", 2, None), ("z", -2, None)],
    )
    assert_rows(
        with_share(df, "x", "share").select("share"),
        [(0.25,), (0.75,), (0.5,), (-0.5,)],
    )


def test_missing_totals_do_not_drop_rows(spark):
    assert_rows(
        with_totals(spark.range(2), spark.range(0).toDF("total")),
        [(0, None), (1, None)],
    )


def test_null_safe_join_rejects_ambiguous_columns(scores):
    with pytest.raises(ValueError, match="score"):
        null_safe_join(scores, scores, ["id"])
