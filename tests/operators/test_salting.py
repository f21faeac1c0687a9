import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from tallyhouse.operators.cleaning import impute_group_means
from tallyhouse.operators.duplicates import find_duplicates_by_key
from tallyhouse.operators.group_figures import join_lookup, join_group_stats
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.outliers import flag_outliers
from tallyhouse.operators.ranking import with_dense_rank
from tallyhouse.operators.salting import salted_join, find_hot_keys
from tallyhouse.operators.segments import SizeLimits, collapse_rare
from tallyhouse.plans.catering.prepare import count_venues
from tallyhouse.sources.sizes import get_broadcast_threshold
from tests.comparison import assert_rows
from tests.plan_shapes import explained, settings

STATIC_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, hot_key, value_col):
    """Build 60,000 rows where a third use ``hot_key`` and the rest have unique keys."""
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    return spark.range(0, 60_000, numPartitions=32).selectExpr(
        key_expr, f"id AS {value_col}"
    )


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_only_heavily_skewed_keys(spark):
    assert find_hot_keys(
        make_skewed_df(spark, "7", "a").union(make_skewed_df(spark, "null", "a")), "key"
    ) == {7, None}
    assert find_hot_keys(make_skewed_df(spark, "id", "a"), "key") == set()
    assert find_hot_keys(spark.range(0), "id") == set()


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot", "hot_in_other"),
    [
        ({"both", "left", None}, ()),
        ((), {"both", "right", None}),
        ({"both"}, {"both", "once"}),
    ],
)
def test_salted_join_matches_unsalted_join(spark, how, hot, hot_in_other):
    def make_join_side(name):
        keys = ["both", name, None] * 3 + ["once"]
        return spark.createDataFrame(list(enumerate(keys)), f"{name} int, key string")

    left = make_join_side("left")
    right = make_join_side("right")
    expected = null_safe_join(left, right, ["key"], how).collect()
    assert_rows(salted_join(left, right, ["key"], how, hot, hot_in_other), expected)


@pytest.mark.parametrize(
    ("left_key", "right_key"), [("7", "id"), ("id", "7"), ("null", "id")]
)
def test_salted_join_spreads_hot_keys_from_either_side(spark, left_key, right_key):
    left = make_skewed_df(spark, left_key, "a")
    right = make_skewed_df(spark, right_key, "b")
    with settings(spark, STATIC_SHUFFLE_SETTINGS):
        hot_keys = find_hot_keys(left, "key"), find_hot_keys(right, "key")
        assert (
            largest_partition_share(null_safe_join(left, right, ["key"], "left")) > 0.25
        )
        assert (
            largest_partition_share(
                salted_join(left, right, ["key"], "left", *hot_keys)
            )
            < 0.1
        )


def test_large_duplicate_group_is_spread_across_partitions(spark):
    df = make_skewed_df(spark, "null", "a").withColumn("key", floor(col("key") / 3))
    with settings(spark, STATIC_SHUFFLE_SETTINGS):
        duplicates = find_duplicates_by_key(df, ["key"])
        assert_rows(
            duplicates.groupBy("group_size").count(), [(2, 40_000), (20_000, 20_000)]
        )
        assert largest_partition_share(duplicates) < 0.1


def test_venue_with_many_distinct_bills_is_spread_across_partitions(spark, table):
    bill_expr = "concat('Средний счёт: ', id) AS avg_bill"
    prices = spark.range(60_000).selectExpr("'hot' AS id", "'' AS price", bill_expr)
    with settings(spark, STATIC_SHUFFLE_SETTINGS):
        venue_counts = count_venues(
            table("venues", {"id": "hot"}, {}), prices, "middle_avg_bill"
        )
        assert venue_counts.count() == 60_001
        assert largest_partition_share(venue_counts) < 0.2


def with_own_maximum(rows):
    return join_group_stats(
        rows, rows.groupBy("key").agg(F.max("a").alias("most")), ["key"]
    )


GROUP_STAT_JOIN_OPERATORS = {
    "means": lambda rows: impute_group_means(rows, {"a": "filled"}, ["key"]),
    "fences": lambda rows: flag_outliers(rows, "a", ["key"]),
    "segments": lambda rows: collapse_rare(rows, "key", SizeLimits(1, 5)),
    "ranks": lambda rows: with_dense_rank(rows, "key", "rank"),
    "uncounted": with_own_maximum,
    "names": lambda rows: join_lookup(
        rows, rows.select("key").dropna().distinct(), "key"
    ),
}


@pytest.mark.parametrize("hot_key", ["7", "null"])
@pytest.mark.parametrize("figures", GROUP_STAT_JOIN_OPERATORS)
def test_group_stats_too_large_to_broadcast_are_joined_without_skew(
    spark, figures, hot_key
):
    df = make_skewed_df(spark, hot_key, "a").withColumn(
        "key", col("key").cast("string")
    )
    with settings(spark, STATIC_SHUFFLE_SETTINGS):
        result = GROUP_STAT_JOIN_OPERATORS[figures](df)
        assert result.count() == 60_000
        assert largest_partition_share(result) < 0.1


def test_small_group_stats_are_joined_without_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 7 AS key", "id AS a")
    assert "hashpartitioning" not in explained(with_own_maximum(df))


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("2048", 2048), ("10485760b", 10 << 20), ("1GB", 1 << 30)],
)
def test_get_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == size
