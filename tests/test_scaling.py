"""Test query plan scalability properties that results on small tables cannot verify."""

import re

import pytest
from pyspark.sql.functions import col, sha2, when

from tallyhouse.cli import discover_entry_points
from tallyhouse.operators import quantiles
from tallyhouse.operators.joins import with_group_sum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tests.comparison import assert_rows
from tests.plan_shapes import explained, final_plan, inspecting_writes, settings

QUERIES = discover_entry_points("queries")

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.mark.parametrize(
    ("query", "first_column"),
    [
        ("item_popularity", "transaction_id"),
        ("purchase_exact_percentiles", "item_code"),
        ("funding_market_classes", "name"),
        ("listing_seasonality", "id#\\w+,first_day_exposition"),
        ("venue_distribution", "id#\\w+,category"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, query, first_column):
    plan = final_plan(QUERIES[query](spark, sample_dir))
    assert len(set(re.findall(rf"FileScan parquet \[{first_column}#.*", plan))) == 1


@pytest.mark.parametrize(
    ("name", "source", "most"),
    [
        ("talks_dashboard_build", "talks", 5),
        ("games_market_study", "video_games", 1),
        ("games_platform_trend", "video_games", 2),
        ("funding_market_study", "investments", 1),
    ],
)
def test_scan_count_is_bounded_including_materialized_steps(
    spark, small_dir, name, source, most
):
    dfs = []
    with inspecting_writes(dfs.append):
        dfs.append((QUERIES | discover_entry_points("jobs"))[name](spark, small_dir))
    source_dfs = [
        df
        for df in dfs
        if any(f"/{source}.parquet" in file for file in df.inputFiles())
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans = [final_plan(df) for df in source_dfs]
    scans = [
        set(re.findall(rf"FileScan.*/{source}\.parquet.*", plan)) for plan in plans
    ]
    assert 0 < sum(map(len, scans)) <= most


@pytest.mark.parametrize(
    ("query", "source"),
    [
        ("funding_typical_range", "investments"),
        ("venue_seats_summary", "venues"),
    ],
)
def test_percentiles_do_not_rescan_source_table(spark, sample_dir, query, source):
    assert f"{source}.parquet" not in explained(
        QUERIES[query](spark, sample_dir), "formatted"
    )


def test_large_table_percentiles_materialize_only_values_near_target_ranks(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(quantiles, "materialize", materialize_and_count)
    median = quantiles.percentiles(spark.range(1_000_000), "id", [50], rescan=True)
    assert "Range (0, 1000000" not in explained(median)
    assert median.first().p50 == 499_999.5
    assert 0 < sum(row_counts) < 5_000


def test_city_filter_is_pushed_down(spark, sample_dir):
    plan = explained(QUERIES["delivery_dau"](spark, sample_dir), "formatted")
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(city_id", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = explained(QUERIES["delivery_dau"](spark, sample_dir), "formatted")
    assert "EqualTo(event,order)" in plan
    assert "GreaterThanOrEqual(log_date,2021-05-01)" in plan
    assert "struct<user_id:bigint,event:string,city_id:bigint,log_date:date>" in plan


def test_co_bucketed_tables_join_without_shuffle(spark, small_dir, tmp_path):
    spark.sql(f"CREATE NAMESPACE estate LOCATION '{tmp_path}'")
    read_table(spark, small_dir, "lookups").write.saveAsTable("estate.lookups")
    for name in ("adverts", "flats"):
        read_table(spark, small_dir, name).write.bucketBy(4, "id").saveAsTable(
            f"estate.{name}"
        )
    with settings(spark, LARGE_INPUT_CONF):
        unbucketed_plan, bucketed_plan = (
            explained(QUERIES["listing_seasonality"](spark, source))
            for source in (small_dir, "catalog:estate")
        )
    assert "hashpartitioning(id#" in unbucketed_plan
    assert "hashpartitioning(id#" not in bucketed_plan


def test_group_sum_uses_skew_join_for_hot_key(spark):
    key = when(col("id") % 3 != 0, col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=8).select("id", key)
    wide_df = skewed_df.withColumn("text", sha2(col("id").cast("string"), 256))
    with settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in final_plan(
            with_group_sum(wide_df, "id", "total", ["key"])
        )


def test_largest_codegen_method_stays_below_jit_limit(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = explained(
            QUERIES["funding_duration_groups"](spark, sample_dir), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    "query",
    [
        "purchase_exact_percentiles",
        "listing_activity_segments",
        "talks_speaker_appeal",
        "games_scored_slice",
        "venue_association_matrix",
        "funding_outlier_flags",
    ],
)
def test_results_match_with_auto_broadcast_disabled(spark, sample_dir, query):
    expected = QUERIES[query](spark, sample_dir).collect()
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows(QUERIES[query](spark, sample_dir), expected)
