import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.delivery.queries import delivery_conversion
from tallyhouse.plans.monetisation.queries import payer_share
from tallyhouse.sources.names import to_snake_case
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_validated_tables, read_table, table_path
from tests.comparison import assert_rows
from tests.plan_shapes import explained


@pytest.fixture
def read_players(spark, tmp_path):
    """Return a helper that writes one player with a given schema and reads it with validation."""

    def write_and_read(row, schema):
        spark.createDataFrame([row], schema).write.parquet(
            table_path(tmp_path, "players")
        )
        return read_validated_tables(spark, str(tmp_path), "players")[0]

    return write_and_read


def test_converts_column_names_to_snake_case():
    names = [" market ", "Year of Release", "round_A", "Seed"]
    expected = ["market", "year_of_release", "round_a", "seed_funding"]
    assert to_snake_case(names, {"seed": "seed_funding"}) == expected


def test_column_name_collision_raises():
    with pytest.raises(ValueError, match="user_score"):
        to_snake_case(["User Score", "user_score"])


def test_read_conforms_table_to_declared_schema(read_players):
    players_df = read_players(
        (1, 7, "x", 3), "Payer tinyint, ID int, note string, `Race Id` long"
    )
    assert players_df.schema == SCHEMAS["players"]
    assert_rows(players_df, [(7, 3, 1)])


def test_missing_column_raises_instead_of_filling_nulls(read_players):
    with pytest.raises(ValueError, match="payer"):
        read_players((7, 3), "id long, race_id long")


def test_report_raises_on_missing_column(spark, tmp_path):
    players_df = spark.createDataFrame(
        [(7, 3, 1)], "id long, race_id long, has_paid int"
    )
    players_df.write.parquet(table_path(tmp_path, "players"))
    with pytest.raises(ValueError, match="payer"):
        payer_share(spark, str(tmp_path))


def test_string_column_is_not_cast_to_numeric(read_players):
    with pytest.raises(AnalysisException, match="payer"):
        read_players((7, 3, "yes"), "id long, race_id long, payer string")


def test_report_reads_tables_from_catalog_namespace(spark, tmp_path):
    spark.sql(f"CREATE NAMESPACE game LOCATION '{tmp_path}'")
    players_df = spark.createDataFrame(
        [(1, 5, 1), (2, 5, 0)], "ID int, Race_Id int, payer smallint"
    )
    players_df.write.format("orc").saveAsTable("game.players")
    assert_rows(payer_share(spark, "catalog:game"), [(2, 1, 50.0)])


def test_date_partitioned_events_keep_schema_and_use_partition_pruning(
    spark, small_dir, tmp_path
):
    read_table(spark, small_dir, "lookups").write.parquet(
        table_path(tmp_path, "lookups")
    )
    events_df = read_table(spark, small_dir, "delivery_events")
    events_df.write.parquet(
        table_path(tmp_path, "delivery_events"), partitionBy="log_date"
    )
    assert (
        read_table(spark, str(tmp_path), "delivery_events").dtypes == events_df.dtypes
    )

    conversion_df = delivery_conversion(spark, str(tmp_path))
    plan = explained(conversion_df, "formatted").splitlines()
    [partition_filters] = [line for line in plan if line.startswith("PartitionFilters")]
    assert ">= 2021-05-01" in partition_filters and "<= 2021-06-30" in partition_filters
    assert_rows(conversion_df, delivery_conversion(spark, small_dir).collect())
