"""Test the tables that jobs publish, including on reruns and with CSV input."""

import pytest

from tallyhouse.cli import discover_entry_points
from tallyhouse.plans.catering import duckdb_sql as catering_sql
from tallyhouse.plans.funding import duckdb_sql as funding_sql
from tallyhouse.plans.games import duckdb_sql as games_sql
from tallyhouse.plans.quality import duckdb_sql as quality_sql
from tallyhouse.plans.talks import duckdb_sql as talks_sql
from tallyhouse.sources.tables import read_table, table_path
from tests.awkward_tables import write_corrupted
from tests.comparison import assert_matches_sql, assert_rows

JOBS = discover_entry_points("jobs")

OUTPUT_TABLE_COUNTS = {
    "monetisation_study": 6,
    "talks_dashboard_build": 9,
    "listings_market_study": 2,
    "listings_dashboard_build": 2,
    "games_market_study": 6,
    "catering_market_study": 12,
    "funding_clean": 3,
    "funding_final_set": 3,
    "funding_market_study": 17,
    "delivery_dashboard_build": 1,
    "source_column_profile": 2,
}


def published(spark, output_dir):
    return {path.stem: spark.read.parquet(str(path)) for path in output_dir.iterdir()}


@pytest.fixture(scope="module")
def text_dir(spark, sample_dir, tmp_path_factory):
    """Write corrupted tables, plus gzipped CSV copies of the raw ones with unnormalised headers."""
    input_dir = write_corrupted(sample_dir, tmp_path_factory.mktemp("text"))
    for name in (
        "video_games",
        "venues",
        "venue_prices",
        "investments",
        "fund_returns",
    ):
        df = read_table(spark, input_dir, name).withColumnRenamed(
            "seed_funding", "seed"
        )
        df.toDF(
            *[f" {column.replace('_', ' ').title()}" for column in df.columns]
        ).write.csv(
            table_path(input_dir, name, "csv"),
            sep=";" if name == "investments" else ",",
            header=True,
            escape='"',
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            compression="gzip",
        )
    return input_dir


@pytest.mark.parametrize("job", OUTPUT_TABLE_COUNTS)
def test_rerun_overwrites_previous_output(spark, small_dir, tmp_path, job):
    first_run_rows = JOBS[job](spark, small_dir, str(tmp_path)).collect()
    first_run_files = set(tmp_path.rglob("part-*"))
    assert_rows(JOBS[job](spark, small_dir, str(tmp_path)), first_run_rows)
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == OUTPUT_TABLE_COUNTS[job]
    assert first_run_files.isdisjoint(tmp_path.rglob("part-*"))


@pytest.mark.parametrize(
    ("job", "statements"),
    [
        ("games_market_study", games_sql),
        ("catering_market_study", catering_sql),
        ("funding_market_study", funding_sql),
    ],
)
def test_study_output_from_csv_matches_sql(spark, text_dir, tmp_path, job, statements):
    result_df = JOBS[job](spark, text_dir, str(tmp_path), input_format="csv")
    for name, df in (published(spark, tmp_path) | {job: result_df}).items():
        if hasattr(statements, name.upper()):
            assert_matches_sql(df, getattr(statements, name.upper()), text_dir)
        if name.endswith("_rejects"):
            assert df.isEmpty()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        ("load_catalogue", games_sql.TYPED_GAMES),
        ("load_export", funding_sql.TYPED_EXPORT),
    ],
    ids=["catalogue", "export"],
)
def test_load_job_round_trips_all_rows(spark, text_dir, job, sql):
    assert_matches_sql(JOBS[job](spark, text_dir), sql, text_dir)


def test_csv_column_profile_matches_source_tables(spark, text_dir):
    profile_df = JOBS["source_column_profile"](spark, text_dir, input_format="csv")
    assert_matches_sql(profile_df, quality_sql.SOURCE_COLUMN_PROFILE, text_dir)


def test_cleaning_row_counts_match_sql(spark, data_dir, tmp_path):
    JOBS["funding_clean"](spark, data_dir, str(tmp_path))
    row_counts_df = published(spark, tmp_path)["funding_cleaning_loss"]
    assert_matches_sql(row_counts_df, funding_sql.FUNDING_CLEANING_LOSS, data_dir)


def test_talks_dashboard_tiles_match_sql(spark, sample_dir, tmp_path):
    JOBS["talks_dashboard_build"](spark, sample_dir, str(tmp_path))
    for name, tile_df in published(spark, tmp_path).items():
        if name != "talks_detail":
            assert_matches_sql(tile_df, getattr(talks_sql, name.upper()), sample_dir)


def test_funding_study_row_counts_reconcile(spark, sample_dir, tmp_path):
    JOBS["funding_market_study"](spark, sample_dir, str(tmp_path))
    tables = published(spark, tmp_path)
    steps = {row.step: row for row in tables["funding_row_loss"].collect()}
    companies_df = tables["funding_companies"]
    assert (
        steps["duplicates"].rows_before
        == read_table(spark, sample_dir, "investments").count()
    )
    assert steps["missing_totals"].rows_after == companies_df.count()
    assert steps["outliers"].removed_rows == companies_df.filter("is_outlier").count()
    assert steps["thin_years"].rows_after == tables["funding_final_set"].count()
