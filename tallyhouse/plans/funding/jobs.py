"""Repeatable jobs that load, clean and analyse the company export."""

from pyspark.sql import DataFrame, Observation, SparkSession

from tallyhouse.operators.joins import with_totals
from tallyhouse.operators.profiling import (
    profile_columns,
    nullity_correlation,
    summarise_row_loss,
)
from tallyhouse.operators.reshaping import create_single_row, unpivot_reports
from tallyhouse.plans.funding import prepare, reports, returns
from tallyhouse.sources.delimited import DIALECTS, Dialect, load_delimited, read_source
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.schemas import FUNDING_TYPES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_validated_tables

REPORT_KEYS = {
    "funding_duration_groups": ["funding_group"],
    "funding_typical_range": [],
    "funding_outlier_top_markets": ["segment"],
    "funding_month_completeness": ["year"],
    "funding_type_totals": ["funding_type"],
    "funding_returns_by_type": ["funding_type"],
    "funding_yearly_activity": ["mid_year"],
    "funding_growing_markets": ["segment"],
    "funding_return_ratios": ["year", "funding_type"],
}


def load_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dialect: Dialect = DIALECTS["investments"],
) -> DataFrame:
    """Publish ``investments.csv`` as the typed table ``funding_typed``, and return it.

    The files are semicolon-separated and may be compressed. Malformed records go to
    ``investments_rejects``.
    """
    return load_delimited(
        Publisher(spark, output_dir),
        data_dir,
        "investments",
        dialect,
        target="funding_typed",
        convert=prepare.typed_export,
    )


def funding_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the cleaned companies; also publish row-loss and missing-value reports.

    Row counts are collected as observed metrics, so the export is read and shuffled only once.
    """
    publisher = Publisher(spark, output_dir)
    observation = Observation()
    [export] = read_validated_tables(spark, data_dir, "investments")
    records = prepare.deduplicate_records(export).observe(
        observation, *reports.cleaning_count_exprs()
    )
    companies = publisher.publish(
        "funding_clean", prepare.get_funded_companies(records)
    )
    publisher.publish_all(
        {
            "funding_cleaning_loss": lambda: summarise_row_loss(
                create_single_row(spark, observation.get, "bigint")
            ),
            "funding_missing_values": lambda: profile_columns(companies),
        }
    )
    return companies


def funding_final_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: prepare.Thresholds = prepare.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish and return the final dataset; also publish active-year and row-loss reports."""
    [export] = read_validated_tables(spark, data_dir, "investments")
    dated_df = prepare.prepare_dated_companies(
        export, "name", *FUNDING_TYPES, thresholds=thresholds
    )
    publisher = Publisher(spark, output_dir)
    year_counts = publisher.publish(
        "funding_active_years", prepare.count_by_year(dated_df, thresholds)
    )
    final_df = prepare.build_final_dataset(dated_df, year_counts).select(
        *prepare.FINAL_COLUMNS
    )
    published = publisher.publish_all(
        {
            "funding_final_set": lambda: final_df,
            "funding_filter_loss": lambda: summarise_row_loss(
                reports.count_rows_after_filters(year_counts)
            ),
        }
    )
    return published["funding_final_set"]


def funding_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: prepare.Thresholds = prepare.DEFAULT_THRESHOLDS,
    input_format: str = "parquet",
) -> DataFrame:
    """Publish the companies, the final dataset, their supporting tables and nine reports.

    Returns the reports' numeric values in long format. The export is shuffled once, for
    deduplication; later steps read the columns they need from a materialized table.
    """
    publisher = Publisher(spark, output_dir)
    export = read_source(publisher, data_dir, "investments", input_format)
    fund_returns = read_source(publisher, data_dir, "fund_returns", input_format)
    records = materialize(
        prepare.trim_markets(prepare.deduplicate_records(export)), "records"
    )
    companies = prepare.get_funded_companies(records)
    dated_df = prepare.with_year(
        prepare.flag_outlier_companies(companies, thresholds), thresholds.dated_by
    )
    year_counts = publisher.publish(
        "funding_active_years", prepare.count_by_year(dated_df, thresholds)
    )
    final_df = prepare.build_final_dataset(dated_df, year_counts).select(
        *prepare.FINAL_COLUMNS
    )
    final_df = publisher.publish("funding_final_set", final_df)
    row_counts = with_totals(
        reports.count_rows_after_cleaning(records),
        reports.count_rows_after_filters(year_counts).drop("cleaned"),
    )
    size_thresholds = thresholds.market_sizes
    published = publisher.publish_all(
        {
            "funding_typical_range": lambda: reports.typical_range(companies),
            "funding_yearly_activity": lambda: reports.compute_yearly_activity(
                final_df
            ),
            "funding_growing_market_series": lambda: reports.build_growing_segment_series(
                final_df
            ),
            "funding_histograms": lambda: reports.build_histograms(companies),
            "funding_return_ratios": lambda: returns.compute_return_ratios(
                dated_df, fund_returns
            ),
            "funding_companies": lambda: dated_df,
            "funding_row_loss": lambda: summarise_row_loss(row_counts),
            "funding_nullity_correlation": lambda: nullity_correlation(companies),
            "funding_market_classes": lambda: reports.classify_markets(
                companies, size_thresholds
            ),
            "funding_duration_groups": lambda: reports.summarise_duration_groups(
                companies
            ),
            "funding_outlier_top_markets": lambda: reports.get_top_outlier_segments(
                dated_df
            ),
            "funding_month_completeness": lambda: reports.compute_month_completeness(
                companies, fund_returns
            ),
            "funding_type_totals": lambda: reports.compute_funding_type_totals(
                final_df.agg(*reports.funding_type_agg_exprs())
            ),
            "funding_growing_markets": lambda: reports.find_growing_segments(final_df),
            "funding_returns_by_type": lambda: returns.sum_returns_by_type(
                fund_returns
            ),
        }
    )
    return unpivot_reports(published, REPORT_KEYS)
