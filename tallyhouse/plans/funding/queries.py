"""Standalone funding report queries, each run on a directory of input tables.

Each query on the export cleans it first. For several reports, run the full study instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Years
from tallyhouse.operators.profiling import nullity_correlation, summarise_row_loss
from tallyhouse.plans.funding import prepare, reports, returns
from tallyhouse.plans.funding.prepare import (
    TOTAL_FUNDING_COLUMN,
    DEFAULT_THRESHOLDS,
    Thresholds,
)
from tallyhouse.plans.funding.shortlist import build_investment_shortlist
from tallyhouse.sources.schemas import FUNDING_TYPES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def _read_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "investments")


def _load_clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.clean_companies(_read_investments(spark, data_dir))


def _load_dated_companies(
    spark: SparkSession, data_dir: str, thresholds: Thresholds, *columns: str
) -> DataFrame:
    return prepare.prepare_dated_companies(
        _read_investments(spark, data_dir), *columns, thresholds=thresholds
    )


def _load_segment_year_totals(
    spark: SparkSession, data_dir: str, thresholds: Thresholds, placeholder_market: bool
) -> DataFrame:
    dated_df = _load_dated_companies(spark, data_dir, thresholds)
    totals = prepare.aggregate_final_dataset(
        dated_df,
        thresholds,
        ["segment"],
        [F.sum(TOTAL_FUNDING_COLUMN).alias(TOTAL_FUNDING_COLUMN)],
    )
    return totals if placeholder_market else reports.exclude_placeholder_segment(totals)


def funding_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows that are duplicates or have no funding total."""
    records = prepare.deduplicate_records(_read_investments(spark, data_dir))
    return summarise_row_loss(reports.count_rows_after_cleaning(records))


def funding_nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nullity correlation between company columns."""
    return nullity_correlation(_load_clean_companies(spark, data_dir))


def funding_duration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise funding by duration: a single round, up to a year or over a year."""
    return reports.summarise_duration_groups(_load_clean_companies(spark, data_dir))


def funding_market_classes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify markets as mass, mid-size or niche."""
    return reports.classify_markets(
        _load_clean_companies(spark, data_dir), thresholds.market_sizes
    )


def funding_markets_collapsed(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarise the segments used by downstream reports: each mass market, 'mid' and 'niche'."""
    return reports.summarise_collapsed_markets(
        _load_clean_companies(spark, data_dir), thresholds.market_sizes
    )


def funding_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of company funding and market size to show their tails."""
    return reports.build_histograms(
        prepare.materialize_companies(_read_investments(spark, data_dir))
    )


def funding_typical_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of total funding per company."""
    return reports.typical_range(_load_clean_companies(spark, data_dir))


def funding_month_completeness(
    spark: SparkSession, data_dir: str, years: Years = reports.CHECKED_YEARS
) -> DataFrame:
    """Report gaps in the data that would distort year-over-year comparisons."""
    fund_returns = read_table(spark, data_dir, "fund_returns")
    return reports.compute_month_completeness(
        _load_clean_companies(spark, data_dir), fund_returns, years
    )


def funding_outlier_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag companies whose funding is an outlier within their segment."""
    companies = prepare.materialize_companies(
        _read_investments(spark, data_dir), "name"
    )
    flagged_df = prepare.flag_outlier_companies(companies, thresholds)
    return flagged_df.select(
        "name",
        "segment",
        TOTAL_FUNDING_COLUMN,
        "lower_fence",
        "upper_fence",
        "is_outlier",
    )


def funding_outlier_top_markets(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    top: int = 10,
) -> DataFrame:
    """Return the segments with the highest share of funding outliers."""
    companies = prepare.materialize_companies(_read_investments(spark, data_dir))
    return reports.get_top_outlier_segments(
        prepare.flag_outlier_companies(companies, thresholds), top
    )


def funding_active_years(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag the years with enough non-outlier companies or rounds to analyse."""
    return prepare.count_by_year(
        _load_dated_companies(spark, data_dir, thresholds), thresholds
    )


def funding_type_totals(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rank funding types by total amount and by company count."""
    dated_df = _load_dated_companies(spark, data_dir, thresholds, *FUNDING_TYPES)
    return reports.compute_funding_type_totals(
        prepare.aggregate_final_dataset(
            dated_df, thresholds, [], reports.funding_type_agg_exprs()
        )
    )


def funding_yearly_activity(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarise the number and size of funding rounds per year."""
    required_columns = (
        "mid_year",
        "funding_rounds",
        TOTAL_FUNDING_COLUMN,
        "is_outlier",
    )
    dated_df = materialize(
        _load_dated_companies(spark, data_dir, thresholds).select(*required_columns),
        "dated",
    )
    return reports.compute_yearly_activity(
        prepare.build_final_dataset(
            dated_df, prepare.count_by_year(dated_df, thresholds)
        )
    )


def funding_growing_markets(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    years: Years = reports.GROWTH_YEARS,
    placeholder_market: bool = True,
) -> DataFrame:
    """Return the mass markets whose funding grew from the first of ``years`` to the last."""
    totals = _load_segment_year_totals(spark, data_dir, thresholds, placeholder_market)
    return reports.find_growing_segments(totals, years)


def funding_growing_market_series(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    years: Years = reports.GROWTH_YEARS,
    placeholder_market: bool = True,
) -> DataFrame:
    """Return yearly funding for growing markets, to distinguish steady growth from a spike."""
    totals = _load_segment_year_totals(spark, data_dir, thresholds, placeholder_market)
    return reports.build_growing_segment_series(totals, years)


def funding_market_year_pivot(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    years: Years = reports.PIVOT_YEARS,
    placeholder_market: bool = True,
) -> DataFrame:
    """Pivot each mass market's funding into one column per year."""
    totals = _load_segment_year_totals(spark, data_dir, thresholds, placeholder_market)
    return reports.pivot_segments_by_year(totals, years)


def funding_returns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum investor returns by funding type."""
    return returns.sum_returns_by_type(read_table(spark, data_dir, "fund_returns"))


def funding_return_ratios(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the ratio of returns to investment by year and funding type."""
    dated_df = _load_dated_companies(spark, data_dir, thresholds, *FUNDING_TYPES)
    return returns.compute_return_ratios(
        dated_df, read_table(spark, data_dir, "fund_returns")
    )


def funding_return_trend(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Fit a linear trend to the returns of each main funding type."""
    return returns.fit_return_trend(funding_return_ratios(spark, data_dir, thresholds))


def funding_investment_shortlist(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    years: Years = reports.GROWTH_YEARS,
) -> DataFrame:
    """Shortlist growing industries for investment, each with its leading funding type."""
    dated_df = _load_dated_companies(spark, data_dir, thresholds, *FUNDING_TYPES)
    final_df = prepare.build_final_dataset(
        dated_df, prepare.count_by_year(dated_df, thresholds)
    )
    ratios = returns.compute_return_ratios(
        dated_df, read_table(spark, data_dir, "fund_returns")
    )
    return build_investment_shortlist(final_df, ratios, years)
