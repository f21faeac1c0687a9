"""Build the final dataset from the raw export: cleaning, segmentation and outlier removal."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.dates import midpoint
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.parsing import parse_day, parse_grouped_number
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.text import strip_white_space
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.duplicates import count_copies
from tallyhouse.operators.outliers import IQR_MULTIPLIER, flag_outliers
from tallyhouse.operators.segments import SizeLimits, collapse_rare
from tallyhouse.sources.schemas import FUNDING_TYPES
from tallyhouse.sources.scratch import materialize

TOTAL_FUNDING_COLUMN = "funding_total_usd"
DATE_COLUMNS = ("founded_at", "first_funding_at", "mid_funding_at", "last_funding_at")
TEXT_COLUMNS = (
    "name",
    "homepage_url",
    "category_list",
    "market",
    "status",
    "country_code",
    "state_code",
    "region",
    "city",
)
# Fill value for missing text. As a market, it is counted and classified like any other.
MISSING_PLACEHOLDER = "n/d"
# Supported metrics for yearly activity.
YEAR_MEASURES = ("companies", "rounds")

FINAL_COLUMNS = (
    "name",
    "segment",
    "mid_year",
    "funding_rounds",
    TOTAL_FUNDING_COLUMN,
    "avg_round_usd",
    *FUNDING_TYPES,
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for market size classes, outlier detection and active years.

    A year is active if its ``year_measure``, 'companies' or 'rounds', is at least ``active_year``
    after outlier removal. The date column ``dated_by`` determines each company's year.
    """

    market_sizes: SizeLimits = field(default_factory=SizeLimits)
    fence_reach: float = IQR_MULTIPLIER
    active_year: int = 50
    year_measure: str = "companies"
    dated_by: str = "mid_funding_at"


DEFAULT_THRESHOLDS = Thresholds()


def typed_export(export: DataFrame) -> DataFrame:
    """Convert blanks to null and parse total funding, keeping all rows. Dates remain strings."""
    return blanks_to_null(export).withColumn(
        TOTAL_FUNDING_COLUMN, parse_grouped_number(TOTAL_FUNDING_COLUMN)
    )


def deduplicate_records(export: DataFrame) -> DataFrame:
    """Normalise totals, dates and missing text, then deduplicate and add a ``copies`` count."""
    parsed_df = typed_export(export).withColumns(
        {name: parse_day(name) for name in DATE_COLUMNS}
    )
    return count_copies(
        parsed_df.fillna(MISSING_PLACEHOLDER, subset=list(TEXT_COLUMNS))
    )


def get_funded_companies(records: DataFrame) -> DataFrame:
    """Keep records with a funding total and impute null ``mid_funding_at`` with the midpoint."""
    mid_date = coalesce(
        "mid_funding_at", midpoint("first_funding_at", "last_funding_at")
    )
    return (
        records.filter(all_not_null(TOTAL_FUNDING_COLUMN))
        .drop("copies")
        .withColumn("mid_funding_at", mid_date)
    )


def clean_companies(export: DataFrame) -> DataFrame:
    """Return one row per funded company, shuffling the export once."""
    return get_funded_companies(deduplicate_records(export))


def trim_markets(companies: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from ``market``."""
    return companies.withColumn("market", strip_white_space("market"))


def materialize_companies(export: DataFrame, *columns: str) -> DataFrame:
    """Materialize the cleaned companies' trimmed market, total and ``columns`` for reuse."""
    companies = trim_markets(clean_companies(export))
    return materialize(
        companies.select("market", TOTAL_FUNDING_COLUMN, *columns), "companies"
    )


def flag_outlier_companies(
    companies: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add each company's ``segment``, that segment's IQR fences and ``is_outlier``.

    ``companies`` is scanned several times, so pass a materialized table with trimmed markets.
    """
    segmented_df = collapse_rare(companies, "market", thresholds.market_sizes)
    return flag_outliers(
        segmented_df, TOTAL_FUNDING_COLUMN, ["segment"], thresholds.fence_reach
    )


def with_year(flagged_df: DataFrame, date_column: str = "mid_funding_at") -> DataFrame:
    """Add ``mid_year``, the year to which all of a company's rounds and funding are attributed."""
    return flagged_df.withColumn("mid_year", year(date_column))


def prepare_dated_companies(
    export: DataFrame, *columns: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean the raw export and return companies with outlier flag, year, rounds and ``columns``."""
    companies = materialize_companies(
        export, thresholds.dated_by, "funding_rounds", *columns
    )
    return with_year(flag_outlier_companies(companies, thresholds), thresholds.dated_by)


def count_by_year(
    dated_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count ``outliers``, non-outlier ``companies`` and their ``rounds`` per ``mid_year``.

    Also adds ``is_active``. Companies with a null year form their own group, which is never active.
    """
    is_inlier = ~col("is_outlier")
    year_counts = dated_df.groupBy("mid_year").agg(
        count_if("is_outlier").alias("outliers"),
        count_if(is_inlier).alias("companies"),
        sum_or_zero(when(is_inlier, col("funding_rounds"))).alias("rounds"),
    )
    meets_threshold = col(thresholds.year_measure) >= thresholds.active_year
    return year_counts.withColumn(
        "is_active", all_not_null("mid_year") & meets_threshold
    )


def build_final_dataset(dated_df: DataFrame, year_counts: DataFrame) -> DataFrame:
    """Keep non-outlier companies in active years and add their average round size."""
    # One row per calendar year at most, so it is safe to broadcast.
    active_years = broadcast(year_counts.filter("is_active").select("mid_year"))
    return (
        dated_df.filter(~col("is_outlier"))
        .join(active_years, "mid_year", "left_semi")
        .withColumn("avg_round_usd", try_divide(TOTAL_FUNDING_COLUMN, "funding_rounds"))
    )


def aggregate_final_dataset(
    dated_df: DataFrame,
    thresholds: Thresholds,
    group_by: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` over the final dataset per ``mid_year`` and ``group_by`` in one pass.

    Inactive years are filtered out afterwards, on the small aggregated result.
    """
    measures = {"companies": count("*"), "rounds": sum_or_zero("funding_rounds")}
    activity = F.sum(measures[thresholds.year_measure]).over(
        Window.partitionBy("mid_year")
    )
    return (
        dated_df.filter(~col("is_outlier") & all_not_null("mid_year"))
        .groupBy("mid_year", *group_by)
        .agg(*agg_exprs, activity.alias("activity"))
        .filter(col("activity") >= thresholds.active_year)
        .drop("activity")
    )
