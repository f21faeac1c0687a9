"""Entry points that run each property report on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import Years
from tallyhouse.plans.listings import prepare, reports
from tallyhouse.plans.listings.prepare import STUDY_YEARS
from tallyhouse.plans.listings.stock import compute_market_stock
from tallyhouse.sources.tables import read_table, read_tables


def flats_percentile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outlier flats and select ``id`` and the columns checked by the trim rules."""
    trimmed_flats = prepare.trim_flats(read_table(spark, data_dir, "flats"))
    return trimmed_flats.select("id", *[rule.column for rule in prepare.TRIM_RULES])


def approx_flat_trim_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier thresholds for flats cheaply, using approximate percentiles."""
    return reports.estimate_trim_limits(read_table(spark, data_dir, "flats"))


def listings_clean(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Return town adverts from ``years``, with region, segment and price per square metre."""
    adverts, flats, lookups = read_tables(
        spark, data_dir, "adverts", "flats", "lookups"
    )
    return prepare.clean_listings(
        prepare.town_adverts(adverts, flats, lookups, years), lookups
    )


def listing_activity_segments(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    share_within_region: bool = True,
) -> DataFrame:
    """Summarise flat characteristics by region and time-on-market segment."""
    return reports.summarise_activity_segments(
        listings_clean(spark, data_dir, years), share_within_region
    )


def listing_seasonality(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Rank calendar months by the number of adverts published and removed."""
    tables = read_tables(spark, data_dir, "adverts", "flats", "lookups")
    return reports.compute_seasonality(prepare.town_adverts(*tables, years))


def listing_market_stock(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Report monthly listing inventory, its median price and age, and months of supply."""
    adverts, flats, lookups = read_tables(
        spark, data_dir, "adverts", "flats", "lookups"
    )
    town_adverts = prepare.join_adverts_to_flats(
        adverts, prepare.filter_town_flats(flats, lookups)
    )
    return compute_market_stock(
        prepare.with_region_and_segment(town_adverts, lookups), years
    )


def listing_time_to_sale(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    as_of: date | None = None,
) -> DataFrame:
    """Estimate time to sale in weeks, treating active adverts as right-censored.

    ``as_of`` is the archive's snapshot date and defaults to the latest publication date.
    """
    adverts, flats, lookups = read_tables(
        spark, data_dir, "adverts", "flats", "lookups"
    )
    town_adverts = prepare.town_adverts(adverts, flats, lookups, years)
    snapshot_date = (
        lit(as_of) if as_of else adverts.agg(F.max("first_day_exposition")).scalar()
    )
    return reports.compute_time_to_sale(
        prepare.with_region_and_segment(town_adverts, lookups), snapshot_date
    )


def listing_exposure_model(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Regress log days on market on flat size, price and building height."""
    return reports.fit_exposure_model(listings_clean(spark, data_dir, years))
