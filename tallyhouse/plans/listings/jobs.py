"""Rerunnable jobs for the property market study and the agency dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Years
from tallyhouse.operators.reshaping import unpivot_reports
from tallyhouse.plans.listings import dashboard, prepare, reports
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_validated_tables

REPORT_KEYS = {
    "listing_activity_segments": ["region", "activity_segment"],
    "listing_seasonality": ["number_month"],
}

_REPORT_INPUT_COLUMNS = (
    "id",
    "city_id",
    "first_day_exposition",
    "days_exposition",
    "removed_on",
    "last_price",
    "total_area",
    "costs",
    "rooms",
    "balcony",
    "floors_total",
)


def listings_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = prepare.STUDY_YEARS,
) -> DataFrame:
    """Publish the activity and seasonality reports and return their metrics in long format.

    Outlier thresholds are computed over all flats, before any other filter. Outlier removal and
    the join of adverts to flats run once and are shared by both reports.
    """
    adverts, flats, lookups = read_validated_tables(
        spark, data_dir, "adverts", "flats", "lookups"
    )
    town_adverts = materialize(
        prepare.town_adverts(adverts, flats, lookups, years).select(
            *_REPORT_INPUT_COLUMNS
        ),
        "town-adverts",
    )
    listings = prepare.clean_listings(town_adverts, lookups)
    published_reports = Publisher(spark, output_dir).publish_all(
        {
            "listing_activity_segments": lambda: reports.summarise_activity_segments(
                listings
            ),
            "listing_seasonality": lambda: reports.compute_seasonality(town_adverts),
        }
    )
    return unpivot_reports(published_reports, REPORT_KEYS)


def listings_dashboard_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's detail dataset and its tiles, and return the tiles."""
    publisher = Publisher(spark, output_dir)
    tables = read_validated_tables(spark, data_dir, "adverts", "flats", "lookups")
    detail_df = publisher.publish(
        "listings_detail", dashboard.build_detail_dataset(*tables)
    )
    return publisher.publish("listings_tiles", dashboard.aggregate_tiles(detail_df))
