"""Query entry points that compute delivery metrics from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Period
from tallyhouse.plans.delivery import prepare, reports, value
from tallyhouse.plans.delivery.prepare import STUDY_CITY, STUDY_PERIOD
from tallyhouse.sources.tables import read_table, read_tables


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_events")


def delivery_dau(
    spark: SparkSession,
    data_dir: str,
    city: str = STUDY_CITY,
    period: Period = STUDY_PERIOD,
    days: int = 10,
) -> DataFrame:
    """Count the users who ordered in one city on each of the first ``days`` days with orders."""
    events = prepare.filter_by_city(
        *read_tables(spark, data_dir, "delivery_events", "lookups"), city
    )
    return reports.ordering_users(events, period).orderBy("log_date").limit(days)


def delivery_conversion(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the percentage of active users who ordered, by city and day."""
    events, lookups = read_tables(spark, data_dir, "delivery_events", "lookups")
    return reports.compute_conversion(events, lookups, period)


def delivery_average_check(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return average revenue per buyer and per order, by city and month."""
    events, lookups = read_tables(spark, data_dir, "delivery_events", "lookups")
    return reports.average_check(events, lookups, period)


def delivery_retention_cohorts(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return day-N retention for each daily cohort of new users."""
    return reports.retention_cohorts(_read_events(spark, data_dir), period)


def delivery_funnel(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each city's conversion funnel from main page to order."""
    return reports.build_funnel(_read_events(spark, data_dir), period)


def delivery_metric_anomalies(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each city's daily count of ordering users, with outliers flagged."""
    return reports.detect_dau_anomalies(_read_events(spark, data_dir), period)


def delivery_order_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order ingestion delays and duplicates, showing when daily metrics become stable."""
    return reports.compute_order_delays(_read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time active users per city without shuffling user IDs."""
    return reports.estimate_active_users(_read_events(spark, data_dir))


def delivery_customer_ltv(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each customer's LTV, measured as their total revenue in the period."""
    return value.customer_values(
        prepare.get_distinct_priced_orders(_read_events(spark, data_dir), period)
    )


def delivery_ltv_by_channel(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return customer LTV statistics by first-touch channel."""
    return value.compute_ltv_by_channel(_read_events(spark, data_dir), period)


def delivery_acquisition_payback(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report whether and when each channel's revenue covers its ``advertising_spend``."""
    events, spend = read_tables(spark, data_dir, "delivery_events", "advertising_spend")
    return value.compute_acquisition_payback(events, spend, period)
