"""Idempotent jobs that build the delivery dashboard and refresh its metrics incrementally."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import Period
from tallyhouse.plans.delivery import prepare, reports
from tallyhouse.plans.delivery.daily_store import DailyMetricsStore
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_validated_tables

MONTHLY_CUTOFFS = (date(2021, 6, 1), date(2021, 7, 1))


def delivery_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    city: str = prepare.STUDY_CITY,
    period: Period = prepare.STUDY_PERIOD,
) -> DataFrame:
    """Publish and return one city's daily users, conversion, average check, LTV and retention."""
    events = prepare.filter_by_city(
        *read_validated_tables(spark, data_dir, "delivery_events", "lookups"), city
    )
    dashboard = reports.build_daily_dashboard(events, period)
    return Publisher(spark, output_dir).publish("delivery_dashboard", dashboard)


def delivery_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
) -> DataFrame:
    """Backfill the daily metrics from the event log in arrival order and return them.

    Each batch contains the events received from the previous cutoff (inclusive) to the current one
    (exclusive). A final batch loads the remaining events, including those with a null
    ``received_at``. An output directory populated from a different version of the log is rejected.
    """
    store = DailyMetricsStore(spark, output_dir or new_scratch_path(spark, "output"))
    [pending_events] = read_validated_tables(spark, data_dir, "delivery_events")
    received_at = col("received_at")
    for cutoff in sorted(set(cutoffs)):
        before_cutoff = received_at < lit(cutoff).cast("timestamp_ntz")
        store.apply_load(pending_events.filter(before_cutoff), f"before-{cutoff}")
        pending_events = pending_events.filter(~before_cutoff | received_at.isNull())
    store.apply_load(pending_events, "rest")
    return store.metrics()
