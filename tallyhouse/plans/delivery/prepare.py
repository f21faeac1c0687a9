"""Order, customer and daily activity definitions shared by batch and streaming jobs.

The event log may contain duplicates. Rows that match on every column except ``received_at``
represent the same event.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallyhouse.functions.dates import Period
from tallyhouse.functions.numbers import finite
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.plans.codes import select_code_lookup, filter_by_code_name

STUDY_PERIOD = Period(date(2021, 5, 1), date(2021, 6, 30))
STUDY_CITY = "Саранск"

ORDER = "order"


def is_order() -> Column:
    """Return a predicate for order events. The match is exact, so 'ORDER' does not count."""
    return col("event") == ORDER


def get_city_names(lookups: DataFrame) -> DataFrame:
    """Return the lookup table mapping ``city_id`` to its name, ``city``."""
    return select_code_lookup(lookups, "delivery_city", "city_id", "city")


def filter_by_city(events: DataFrame, lookups: DataFrame, city: str) -> DataFrame:
    """Return the events for every ``city_id`` that maps to the given city name."""
    return filter_by_code_name(events, "city_id", lookups, "delivery_city", city)


def filter_priced_order_events(events: DataFrame) -> DataFrame:
    """Return orders with a user ID and finite revenue; resent orders remain as exact duplicates."""
    is_priced = all_not_null("user_id", "revenue") & finite("revenue").isNotNull()
    return events.filter(is_order() & is_priced).drop("received_at")


def get_distinct_priced_orders(events: DataFrame, period: Period) -> DataFrame:
    """Deduplicate the period's priced orders. Shuffling on all columns avoids skew by user."""
    return filter_priced_order_events(
        events.filter(period.holds("log_date"))
    ).distinct()


def activity(events: DataFrame) -> DataFrame:
    """Reduce signed-in users' events to the deduplicated rows needed for daily metrics.

    Each order keeps one row, with its non-key columns in the ``order`` struct. Other events are
    reduced before the shuffle to one row per user, city and day, with a null ``order``.
    """
    keys = ["city_id", "log_date", "user_id"]
    details = struct(
        *[name for name in events.columns if name not in (*keys, "received_at")]
    )
    return (
        events.filter(all_not_null("user_id", "log_date"))
        .select(*keys, when(is_order(), details).alias("order"))
        .distinct()
    )


def aggregate_user_days(user_activity: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate :func:`activity` by user and day; ``revenue`` is null if no order is priced."""
    return user_activity.groupBy(*group_cols, "log_date", "user_id").agg(
        count("order").alias("orders"), F.sum(finite("order.revenue")).alias("revenue")
    )


def get_first_touch_channels(events: DataFrame) -> DataFrame:
    """Return each user's earliest non-null ``channel``, breaking ties by ascending channel name.

    Taking the minimum of a struct requires a sort-based aggregation, so a hash aggregation first
    reduces the events to one row per user and channel.
    """
    return (
        events.filter(all_not_null("user_id", "event_time", "channel"))
        .groupBy("user_id", "channel")
        .agg(F.min("event_time").alias("event_time"))
        .groupBy("user_id")
        .agg(F.min(struct("event_time", "channel"))["channel"].alias("channel"))
    )
