"""Streaming delivery metrics. Late events are always included, and duplicates are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    current_timestamp,
    datediff,
    explode,
    lit,
    struct,
    trunc,
)

from tallyhouse.functions.predicates import all_not_null
from tallyhouse.plans.delivery.prepare import is_order, filter_priced_order_events
from tallyhouse.plans.delivery.reports import with_cohort_size
from tallyhouse.plans.delivery.value import customer_values
from tallyhouse.streaming.deduplication import deduplicate_stream
from tallyhouse.streaming.live_table import (
    LiveTable,
    LoggedTable,
    ShardedTable,
    upsert_on,
)


def daily_active_users() -> LiveTable:
    """Define a live count of distinct signed-in users who ordered, per city and day, sharded by month."""

    def compute_changes(events: DataFrame) -> DataFrame:
        orders = events.filter(is_order() & all_not_null("log_date"))
        return (
            deduplicate_stream(orders.select("city_id", "log_date", "user_id"))
            .groupBy("city_id", "log_date")
            .agg(count("user_id").alias("dau"))
        )

    return ShardedTable(
        name="live_daily_active_users",
        source="delivery_events",
        schema="city_id bigint, log_date date, dau bigint",
        changes=compute_changes,
        merge=upsert_on("city_id", "log_date"),
        shard="year(log_date) * 100 + month(log_date)",
    )


def customer_ltv(compact_every: int = 50) -> LiveTable:
    """Define a live table of each customer's priced order count and lifetime value.

    Each micro-batch writes only the customers it updates.
    """

    def compute_changes(events: DataFrame) -> DataFrame:
        orders = deduplicate_stream(filter_priced_order_events(events))
        return customer_values(orders).drop("first_order_date")

    return LoggedTable(
        name="live_customer_ltv",
        source="delivery_events",
        schema="user_id bigint, orders bigint, ltv double, last_order_date date",
        changes=compute_changes,
        keys=("user_id",),
        compact_every=compact_every,
    )


def retention_cohorts() -> LiveTable:
    """Define a live weekly retention table; a late event can move its user to an earlier cohort.

    The state holds each user's active weeks. When a user has a new active week, their previous
    contributions to the retention counts are retracted and the updated ones are added, so the cost
    of a micro-batch is proportional to the number of users in it.
    """
    return ShardedTable(
        name="live_retention_cohorts",
        source="delivery_events",
        schema=(
            "cohort_week date, week_number int, cohort_users bigint, retained_users bigint,"
            " retention_percent double"
        ),
        changes=_users_with_new_weeks,
        merge=_merge_retention_changes,
    )


def _users_with_new_weeks(events: DataFrame) -> DataFrame:
    """Return the active weeks ``before`` and ``after`` this micro-batch for users with a new week."""
    visits = events.filter(all_not_null("user_id", "log_date")).select(
        "user_id", trunc("log_date", "week").alias("week")
    )
    # In a stream this is the micro-batch timestamp: constant within a batch and unchanged on replay.
    batch_time = current_timestamp()
    users = (
        deduplicate_stream(visits)
        .withColumn("added", batch_time)
        .groupBy("user_id")
        .agg(collect_list(struct("week", "added")).alias("weeks"))
        .withColumn("now", batch_time)
    )
    existing_weeks = F.filter("weeks", lambda entry: entry["added"] != col("now"))
    return users.select(
        existing_weeks["week"].alias("before"), col("weeks.week").alias("after")
    )


def _merge_retention_changes(cells: DataFrame, users: DataFrame) -> DataFrame:
    def compute_deltas(weeks_col: str, sign: int) -> DataFrame:
        week_number = (datediff("week", "cohort_week") / 7).cast("int")
        return users.select(
            array_min(weeks_col).alias("cohort_week"), explode(weeks_col).alias("week")
        ).select("cohort_week", week_number, lit(sign))

    retention_counts = (
        cells.select("cohort_week", "week_number", "retained_users")
        .union(compute_deltas("before", -1))
        .union(compute_deltas("after", 1))
        .groupBy("cohort_week", "week_number")
        .agg(F.sum("retained_users").alias("retained_users"))
        .filter(col("retained_users") > 0)
    )
    return with_cohort_size(retention_counts, "cohort_week", "week_number")
