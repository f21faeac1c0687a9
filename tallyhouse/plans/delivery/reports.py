"""Product metrics computed from the event log.

Events are always aggregated before window functions are applied, so a window partition has at most
one row per day for each user or city, regardless of event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    hll_union_agg,
    lead,
    lit,
    percentile,
    posexplode,
    trunc,
    try_divide,
    when,
)

from tallyhouse.functions.dates import Period
from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.sketches import distinct_estimate, distinct_sketch
from tallyhouse.operators.outliers import fence_columns, outside_fences
from tallyhouse.operators.pooling import limit_partitions
from tallyhouse.operators.reshaping import explode_breakdowns, fill_series
from tallyhouse.plans.delivery import prepare
from tallyhouse.plans.delivery.prepare import get_city_names, is_order

FUNNEL_STAGES = ("main_page", "menu_page", "add_to_cart", prepare.ORDER)


def _with_city_name(metrics: DataFrame, lookups: DataFrame) -> DataFrame:
    joined = metrics.join(get_city_names(lookups), "city_id", "left")
    return joined.select("city_id", "city", *metrics.drop("city_id").columns)


def ordering_users(events: DataFrame, period: Period, *group_cols: str) -> DataFrame:
    """Count the distinct signed-in users who ordered (``dau``) on each day with orders."""
    return (
        events.filter(is_order() & period.holds("log_date"))
        .groupBy(*group_cols, "log_date")
        .agg(count_distinct("user_id").alias("dau"))
    )


def compute_conversion(
    events: DataFrame, lookups: DataFrame, period: Period
) -> DataFrame:
    """Compute the percentage of active users who ordered, by city and day."""
    daily_metrics = (
        events.filter(all_not_null("user_id") & period.holds("log_date"))
        .groupBy("city_id", "log_date", "user_id")
        .agg(bool_or(is_order()).alias("ordered"))
        .groupBy("city_id", "log_date")
        .agg(
            count("*").alias("active_users"),
            count_if("ordered").alias("ordering_users"),
        )
        .withColumn("conversion_percent", percent("ordering_users", "active_users"))
    )
    return _with_city_name(daily_metrics, lookups)


def average_check(events: DataFrame, lookups: DataFrame, period: Period) -> DataFrame:
    """Compute average revenue per buyer and per order, by city and month."""
    monthly_metrics = (
        prepare.get_distinct_priced_orders(events, period)
        .groupBy("city_id", trunc("log_date", "month").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            count_distinct("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("average_check", try_divide("revenue", "buyers"))
        .withColumn("revenue_per_order", try_divide("revenue", "orders"))
    )
    return _with_city_name(monthly_metrics, lookups)


def with_cohort_size(
    retention_counts: DataFrame, cohort_col: str, age_col: str
) -> DataFrame:
    """Add the cohort size (``retained_users`` at age 0) and the retention percentage."""
    initial_users = when(col(age_col) == 0, col("retained_users"))
    cohort_size = F.max(initial_users).over(Window.partitionBy(cohort_col))
    cohorts = retention_counts.select(
        cohort_col, age_col, cohort_size.alias("cohort_users"), "retained_users"
    )
    return cohorts.withColumn(
        "retention_percent", percent("retained_users", "cohort_users")
    )


def retention_cohorts(events: DataFrame, period: Period) -> DataFrame:
    """Compute day-N retention for each daily cohort of users first seen in the period.

    Scans the full log: earlier events determine which users are new, and later events determine
    which are retained.
    """
    retention_counts = (
        events.filter(all_not_null("user_id", "log_date"))
        .select("user_id", "log_date")
        .distinct()
        .withColumn(
            "cohort_date", F.min("log_date").over(Window.partitionBy("user_id"))
        )
        .filter(period.holds("cohort_date"))
        .groupBy("cohort_date", datediff("log_date", "cohort_date").alias("day_number"))
        .agg(count("*").alias("retained_users"))
    )
    return with_cohort_size(retention_counts, "cohort_date", "day_number")


def build_funnel(events: DataFrame, period: Period) -> DataFrame:
    """Count visitors per city who completed each stage and all preceding stages, in any order.

    Each visitor's events are aggregated into a bitmask, one bit per stage, before the shuffle.
    """
    event = col("event")
    stage_bit = coalesce(
        *[when(event == name, 1 << i) for i, name in enumerate(FUNNEL_STAGES)]
    )
    masks = [(2 << i) - 1 for i in range(len(FUNNEL_STAGES))]
    stage_counts = [count_if(col("seen").bitwiseAND(mask) == mask) for mask in masks]
    return (
        events.filter(all_not_null("visitor_id") & period.holds("log_date"))
        .groupBy("city_id", "visitor_id")
        .agg(bit_or(stage_bit).alias("seen"))
        .groupBy("city_id")
        .agg(array(*stage_counts).alias("counts"))
        .select("*", posexplode("counts").alias("index", "visitors"))
        .select(
            "city_id",
            (col("index") + 1).alias("stage"),
            get(lit(list(FUNNEL_STAGES)), "index").alias("event"),
            "visitors",
            percent("visitors", get("counts", col("index") - 1)).alias(
                "percent_of_previous"
            ),
            percent("visitors", get("counts", 0)).alias("percent_of_first"),
        )
    )


def detect_dau_anomalies(events: DataFrame, period: Period) -> DataFrame:
    """Return a gap-filled daily ``dau`` series for each city with orders, flagging IQR outliers."""
    dau = ordering_users(
        events.filter(all_not_null("user_id", "city_id")), period, "city_id"
    )
    quartiles = percentile("dau", [0.25, 0.75]).over(Window.partitionBy("city_id"))
    return (
        fill_series(dau, ["city_id"], "log_date", period.days())
        .withColumns(fence_columns(quartiles[0], quartiles[1]))
        .withColumn("is_anomaly", outside_fences("dau"))
    )


def compute_order_delays(events: DataFrame) -> DataFrame:
    """Count dated orders by ingestion delay, the days from ``log_date`` to first arrival.

    ``arrived_percent`` is the cumulative percentage of orders received within that delay, which
    shows how long daily metrics keep changing. ``resent_copies`` counts duplicate rows. Orders with
    no arrival time are grouped under a null delay and excluded from the percentages.
    """
    delay = col("days_late")
    known_delay_orders = when(all_not_null("days_late"), col("orders"))
    # There is only one row per delay value, so these unpartitioned windows stay small.
    cumulative_window = Window.orderBy(delay.asc_nulls_first())
    global_window = Window.partitionBy()
    return (
        events.filter(is_order() & all_not_null("log_date"))
        .groupBy(*events.drop("received_at").columns)
        .agg(
            F.min("received_at").cast("date").alias("arrived"),
            count("*").alias("copies"),
        )
        .groupBy(datediff("arrived", "log_date").alias("days_late"))
        .agg(
            count("*").alias("orders"), F.sum(col("copies") - 1).alias("resent_copies")
        )
        .withColumn(
            "arrived_percent",
            percent(
                F.sum(known_delay_orders).over(cumulative_window),
                F.sum(known_delay_orders).over(global_window),
            ),
        )
    )


def estimate_active_users(events: DataFrame) -> DataFrame:
    """Estimate each city's distinct users per day, per month and over the full log.

    Only the daily HyperLogLog sketches are built from events; coarser grains merge those sketches.
    """
    daily_sketches = (
        limit_partitions(events.filter(all_not_null("user_id", "log_date")))
        .groupBy("city_id", "log_date")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    period_starts = {
        "day": col("log_date"),
        "month": trunc("log_date", "month"),
        "all": lit(None),
    }
    return (
        explode_breakdowns(daily_sketches, period_starts, "grain", "period_start")
        .groupBy("city_id", "grain", "period_start")
        .agg(distinct_estimate(hll_union_agg("users")).alias("users_estimate"))
    )


def build_daily_dashboard(events: DataFrame, period: Period) -> DataFrame:
    """Compute the dashboard metrics for each day in the period with active users.

    ``ltv_to_date`` is cumulative revenue divided by cumulative distinct buyers. Counting each buyer
    on their first purchase date turns that distinct count into a running sum. The day after the
    period is read only to compute next-day retention.
    """
    log_date = col("log_date")
    has_purchase = all_not_null("revenue")
    user_window = Window.partitionBy("user_id").orderBy("log_date")
    events_in_range = events.filter(period.extended(1).holds("log_date"))
    user_days = prepare.aggregate_user_days(
        prepare.activity(events_in_range)
    ).withColumns(
        {
            "came_back": datediff(lead(log_date).over(user_window), log_date) == 1,
            "first_purchase": has_purchase & (count("revenue").over(user_window) == 1),
        }
    )
    daily_metrics = (
        user_days.filter(period.holds(log_date))
        .groupBy("log_date")
        .agg(
            count("*").alias("active_users"),
            count_if(col("orders") > 0).alias("dau"),
            sum_or_zero("revenue").alias("revenue"),
            count_if(has_purchase).alias("buyers"),
            count_if("first_purchase").alias("new_buyers"),
            count_if("came_back").alias("returning"),
        )
    )
    cumulative_window = Window.orderBy("log_date")
    ltv = try_divide(
        F.sum("revenue").over(cumulative_window),
        F.sum("new_buyers").over(cumulative_window),
    )
    return daily_metrics.select(
        "log_date",
        "active_users",
        "dau",
        percent("dau", "active_users").alias("conversion_percent"),
        "revenue",
        try_divide("revenue", "buyers").alias("average_check"),
        ltv.alias("ltv_to_date"),
        percent("returning", "active_users").alias("next_day_retention_percent"),
    )
