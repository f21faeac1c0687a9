"""Customer lifetime value (LTV) and acquisition payback metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tallyhouse.functions.dates import Period
from tallyhouse.functions.numbers import finite, sum_or_zero
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.reshaping import fill_series
from tallyhouse.plans.delivery.prepare import (
    get_first_touch_channels,
    filter_priced_order_events,
    get_distinct_priced_orders,
)
from tallyhouse.sources.scratch import materialize


def customer_values(orders: DataFrame) -> DataFrame:
    """Aggregate deduplicated priced orders by user; supports batch and streaming input."""
    return orders.groupBy("user_id").agg(
        count("*").alias("orders"),
        F.sum("revenue").alias("ltv"),
        F.min("log_date").alias("first_order_date"),
        F.max("log_date").alias("last_order_date"),
    )


def compute_ltv_by_channel(events: DataFrame, period: Period) -> DataFrame:
    """Compute total, mean and exact median customer LTV by first-touch channel."""
    customers = customer_values(get_distinct_priced_orders(events, period)).join(
        get_first_touch_channels(events), "user_id", "left"
    )
    # Floating-point sums can differ on task retry, sending a row to a different shuffle partition.
    # Materialize them first so that retries cannot drop or double-count customers.
    customer_ltv = materialize(customers.select("channel", "ltv"), "customer-values")
    channel_stats = percentiles(customer_ltv, "ltv", [50], ["channel"], rescan=True)
    return channel_stats.select(
        "channel",
        col("n").alias("customers"),
        col("total").alias("total_ltv"),
        try_divide("total", "n").alias("mean_ltv"),
        col("p50").alias("median_ltv"),
    )


def compute_acquisition_payback(
    events: DataFrame, spend: DataFrame, period: Period
) -> DataFrame:
    """Compare advertising spend with attributed revenue for each channel and day in the period.

    ``spend`` has the columns ``channel``, ``spend_date`` and ``spend``. A customer's acquisition
    date is that of their first priced order in the full log. Only customers acquired in the period
    are included, since its spend did not acquire the others. Their revenue is attributed to their
    first-touch channel.

    The ``_to_date`` columns (customer acquisition cost, LTV and return on ad spend) are cumulative
    from the start of the period. ``paid_back`` is true when cumulative revenue covers cumulative
    spend. Both it and the return on ad spend are null while spend is zero or fully refunded.
    """
    acquired_customers = (
        filter_priced_order_events(events)
        .groupBy("user_id")
        .agg(F.min("log_date").alias("won_on"))
        .filter(period.holds("won_on"))
    )
    attributed_revenue = (
        get_distinct_priced_orders(events, period)
        .groupBy("user_id", "log_date")
        .agg(F.sum("revenue").alias("revenue"))
        .join(
            acquired_customers.join(
                get_first_touch_channels(events), "user_id", "left"
            ),
            "user_id",
        )
        .withColumn("new_customers", (col("log_date") == col("won_on")).cast("int"))
    )
    period_spend = spend.filter(period.holds("spend_date")).select(
        "channel", col("spend_date").alias("log_date"), finite("spend").alias("spend")
    )
    daily_metrics = (
        attributed_revenue.unionByName(period_spend, allowMissingColumns=True)
        .groupBy("channel", "log_date")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("spend", "new_customers", "revenue")
            ]
        )
    )

    def cumulative_sum(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("channel").orderBy("log_date"))

    spend_to_date, customers_to_date, revenue_to_date = map(
        cumulative_sum, ("spend", "new_customers", "revenue")
    )
    # Round because charges and their refunds may not cancel out exactly in floating point.
    has_spend = F.round(spend_to_date, 6) > 0
    return fill_series(
        daily_metrics, ["channel"], "log_date", period.days()
    ).withColumns(
        {
            "cost_per_customer_to_date": try_divide(spend_to_date, customers_to_date),
            "ltv_to_date": try_divide(revenue_to_date, customers_to_date),
            "return_on_spend_to_date": when(has_spend, revenue_to_date / spend_to_date),
            "paid_back": when(has_spend, revenue_to_date >= spend_to_date),
        }
    )
