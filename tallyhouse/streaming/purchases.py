"""Streaming sales aggregates for game items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.plans.monetisation.reports import is_paid, get_item_names
from tallyhouse.streaming.deduplication import deduplicate_stream
from tallyhouse.streaming.live_table import LiveTable, ShardedTable, upsert_on


def item_sales(lookups: DataFrame) -> LiveTable:
    """Define a live table of paid and free purchases, revenue and exact distinct buyers per item.

    Buyer state is keyed by (item, buyer) rather than stored as a set per item, so a best-selling
    item does not skew the state towards one task. Duplicate purchase rows are each counted.
    """

    def aggregate_sales(purchases_df: DataFrame) -> DataFrame:
        buyers_df = purchases_df.filter(is_paid() & all_not_null("id"))
        new_buyers_df = deduplicate_stream(
            buyers_df.select("item_code", col("id").alias("new_buyer"))
        )
        return (
            purchases_df.select("item_code", "amount")
            .unionByName(new_buyers_df, allowMissingColumns=True)
            .groupBy("item_code")
            .agg(
                count_if(is_paid()).alias("paid_purchases"),
                sum_or_zero(when(is_paid(), col("amount"))).alias("paid_amount"),
                count("new_buyer").alias("buyers"),
                count_if(col("amount") == 0).alias("zero_purchases"),
            )
            .join(get_item_names(lookups), "item_code", "left")
        )

    return ShardedTable(
        name="live_item_sales",
        source="purchases",
        schema=(
            "item_code bigint, game_items string, paid_purchases bigint, paid_amount double,"
            " buyers bigint, zero_purchases bigint"
        ),
        changes=aggregate_sales,
        merge=upsert_on("item_code"),
    )
