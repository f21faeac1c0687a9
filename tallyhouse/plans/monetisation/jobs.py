"""Rerunnable job for the monetisation study."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshaping import unpivot_reports
from tallyhouse.plans.monetisation import reports
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.tables import read_validated_tables

REPORT_KEYS = {
    "payer_share": [],
    "payer_share_by_race": ["race_id"],
    "purchase_amount_stats": [],
    "zero_purchase_share": [],
    "item_popularity": ["game_items"],
    "race_purchase_activity": ["race"],
}


def monetisation_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_by: str = "count_items",
    paid_only: bool = False,
) -> DataFrame:
    """Publish the six monetisation reports and return their metrics in long format.

    Zero-amount purchases are counted over the full log, then excluded from the item and race
    reports.
    """
    players, purchases, lookups = read_validated_tables(
        spark, data_dir, "players", "purchases", "lookups"
    )
    published_reports = Publisher(spark, output_dir).publish_all(
        {
            "purchase_amount_stats": lambda: reports.compute_amount_stats(purchases),
            "zero_purchase_share": lambda: reports.zero_purchase_share(purchases),
            "item_popularity": lambda: reports.item_popularity(
                purchases, lookups, order_by
            ),
            "race_purchase_activity": lambda: reports.compute_race_activity(
                players, purchases, lookups, paid_only
            ),
            "payer_share": lambda: reports.payer_share(players),
            "payer_share_by_race": lambda: reports.payer_share_by_race(
                players, lookups
            ),
        }
    )
    return unpivot_reports(published_reports, REPORT_KEYS)
