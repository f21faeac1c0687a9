"""Datasets for a property agency's dashboard.

The dashboard covers the full archive and all settlement types, excluding outliers. Advert
removal is a proxy for a sale, so ``removed_percent`` and ``avg_days_on_market`` measure how
easily flats sell.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, trunc, when

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.group_figures import join_lookup
from tallyhouse.operators.reshaping import explode_breakdowns
from tallyhouse.plans.codes import select_code_lookup
from tallyhouse.plans.listings import prepare

# Each tile groups a region's adverts by the column of the same name.
TILES = (
    "region",
    "settlement",
    "settlement_type",
    "rooms",
    "activity_segment",
    "publication_month",
    "removal_month",
)


def build_detail_dataset(
    adverts: DataFrame, flats: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per advert in a known settlement, with all dashboard filter columns."""
    settlement_types = select_code_lookup(
        lookups, "settlement_type", "type_id", "settlement_type"
    )
    trimmed_flats = join_lookup(prepare.trim_flats(flats), settlement_types, "type_id")
    return prepare.with_region_and_segment(
        prepare.join_adverts_to_flats(adverts, trimmed_flats), lookups
    ).select(
        *prepare.LISTING_COLUMNS,
        "settlement",
        "settlement_type",
        "is_apartment",
        trunc("first_day_exposition", "month").alias("publication_month"),
        trunc("removed_on", "month").alias("removal_month"),
    )


def aggregate_tiles(detail_df: DataFrame) -> DataFrame:
    """Compute all tiles in one aggregation, with a row per ``tile``, ``region`` and ``label``."""
    labels = {name: col(name).cast("string") for name in TILES}
    days = col("days_exposition")
    return (
        explode_breakdowns(detail_df, labels, "tile", "label")
        .groupBy("tile", "region", "label")
        .agg(
            count("*").alias("adverts"),
            count(days).alias("removed"),
            percent(count(days), count("*")).alias("removed_percent"),
            avg(when(days >= 0, days)).alias("avg_days_on_market"),
            avg("last_price").alias("avg_price"),
            avg("costs").alias("avg_costs"),
            avg("total_area").alias("avg_total_area"),
        )
    )
