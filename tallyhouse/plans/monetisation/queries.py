"""Monetisation report queries. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.monetisation import reports
from tallyhouse.sources.tables import read_table, read_tables


def payer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of registered players who have paid real money."""
    return reports.payer_share(read_table(spark, data_dir, "players"))


def payer_share_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of paying players for each race."""
    return reports.payer_share_by_race(
        *read_tables(spark, data_dir, "players", "lookups")
    )


def race_payer_significance(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Test whether each race's payer share differs significantly from the rest."""
    players, lookups = read_tables(spark, data_dir, "players", "lookups")
    return reports.compute_payer_share_significance(players, lookups, confidence)


def purchase_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for purchase amounts."""
    return reports.compute_amount_stats(read_table(spark, data_dir, "purchases"))


def zero_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of zero-amount purchases, which reports on paid purchases exclude."""
    return reports.zero_purchase_share(read_table(spark, data_dir, "purchases"))


def item_popularity(
    spark: SparkSession, data_dir: str, order_by: str = "count_items"
) -> DataFrame:
    """Return each item's sales count and its share of all sales and buyers."""
    return reports.item_popularity(
        *read_tables(spark, data_dir, "purchases", "lookups"), order_by
    )


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affinity metrics for items bought by the same players, for cross-selling."""
    return reports.compute_item_affinity(
        *read_tables(spark, data_dir, "purchases", "lookups")
    )


def item_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ABC classification of items to show revenue concentration."""
    return reports.classify_items_by_revenue(
        *read_tables(spark, data_dir, "purchases", "lookups")
    )


def race_purchase_activity(
    spark: SparkSession, data_dir: str, paid_only: bool = False
) -> DataFrame:
    """Return purchase frequency and spend metrics for each race."""
    tables = read_tables(spark, data_dir, "players", "purchases", "lookups")
    return reports.compute_race_activity(*tables, paid_only)


def purchase_exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles and tail percentiles of purchase amounts, per item and overall."""
    return reports.compute_amount_percentiles(read_table(spark, data_dir, "purchases"))


def approx_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and amount quartiles per item in one pass with minimal shuffle."""
    return reports.estimate_item_profile(read_table(spark, data_dir, "purchases"))
