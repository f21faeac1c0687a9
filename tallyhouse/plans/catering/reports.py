"""Descriptive reports on venues, with each input row weighted by ``copies``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, try_divide, when

from tallyhouse.functions.numbers import sum_or_zero, weighted_mean
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.operators.joins import with_share
from tallyhouse.operators.outliers import compute_box_plot_stats
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshaping import (
    OVERALL,
    explode_breakdowns,
    append_null_row,
    with_overall,
)
from tallyhouse.plans.catering.prepare import COPIES

CENTRAL_DISTRICT = "Центральный административный округ"


def _count_venues_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col(COPIES)))


def _per_category_and_overall(venues: DataFrame, measure: str) -> DataFrame:
    """Expand rows so grouping by ``scope`` and ``category`` gives category and overall groups."""
    rows = append_null_row(venues.select("category", measure, COPIES))
    scoped = with_overall(rows, "category", "category")
    return scoped.filter(all_not_null("category") | (col("scope") == OVERALL))


def venue_shares(
    venues: DataFrame, central_district: str = CENTRAL_DISTRICT
) -> DataFrame:
    """Compute counts and shares by category, district, and category within ``central_district``."""
    breakdowns = {
        "category": col("category"),
        "district": col("district"),
        "central_category": when(col("district") == central_district, col("category")),
    }
    counts = (
        explode_breakdowns(venues, breakdowns, "breakdown", "label")
        .filter(all_not_null("label"))
        .groupBy("breakdown", "label")
        .agg(F.sum(COPIES).alias("venues"))
    )
    return with_share(counts, "venues", "share", ["breakdown"])


def chain_share(venues: DataFrame) -> DataFrame:
    """Compute chain and independent venue counts and the chain share, per category and overall."""
    counts = (
        _per_category_and_overall(venues, "chain")
        .groupBy("scope", "category")
        .agg(
            _count_venues_where(all_not_null("chain")).alias("total"),
            _count_venues_where(col("chain") == 1).alias("chain_venues"),
            _count_venues_where(col("chain") == 0).alias("independent_venues"),
        )
    )
    return counts.withColumn("share_chain", try_divide("chain_venues", "total"))


def seats_summary(venues: DataFrame) -> DataFrame:
    """Compute summary and box plot statistics for seat counts, per category and overall."""
    scoped = _per_category_and_overall(venues, "seats")
    return compute_box_plot_stats(
        scoped, "seats", ["scope", "category"], COPIES
    ).withColumnsRenamed(
        {stat: f"{stat}_seats" for stat in ("mean", "std", "min", "max")}
    )


def rating_means(venues: DataFrame) -> DataFrame:
    """Compute the mean rating by category and by price class."""
    breakdowns = {name: col(name) for name in ("category", "price")}
    return (
        explode_breakdowns(venues, breakdowns, "breakdown", "label")
        .filter(all_not_null("label"))
        .groupBy("breakdown", "label")
        .agg(
            _count_venues_where(all_not_null("rating")).alias("rated_venues"),
            weighted_mean("rating", COPIES).alias("mean_rating"),
        )
    )


def top_chains(venues: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` chains by outlet count, with chains keyed by name and category."""
    chains = (
        venues.filter((col("chain") == 1) & all_not_null("name", "category"))
        .groupBy("name", "category")
        .agg(
            _count_venues_where(all_not_null("id")).alias("outlets"),
            weighted_mean("rating", COPIES).alias("mean_rating"),
        )
    )
    return top_k(chains, k, [desc("outlets"), "name", "category"])


def bill_by_district(venues: DataFrame) -> DataFrame:
    """Compute the mean and exact median bill per district, including districts with no bills."""
    return _prices_by_district(venues, "middle_avg_bill", "bill")


def coffee_by_district(venues: DataFrame) -> DataFrame:
    """Compute the mean and exact median cappuccino price per district."""
    return _prices_by_district(venues, "middle_coffee_cup", "cup")


def _prices_by_district(venues: DataFrame, price_col: str, suffix: str) -> DataFrame:
    price_stats = percentiles(
        venues.filter(all_not_null("district")), price_col, [50], ["district"], COPIES
    )
    return price_stats.select(
        "district",
        col("n").alias("priced_venues"),
        try_divide("total", "n").alias(f"mean_{suffix}"),
        col("p50").alias(f"median_{suffix}"),
    )


def count_by_24_7_status(venues: DataFrame) -> DataFrame:
    """Count venues by whether they are open 24/7."""
    return venues.groupBy("is_24_7").agg(F.sum(COPIES).alias("venues"))
