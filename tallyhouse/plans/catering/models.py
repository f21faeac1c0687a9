"""Association analysis of ratings and other venue attributes, and venue clustering."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, nullifzero

from tallyhouse.functions.phi_k import phi_k
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.operators.association import chi_square
from tallyhouse.operators.binning import replace_by_bins
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.plans.catering.prepare import COPIES
from tallyhouse.sources.scratch import materialize

ATTRIBUTES = ("category", "chain", "district", "is_24_7", "price", "rating", "seats")
NUMERIC_ATTRIBUTES = ("rating", "seats")
BINS = 10

# Price classes in ascending order.
PRICE_CLASSES = ("низкие", "ниже среднего", "средние", "выше среднего", "высокие")


def _compute_associations(
    venues: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    # Binning scans its input twice, so aggregate and materialize it to avoid recomputing the join.
    attribute_counts = materialize(
        venues.groupBy(*ATTRIBUTES).agg(F.sum(COPIES).alias(COPIES)), "profiles"
    )
    return chi_square(
        replace_by_bins(attribute_counts, NUMERIC_ATTRIBUTES, BINS), pairs, COPIES
    )


def association_matrix(venues: DataFrame) -> DataFrame:
    """Compute chi-square and Cramér's V for each attribute pair, weighted by ``copies``."""
    return _compute_associations(venues, list(combinations(ATTRIBUTES, 2)))


def rating_phi_k(venues: DataFrame) -> DataFrame:
    """Compute the phi-K correlation of rating with each other attribute, weighted by ``copies``."""
    pairs = [(name, "rating") for name in ATTRIBUTES if name != "rating"]
    correlation = phi_k(*map(col, ("chi2", "n", "levels_a", "levels_b")))
    return _compute_associations(venues, pairs).select(
        col("attribute_a").alias("attribute"), correlation.alias("phik")
    )


def _price_score() -> Column:
    return nullifzero(array_position(lit(list(PRICE_CLASSES)), col("price")))


def cluster_venues(merged: DataFrame, k: int = 5) -> DataFrame:
    """Cluster the merged venues that have a rating, seat count, price class and district."""
    features = materialize(
        merged.select("id", "district", "price", "rating", "seats")
        .withColumn("price_score", _price_score())
        .filter(all_not_null("district", "price_score", "rating", "seats")),
        "described-venues",
    )
    clustered = assign_clusters(
        features, ["rating", "seats", "price_score"], "district", k
    )
    return clustered.drop("price_score")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its mean rating, seat count and price score (1 to 5)."""
    return clustered.groupBy("cluster").agg(
        count("*").alias("venues"),
        avg("rating").alias("mean_rating"),
        avg("seats").alias("mean_seats"),
        avg(_price_score()).alias("mean_price_score"),
    )
