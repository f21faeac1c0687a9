"""Entry points that each run one catering report on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catering import audits, models, prepare, reports
from tallyhouse.sources.tables import read_table, read_tables


def _load_venue_counts(
    spark: SparkSession, data_dir: str, *price_columns: str
) -> DataFrame:
    venues, prices = read_tables(spark, data_dir, "venues", "venue_prices")
    return prepare.count_venues(venues, prices, *price_columns)


def venue_price_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the free-text prices alongside their parsed numeric values."""
    return prepare.parse_prices(read_table(spark, data_dir, "venue_prices")).drop(
        "price"
    )


def venues_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue directory joined to its price records."""
    return prepare.merge_venues(*read_tables(spark, data_dir, "venues", "venue_prices"))


def venue_implicit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate venue listings for manual review."""
    return audits.find_implicit_duplicates(venues_merged(spark, data_dir))


def venue_gaps_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing hours, ratings, seats and prices by venue category."""
    return audits.missing_values_by_category(
        _load_venue_counts(spark, data_dir, *audits.PRICE_COLUMNS)
    )


def venue_chain_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue names that are likely mislabelled as chain or independent."""
    venues = prepare.normalise_venues(read_table(spark, data_dir, "venues"))
    return audits.find_inconsistent_chain_flags(venues)


def venue_distribution(
    spark: SparkSession, data_dir: str, central_district: str = reports.CENTRAL_DISTRICT
) -> DataFrame:
    """Return the distribution of venues by category and by district."""
    return reports.venue_shares(_load_venue_counts(spark, data_dir), central_district)


def venue_chain_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of chain venues per category and overall."""
    return reports.chain_share(_load_venue_counts(spark, data_dir))


def venue_seats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seating statistics and outlier counts per category and overall."""
    return reports.seats_summary(_load_venue_counts(spark, data_dir))


def venue_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by category and by price class."""
    return reports.rating_means(_load_venue_counts(spark, data_dir, "price"))


def venue_top_chains(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the largest chains and their mean ratings."""
    return reports.top_chains(_load_venue_counts(spark, data_dir), top)


def venue_bill_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median bill per district."""
    return reports.bill_by_district(
        _load_venue_counts(spark, data_dir, "middle_avg_bill")
    )


def venue_coffee_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median price of a cup of coffee per district."""
    return reports.coffee_by_district(
        _load_venue_counts(spark, data_dir, "middle_coffee_cup")
    )


def venue_round_the_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues by whether they are open 24/7."""
    return reports.count_by_24_7_status(_load_venue_counts(spark, data_dir))


def venue_association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise associations between venue attributes."""
    return models.association_matrix(_load_venue_counts(spark, data_dir, "price"))


def venue_rating_phik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phi-K correlation of rating with each other venue attribute."""
    return models.rating_phi_k(_load_venue_counts(spark, data_dir, "price"))
