"""Rerunnable jobs for the catering market study and venue clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.duplicates import audit_duplicates
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.operators.reshaping import unpivot_reports
from tallyhouse.plans.catering import audits, models, prepare, reports
from tallyhouse.sources.delimited import read_source
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.tables import read_validated_tables

REPORT_KEYS = {
    "venue_distribution": ["breakdown", "label"],
    "venue_chain_share": ["scope", "category"],
    "venue_seats_summary": ["scope", "category"],
    "venue_rating_means": ["breakdown", "label"],
    "venue_top_chains": ["name", "category"],
    "venue_bill_by_district": ["district"],
    "venue_round_the_clock": ["is_24_7"],
}


def catering_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Publish merged venues, data quality tables and seven reports; return the reports unpivoted.

    The two inputs are joined once; all downstream steps read the published merged table.
    """
    publisher = Publisher(spark, output_dir)
    raw_venues, prices = (
        read_source(publisher, data_dir, name, input_format)
        for name in ("venues", "venue_prices")
    )
    merged = publisher.publish(
        "venues_merged", prepare.merge_venues(raw_venues, prices)
    )
    venues = merged.withColumn(prepare.COPIES, lit(1))
    published = publisher.publish_all(
        {
            "venue_rating_phik": lambda: models.rating_phi_k(venues),
            "venue_seats_summary": lambda: reports.seats_summary(venues),
            "venue_bill_by_district": lambda: reports.bill_by_district(venues),
            "venue_implicit_duplicates": lambda: audits.find_implicit_duplicates(
                merged
            ),
            "venue_missing_values": lambda: profile_columns(merged),
            "venue_exact_duplicates": lambda: audit_duplicates(merged),
            "venue_distribution": lambda: reports.venue_shares(venues),
            "venue_chain_share": lambda: reports.chain_share(venues),
            "venue_rating_means": lambda: reports.rating_means(venues),
            "venue_top_chains": lambda: reports.top_chains(venues),
            "venue_round_the_clock": lambda: reports.count_by_24_7_status(venues),
        }
    )
    return unpivot_reports(published, REPORT_KEYS)


def venue_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish five venue clusters and their profiles; return the clustered venues."""
    publisher = Publisher(spark, output_dir)
    merged = prepare.merge_venues(
        *read_validated_tables(spark, data_dir, "venues", "venue_prices")
    )
    clustered = publisher.publish("venue_clusters", models.cluster_venues(merged))
    publisher.publish("venue_cluster_profiles", models.cluster_profiles(clustered))
    return clustered
