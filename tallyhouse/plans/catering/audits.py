"""Data quality checks for the venue directory: duplicates, missing values and chain flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    spark_partition_id,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.text import is_placeholder
from tallyhouse.operators.duplicates import find_duplicates_by_key
from tallyhouse.plans.catering.prepare import COPIES

PRICE_COLUMNS = ("price", "middle_avg_bill", "middle_coffee_cup")
AUDITED_COLUMNS = ("hours", "rating", "seats", *PRICE_COLUMNS)


def find_implicit_duplicates(merged: DataFrame) -> DataFrame:
    """Return all merged rows with a duplicate name and address, sorted by address.

    The source partition ID is the last sort key. Without it, the sort could not spread a heavily
    duplicated row across multiple tasks.
    """
    listings = merged.select("id", "name", "address", "category", "district", "price")
    return (
        find_duplicates_by_key(
            listings.withColumn("_origin", spark_partition_id()), ["name", "address"]
        )
        .orderBy(asc_nulls_last("address"), "name", "id", "_origin")
        .drop("_origin")
    )


def missing_values_by_category(venues: DataFrame) -> DataFrame:
    """Count missing values in each of ``AUDITED_COLUMNS`` per category, weighted by ``copies``.

    If a column's missing share differs between categories, its values are not missing completely
    at random, and its overall mean is biased towards the categories that report it.
    """
    missing_counts = [
        sum_or_zero(when(~all_not_null(name), col(COPIES))).alias(name)
        for name in AUDITED_COLUMNS
    ]
    return (
        venues.groupBy("category")
        .agg(F.sum(COPIES).alias("venues"), *missing_counts)
        .unpivot(["category", "venues"], None, "column_name", "missing_count")
        .withColumn("missing_share", try_divide("missing_count", "venues"))
    )


def find_inconsistent_chain_flags(venues: DataFrame) -> DataFrame:
    """Find names in the normalised venue directory with inconsistent chain flags.

    A name is reported with a ``finding`` if its flags conflict, if it is a chain with one address
    or if it is independent with several. Rows without a valid name, address or flag are excluded.
    """
    is_chain = col("chain") == 1
    has_name_and_address = (
        all_not_null("name", "address")
        & ~is_placeholder("name")
        & ~is_placeholder("address")
    )
    name_stats = (
        venues.filter(has_name_and_address & col("chain").isin(0, 1))
        .groupBy("name")
        .agg(
            count_distinct("address").alias("addresses"),
            count_if(is_chain).alias("chain_rows"),
            count_if(~is_chain).alias("independent_rows"),
        )
    )
    has_chain_rows = col("chain_rows") > 0
    has_independent_rows = col("independent_rows") > 0
    finding = (
        when(has_chain_rows & has_independent_rows, "flags disagree")
        .when(has_chain_rows & (col("addresses") == 1), "chain at one address")
        .when(
            has_independent_rows & (col("addresses") > 1),
            "independent at several addresses",
        )
    )
    return name_stats.withColumn("finding", finding).filter(all_not_null("finding"))
