"""Data quality audits of the raw inputs. Each reads its input tables from a data directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, lower

from tallyhouse.functions.text import strip_white_space
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.duplicates import audit_duplicates
from tallyhouse.operators.foreign_keys import audit_foreign_key
from tallyhouse.operators.profiling import profile_values
from tallyhouse.operators.reshaping import union_with_label
from tallyhouse.operators.spellings import find_spelling_variants
from tallyhouse.operators.typos import find_typo_candidates
from tallyhouse.plans.codes import select_code_lookup
from tallyhouse.sources.tables import read_table

KEYLESS_TABLES = (
    "purchases",
    "delivery_events",
    "video_games",
    "venues",
    "venue_prices",
    "investments",
    "fund_returns",
)

# String columns expected to hold categorical or numeric values.
SCANNED_COLUMNS = {
    "video_games": (
        "platform",
        "genre",
        "rating",
        "year_of_release",
        "eu_sales",
        "jp_sales",
        "user_score",
    ),
    "venues": ("category", "district", "hours"),
}

# String columns that reports use as grouping keys or in exact-match filters.
LABEL_COLUMNS = {
    "talks": ("main_tag", "speaker_occupation"),
    "video_games": ("platform", "genre"),
    "venues": ("category", "district"),
    "venue_prices": ("price",),
    "investments": ("market",),
    "delivery_events": ("event", "channel"),
    "advertising_spend": ("channel",),
    "lookups": ("country",),
}

# Manually entered columns. Short labels give too many false positives at edit distance 1.
FREE_TEXT_COLUMNS = {
    "video_games": ("name", "genre"),
    "venues": ("name",),
    "investments": ("market",),
}
MIN_TYPO_LABEL_LENGTH = 5

# Foreign keys that reference another table's ``id``, and those that reference a lookup code.
ID_FOREIGN_KEYS = {
    "purchases.id": "players",
    "adverts.id": "flats",
    "flats.id": "adverts",
    "venue_prices.id": "venues",
}
LOOKUP_FOREIGN_KEYS = {
    "players.race_id": "race",
    "purchases.item_code": "item",
    "talks.event_id": "conference",
    "flats.city_id": "settlement",
    "flats.type_id": "settlement_type",
    "delivery_events.city_id": "delivery_city",
}


def source_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each input table that has no guaranteed unique key."""
    audits = {
        name: audit_duplicates(read_table(spark, data_dir, name))
        for name in KEYLESS_TABLES
    }
    return union_with_label(audits, "table_name")


def source_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference a missing id or lookup code, for each foreign key."""

    def read_key_column(table: str, column: str) -> DataFrame:
        return blanks_to_null(read_table(spark, data_dir, table).select(column))

    lookups = read_table(spark, data_dir, "lookups")
    targets = {
        key: read_key_column(table, "id") for key, table in ID_FOREIGN_KEYS.items()
    }
    for key, kind in LOOKUP_FOREIGN_KEYS.items():
        targets[key] = select_code_lookup(lookups, kind, "code", "name").select("code")
    audits = {
        key: audit_foreign_key(read_key_column(*key.split(".")), target)
        for key, target in targets.items()
    }
    return union_with_label(audits, "foreign_key")


def category_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw categorical values to reveal misspellings and missing-value placeholders."""
    return _scan_values(spark, data_dir, SCANNED_COLUMNS)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label variants that would split a report group, each with its most frequent spelling.

    Lookup names are compared within their ``kind`` and reported as, e.g., ``name of item``.
    """
    grouped_names = read_table(spark, data_dir, "lookups").groupBy(
        lit("lookups").alias("table_name"),
        concat(lit("name of "), "kind").alias("column_name"),
        col("name").alias("raw_value"),
    )
    value_counts = _scan_values(spark, data_dir, LABEL_COLUMNS).unionByName(
        grouped_names.agg(count("*").alias("row_count")), allowMissingColumns=True
    )
    return find_spelling_variants(value_counts, ["table_name", "column_name"])


def source_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game titles, genres, venue names and markets one edit from a more frequent value."""
    group_keys = ["table_name", "column_name"]
    normalised_label = lower(strip_white_space("raw_value"))
    label_counts = (
        _scan_values(spark, data_dir, FREE_TEXT_COLUMNS)
        .groupBy(*group_keys, normalised_label.alias("label"))
        .agg(F.sum("row_count").alias("label_rows"))
    )
    return find_typo_candidates(
        label_counts.filter(length("label") >= MIN_TYPO_LABEL_LENGTH), group_keys
    )


def _scan_values(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    profiles = {
        table: profile_values(read_table(spark, data_dir, table), columns[table])
        for table in columns
    }
    return union_with_label(profiles, "table_name")
