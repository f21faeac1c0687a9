"""Detect and normalise labels that differ only in case or whitespace and so split a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.functions.text import normalise_text
from tallyhouse.operators.cleaning import map_values
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.operators.profiling import profile_values
from tallyhouse.sources.scratch import materialize


def find_spelling_variants(
    value_counts: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Find case and whitespace variants in the output of :func:`profile_values`.

    Each variant is mapped to its most frequent spelling, ``usual_value``, and that spelling's
    ``usual_count``. Ties go to the spelling that sorts first.
    """
    spellings = materialize(
        value_counts.filter(col("raw_value").isNotNull()).withColumn(
            "_form", normalise_text("raw_value")
        ),
        "spellings",
    )
    most_frequent = F.min(struct(-col("row_count"), "raw_value"))
    form_stats = spellings.groupBy(*by, "_form").agg(
        count("*").alias("_spellings"),
        most_frequent["raw_value"].alias("usual_value"),
        F.max("row_count").alias("usual_count"),
    )
    forms_with_variants = form_stats.filter(col("_spellings") > 1)
    return (
        join_group_stats(
            spellings, forms_with_variants, [*by, "_form"], group_size="_spellings"
        )
        .filter(col("raw_value") != col("usual_value"))
        .select(*by, "raw_value", "row_count", "usual_value", "usual_count")
    )


def normalise_spellings(df: DataFrame, column: str) -> DataFrame:
    """Replace each value in a string column with its most frequent spelling."""
    variants = find_spelling_variants(profile_values(df, [column]))
    return map_values(df, column, variants.select("raw_value", "usual_value"))
