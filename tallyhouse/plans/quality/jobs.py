"""Repeatable profiling job for newly delivered source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.profiling import profile_columns, preview
from tallyhouse.operators.reshaping import union_with_label
from tallyhouse.sources.delimited import read_source
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.tables import read_with_stored_schema

RAW_FILES = ("video_games", "venues", "venue_prices", "investments", "fund_returns")


def source_column_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Publish a column profile and a five-row preview of each raw table; return the profile.

    Tables are read with their stored schema rather than the declared one to expose schema drift;
    text files are ingested first. Empty strings and non-finite numbers count as missing.
    """
    publisher = Publisher(spark, output_dir)
    if input_format == "parquet":
        tables = {
            name: read_with_stored_schema(spark, data_dir, name) for name in RAW_FILES
        }
    else:
        tables = {
            name: read_source(publisher, data_dir, name, input_format)
            for name in RAW_FILES
        }

    def transform_and_union(transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_with_label(
            {name: transform(tables[name]) for name in tables}, "table_name"
        )

    published = publisher.publish_all(
        {
            "source_column_profile": lambda: transform_and_union(
                lambda df: profile_columns(blanks_to_null(df))
            ),
            "source_preview": lambda: transform_and_union(preview),
        }
    )
    return published["source_column_profile"]
