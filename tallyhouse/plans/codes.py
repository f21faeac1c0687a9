"""Helpers for the shared ``lookups`` table, which holds one code list per ``kind``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.group_figures import join_lookup

# Maximum number of codes to inline in an IN filter; larger lists use a join.
MOST_LISTED_CODES = 100


def select_code_lookup(
    lookups: DataFrame, kind: str, code_alias: str, name_alias: str
) -> DataFrame:
    """Select the codes and names of one kind, aliased to match the table they describe."""
    return lookups.filter(col("kind") == kind).select(
        col("code").alias(code_alias), col("name").alias(name_alias)
    )


def filter_by_code_name(
    df: DataFrame, column: str, lookups: DataFrame, kind: str, name: str
) -> DataFrame:
    """Return the rows whose ``column`` holds a code of the given kind and name.

    A name rarely has more than one or two codes. They are collected eagerly so the filter can be
    pushed down to the scan as literals, enabling partition pruning and row group skipping.
    """
    codes = select_code_lookup(
        lookups.filter(col("name") == name), kind, column, "name"
    ).drop("name")
    code_values = [code for (code,) in codes.take(MOST_LISTED_CODES + 1)]
    if len(code_values) > MOST_LISTED_CODES:
        return join_lookup(df, codes, column, "inner")
    return df.filter(col(column).isin(code_values))
