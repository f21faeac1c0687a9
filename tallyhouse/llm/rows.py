"""Shared column expressions that keep document handling consistent across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.sources.names import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or quotes."""
    return col(quoted(name))


def clean_text(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(column(name), lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document key that sorts by id, with null ids last.

    Duplicate rows share a key. Rows with the same id but different texts do not.
    """
    fields = {
        "nameless": column(id_column).isNull(),
        "id": column(id_column),
        "version": xxhash64(column(text_column)),
    }
    # Mark the fields nullable to match the schema read back from Parquet. Otherwise a join with
    # materialized keys would cast this side and reshuffle it, even if already partitioned by key.
    return struct(
        *(nullif(value, lit(None)).alias(name) for name, value in fields.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return transform(array(value), lambda x: body(x))[0]
