"""Data profiling: null counts, value frequencies and nullity correlation.

Each profile covers all columns in a single scan.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.functions.text import is_placeholder
from tallyhouse.operators.joins import with_totals
from tallyhouse.sources.names import quoted
from tallyhouse.sources.scratch import materialize


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows as JSON in a ``record`` column, so all previews share a schema.

    The rows are fetched eagerly from as few files as needed. A limit left in the query plan of a
    write would launch a task for every file.
    """
    as_json = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    records = lit([record for (record,) in as_json.take(rows)]).cast("array<string>")
    return df.sparkSession.tvf.explode(records).toDF("record")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its non-null and null counts."""
    counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    names, types = zip(*df.dtypes, strict=True)
    missing_count = col("row_count") - col("filled_count")
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
        .select("row_count", posexplode("counts").alias("position", "filled_count"))
        .select(
            _label_at(names, "position").alias("column_name"),
            _label_at(types, "position").alias("data_type"),
            "row_count",
            "filled_count",
            missing_count.alias("missing_count"),
            try_divide(missing_count, "row_count").alias("missing_share"),
        )
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and null fraction of each column that contains nulls."""
    columns_with_nulls = profile_columns(df).filter(col("missing_count") > 0)
    return columns_with_nulls.select("column_name", "missing_count", "missing_share")


def profile_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct value of the string ``columns``, null included, and flag placeholders."""
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("is_placeholder", is_placeholder("raw_value"))
    )


def summarise_row_loss(row_counts: DataFrame) -> DataFrame:
    """Report how many rows each pipeline step removes, with one row per ``step``.

    ``row_counts`` has a single row: the initial count, followed by the count after each step in a
    column named for that step. ``lost_percent`` is cumulative and relative to the initial count.
    """
    initial_count = col(row_counts.columns[0])
    steps = [
        struct(
            lit(position).alias("position"),
            lit(step).alias("step"),
            col(prev_step).alias("rows_before"),
            col(step).alias("rows_after"),
            (col(prev_step) - col(step)).alias("removed_rows"),
            percent(initial_count - col(step), initial_count).alias("lost_percent"),
        )
        for position, (prev_step, step) in enumerate(
            pairwise(row_counts.columns), start=1
        )
    ]
    return row_counts.select(inline(array(*steps)))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between the null indicators of each pair of columns.

    Columns that are never null or always null are excluded. Rows are first aggregated by null
    pattern, so column pairs are generated only once per pattern.
    """
    is_null_sql = ", ".join(f"{quoted(name)} IS NULL" for name in df.columns)
    patterns = materialize(
        df.groupBy(expr(f"array({is_null_sql}) AS gaps")).count(), "gap-patterns"
    )
    null_flags = explode(map_from_arrays(lit(df.columns), "gaps"))
    missing, other = col("missing"), col("other")

    # Cast counts to decimal: their products can overflow a long and must cancel exactly.
    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count"))).cast("decimal(18,0)")

    pairs = (
        patterns.select("*", null_flags.alias("missing", "is_missing"))
        .filter("is_missing")
        .select("count", "missing", null_flags.alias("other", "also_missing"))
        .groupBy(
            least(missing, other).alias("column_a"),
            greatest(missing, other).alias("column_b"),
        )
        .agg(
            count_where(missing < other).alias("in_a"),
            count_where(missing > other).alias("in_b"),
            count_where((missing < other) & col("also_missing")).alias("in_both"),
        )
    )
    n, nulls_a, nulls_b, nulls_both = map(col, ("n", "in_a", "in_b", "in_both"))
    var_product = (nulls_a * (n - nulls_a)).cast("double") * (
        nulls_b * (n - nulls_b)
    ).cast("double")
    return (
        with_totals(pairs, patterns.agg(count_where(lit(True)).alias("n")))
        .filter(var_product > 0)
        .select(
            "column_a",
            "column_b",
            nulls_both.cast("bigint").alias("both_missing"),
            (
                (n * nulls_both - nulls_a * nulls_b).cast("double") / sqrt(var_product)
            ).alias("correlation"),
        )
    )


def _label_at(labels: Sequence[str], position_col: str) -> Column:
    return get(lit(list(labels)), position_col)
