"""Reshaping operators for unpivoting columns and filling gaps in a series."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    lit,
    map_from_entries,
    stack,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

OVERALL = "all"


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending each one's name as ``label_col``."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def explode_breakdowns(
    df: DataFrame, dimensions: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Emit each row once per dimension, adding its name and value as new columns.

    Grouping by ``name_col`` and ``value_col`` then yields several breakdowns from a single scan.
    """
    stack_args = [
        arg for label, column in dimensions.items() for arg in (lit(label), column)
    ]
    return df.select(
        "*", stack(lit(len(dimensions)), *stack_args).alias(name_col, value_col)
    )


def with_overall(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Duplicate each row so grouping by ``scope`` and ``key`` yields per-key and overall results.

    One copy keeps its key and has the given ``scope``; the other has the scope ``'all'`` and a
    null key.
    """
    exploded = df.withColumn("scope", explode(array(lit(scope), lit(OVERALL))))
    return exploded.withColumn(key, when(col("scope") == scope, col(key)))


def create_single_row(
    spark: SparkSession, values: Mapping[str, object], data_type: str
) -> DataFrame:
    """Create a single-row DataFrame from named values of one type, such as observed counts."""
    columns = [lit(value).cast(data_type).alias(name) for name, value in values.items()]
    return spark.range(0, 1, numPartitions=1).select(*columns)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append a row of nulls so that a grand total appears even when the input is empty."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).select(*null_cols)
    )


def fill_series(
    df: DataFrame, by: Sequence[str], step_col: str, steps: Column
) -> DataFrame:
    """Return one row per group and element of ``steps``, filling missing measures with 0.

    ``steps`` must be a non-empty array. ``df`` must be aggregated to one row per group and non-null
    ``step_col``, so group size is bounded by the series length. All other columns are measures.
    """
    measures = [name for name in df.columns if name not in (*by, step_col)]
    measures_by_step = map_from_entries(
        collect_list(struct(step_col, struct(*measures)))
    )
    step_values = try_element_at("_known", col(step_col))
    return (
        df.groupBy(*by)
        .agg(measures_by_step.alias("_known"))
        .withColumn("_steps", steps)
        # With a plain explode, Spark would build the array per input row to check it is non-empty.
        .withColumn(step_col, explode_outer("_steps"))
        .select(
            *by,
            step_col,
            *[coalesce(step_values[name], lit(0)).alias(name) for name in measures]
        )
    )


def unpivot_reports(
    reports: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the reports named in ``keys`` into one long-format table with a row per numeric cell.

    ``item`` concatenates the row's key values with ``|``, writing nulls as ``<null>``; ``measure``
    is the column name. This format lets two runs of a study be compared with a single join.
    """
    unpivoted = {
        name: _unpivot_report(reports[name], key_cols)
        for name, key_cols in keys.items()
    }
    return union_with_label(unpivoted, "report")


def _unpivot_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    item = concat_ws(
        "|", *[coalesce(col(k).cast("string"), lit("<null>")) for k in keys]
    )
    measures = [
        col(field.name).cast("double")
        for field in report.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    return report.select(item.alias("item"), *measures).unpivot(
        "item", None, "measure", "value"
    )
