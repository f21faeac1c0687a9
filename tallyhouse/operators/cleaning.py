"""Data cleaning: null normalisation, value mapping and imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, when

from tallyhouse.functions.predicates import all_not_null
from tallyhouse.operators.group_figures import join_lookup, join_group_stats
from tallyhouse.sources.names import quoted
from tallyhouse.sources.scratch import materialize

_IS_FINITE = "abs({0}) < double('inf')"
_IS_POPULATED = {"string": "{0} != ''", "double": _IS_FINITE, "float": _IS_FINITE}


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings, NaN and infinities to null, so missing values are always null."""
    # Wrap every column in a condition, even a trivial one. Spark then compiles the projection into
    # a separate method, keeping a wide table's generated code small enough for the JVM to optimise.
    cleaned_exprs = [
        f"if({_IS_POPULATED.get(dtype, '{0} IS NOT NULL')}, {{0}}, null) AS {{0}}".format(
            quoted(name)
        )
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(*cleaned_exprs)


def map_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values using an (old, new) lookup table with unique keys; keep unmatched values."""
    mapped = join_lookup(
        df, materialize(mapping.toDF(column, "_new"), "mapping"), column
    )
    return mapped.withColumn(column, coalesce("_new", column)).select(*df.columns)


def impute_group_means(
    df: DataFrame, flags: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Fill nulls with the mean of the non-null values in the same group.

    ``flags`` maps each column to impute to a new boolean column that marks the imputed rows. A
    value stays null if the row has a null grouping key or its group has no non-null values.
    """
    mean_exprs = [
        when(all_not_null(*by), avg(name)).alias(f"_mean_{name}") for name in flags
    ]
    means = df.groupBy(*by).agg(count("*").alias("_rows"), *mean_exprs)
    updates = {}
    for name, flag in flags.items():
        value, mean = col(name), col(f"_mean_{name}")
        updates[name] = coalesce(value, mean)
        updates[flag] = value.isNull() & mean.isNotNull()
    imputed = join_group_stats(df, means, by, "left", group_size="_rows").withColumns(
        updates
    )
    return imputed.select(*df.columns, *flags.values())
