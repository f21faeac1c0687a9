"""Equal-width binning between a column's minimum and maximum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import finite
from tallyhouse.operators.joins import with_totals
from tallyhouse.operators.reshaping import fill_series

# Keeps a value within floating-point error of a bin edge in the lower bin.
_EDGE_TOLERANCE = 1e-9


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Return ``bin``, ``bin_start``, ``bin_end`` and ``frequency`` per bin, including empty bins.

    Bins are left-closed, and the last also includes its right edge. A constant column yields one
    bin; a column with no finite values yields none.
    """
    values = df.select(finite(col(column).cast("double")).alias("x")).dropna()
    value_range = values.agg(
        F.min("x").alias("low"), (F.max("x") - F.min("x")).alias("span")
    )
    low = col("low")
    span = col("span")
    bin_number = col("bin")
    position = coalesce(try_divide((col("x") - low) * num_bins, span), lit(0))
    counts = (
        with_totals(values, value_range)
        .withColumn("bin", least(floor(position) + 1, lit(num_bins)).cast("int"))
        .groupBy("low", "span", "bin")
        .agg(count("*").alias("frequency"))
    )
    all_bins = sequence(lit(1), when(span > 0, num_bins).otherwise(1))
    return fill_series(counts, ["low", "span"], "bin", all_bins).select(
        "bin",
        (low + (bin_number - 1) * span / num_bins).alias("bin_start"),
        (low + bin_number * span / num_bins).alias("bin_end"),
        "frequency",
    )


def replace_by_bins(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Replace the given numeric columns with their 1-based bin numbers, preserving nulls.

    Bins are right-closed, and the first also includes its left edge. A constant column has one bin.
    """
    bounds = df.agg(
        *[F.min(name).alias(f"_low_{name}") for name in columns],
        *[F.max(name).alias(f"_high_{name}") for name in columns],
    )
    bin_columns = {}
    for name in columns:
        value = col(name)
        low = col(f"_low_{name}")
        high = col(f"_high_{name}")
        bin_number = ceil(
            try_divide((value - low) * num_bins, high - low) - _EDGE_TOLERANCE
        )
        bin_columns[name] = when(
            value.isNotNull(), greatest(bin_number, lit(1)).cast("int")
        )
    return with_totals(df, bounds).withColumns(bin_columns).select(*df.columns)
