"""Measures of association between categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.reshaping import append_null_row

_PAIR_KEYS = ["attribute_a", "attribute_b"]


def build_contingency_table(
    df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Return the ``observed`` count per ``level_a`` and ``level_b`` for each column pair.

    All pairs are computed in one scan, with identical rows pre-aggregated before exploding into
    pairs. A row with a null in either column counts as 0, so every pair stays in the output.
    """
    attributes = sorted({name for pair in pairs for name in pair})
    row_counts = df.groupBy(*attributes).agg(F.sum(weight or lit(1)).alias("_rows"))
    cells = [
        struct(
            lit(a).alias("attribute_a"),
            lit(b).alias("attribute_b"),
            col(a).cast("string").alias("level_a"),
            col(b).cast("string").alias("level_b"),
        )
        for a, b in pairs
    ]
    both_not_null = col("level_a").isNotNull() & col("level_b").isNotNull()
    return (
        append_null_row(row_counts)
        .select(inline(array(*cells)), "_rows")
        .groupBy(*_PAIR_KEYS, "level_a", "level_b")
        .agg(sum_or_zero(when(both_not_null, col("_rows"))).alias("observed"))
    )


def chi_square(
    df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Compute Pearson's ``chi2`` independence statistic and ``cramers_v`` for each column pair.

    Each pair uses the ``n`` rows where neither column is null; ``levels_a`` and ``levels_b`` are
    the distinct counts in those rows. If either is below two, both statistics are null.
    Empty cells are never generated: their total contribution is ``n`` minus the sum of the
    expected counts of the non-empty cells.
    """
    cells = build_contingency_table(df, pairs, weight)
    table = cells
    for side in ("a", "b"):
        keys = [*_PAIR_KEYS, f"level_{side}"]
        margins = cells.groupBy(*keys).agg(F.sum("observed").alias(f"margin_{side}"))
        table = null_safe_join(table, margins, keys)
    table = null_safe_join(
        table, cells.groupBy(*_PAIR_KEYS).agg(F.sum("observed").alias("n")), _PAIR_KEYS
    )

    # Multiply counts as decimals: the products can overflow a long and must cancel exactly.
    observed = col("observed")
    n_decimal = col("n").cast("decimal(18,0)")
    product = when(
        observed > 0, col("margin_a").cast("decimal(18,0)") * col("margin_b")
    )
    expected = try_divide(product.cast("double"), "n")
    chi2_nonempty = F.sum(try_divide(F.pow(observed - expected, 2), expected))
    chi2_empty = try_divide(
        (n_decimal * n_decimal - F.sum(product)).cast("double"), "n"
    )
    # A level's cells sum to its marginal total, so each level contributes exactly 1 here.
    level_counts = [
        rint(sum_or_zero(try_divide(observed, f"margin_{side}")))
        .cast("bigint")
        .alias(f"levels_{side}")
        for side in ("a", "b")
    ]
    min_levels = least("levels_a", "levels_b")
    return (
        table.groupBy(*_PAIR_KEYS, "n")
        .agg(*level_counts, (chi2_nonempty + chi2_empty).alias("chi2"))
        .withColumn("chi2", when(min_levels > 1, col("chi2")))
        .withColumn("cramers_v", sqrt(try_divide("chi2", col("n") * (min_levels - 1))))
    )
