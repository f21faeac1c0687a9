"""Investor returns relative to the amounts invested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tallyhouse.functions.numbers import clip, null_outside
from tallyhouse.operators.cleaning import blanks_to_null
from tallyhouse.operators.series import fit_linear_trend, min_max_scale
from tallyhouse.sources.schemas import FUNDING_TYPES

MAIN_TYPES = ("venture", "debt_financing", "private_equity", "seed_funding", "angel")

DOLLARS_PER_MILLION = 1_000_000
# Yearly returns above this multiple of the investment are treated as data errors.
MAX_PLAUSIBLE_RETURN = 10.0
# Added to the clipped index's denominator to avoid division by zero in years without funding.
INDEX_EPSILON = 1e-6


def _sum_by_type(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    totals = df.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in FUNDING_TYPES]
    )
    return totals.unpivot(list(group_by), None, "funding_type", value_column)


def sum_returns_by_type(fund_returns: DataFrame) -> DataFrame:
    """Sum returns by funding type, in millions of dollars."""
    return _sum_by_type(blanks_to_null(fund_returns), [], "total_return_musd").fillna(0)


def compute_return_ratios(dated_df: DataFrame, fund_returns: DataFrame) -> DataFrame:
    """Compute the ratio of returns to non-outlier funding for each type and year in both inputs.

    ``return_share`` uses dollars for both amounts and is null where it is implausible;
    ``normalised_share`` min-max scales it within each type. ``clipped_index`` is a cruder
    variant: returns in millions over funding in dollars, clipped instead of nulled, then scaled.
    """
    inliers = dated_df.filter(~col("is_outlier")).withColumnRenamed("mid_year", "year")
    funding_totals = _sum_by_type(inliers, ["year"], "funded_usd").fillna(
        {"funded_usd": 0.0}
    )
    return_totals = _sum_by_type(
        blanks_to_null(fund_returns), ["year"], "returned_musd"
    )
    funded_usd = col("funded_usd")
    returned_musd = col("returned_musd")
    share = null_outside(
        try_divide(returned_musd * DOLLARS_PER_MILLION, funded_usd),
        0,
        MAX_PLAUSIBLE_RETURN,
    )
    index = clip(
        try_divide(returned_musd, funded_usd + INDEX_EPSILON), 0.0, MAX_PLAUSIBLE_RETURN
    )
    return funding_totals.join(return_totals, ["year", "funding_type"]).withColumns(
        {
            "return_share": share,
            "normalised_share": min_max_scale(share, ["funding_type"]),
            "clipped_index": min_max_scale(index, ["funding_type"]),
        }
    )


def fit_return_trend(ratios: DataFrame, types: Sequence[str] = MAIN_TYPES) -> DataFrame:
    """Fit a linear trend to normalised returns for each of ``types``, even those without data."""
    requested_types = ratios.sparkSession.tvf.explode(lit(list(types))).toDF(
        "funding_type"
    )
    points = ratios.filter(col("funding_type").isin(*types))
    series = points.unionByName(requested_types, allowMissingColumns=True)
    return fit_linear_trend(series, "funding_type", "year", "normalised_share")
