"""Investment shortlist of growing industries, with their leading funding types and returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, struct

from tallyhouse.functions.dates import Years
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.series import rising_years
from tallyhouse.plans.funding import reports
from tallyhouse.plans.funding.prepare import TOTAL_FUNDING_COLUMN
from tallyhouse.plans.funding.returns import MAIN_TYPES, fit_return_trend
from tallyhouse.sources.scratch import materialize


def build_investment_shortlist(
    final_df: DataFrame, ratios: DataFrame, years: Years = reports.GROWTH_YEARS
) -> DataFrame:
    """Rank growing industries by growth, each with its leading funding type and its returns.

    The final dataset is scanned once, to aggregate by segment and year. Ties are ordered by name.
    """
    agg_exprs = [
        sum_or_zero(name).alias(name) for name in (TOTAL_FUNDING_COLUMN, *MAIN_TYPES)
    ]
    yearly_totals = materialize(
        final_df.groupBy("segment", "mid_year").agg(*agg_exprs), "segment-years"
    )
    series = reports.build_growing_segment_series(yearly_totals, years)
    industries = (
        reports.find_growing_segments(
            reports.exclude_placeholder_segment(yearly_totals), years
        )
        .join(
            rising_years(series, "segment", "mid_year", "total_funding", years.last),
            "segment",
        )
        .join(_get_leading_types(yearly_totals), "segment")
        .join(
            _summarise_type_returns(materialize(ratios, "ratios"), years.last),
            "leading_type",
        )
    )
    return with_row_number(industries, [desc("growth"), "segment"], "place").select(
        col("place").cast("int"),
        "segment",
        f"funding_{years.last}",
        "growth",
        "rising_years",
        "leading_type",
        "leading_type_usd",
        f"return_{years.last}",
        "return_slope",
    )


def _get_leading_types(yearly_totals: DataFrame) -> DataFrame:
    def build_sort_key(funding_type: str) -> Column:
        return struct(
            -F.sum(funding_type),
            lit(funding_type).alias("kind"),
            F.sum(funding_type).alias("usd"),
        )

    leading_type = least(*map(build_sort_key, MAIN_TYPES))
    return yearly_totals.groupBy("segment").agg(
        leading_type["kind"].alias("leading_type"),
        leading_type["usd"].alias("leading_type_usd"),
    )


def _summarise_type_returns(ratios: DataFrame, year: int) -> DataFrame:
    year_ratios = ratios.filter(col("year") == year).select(
        "funding_type", "normalised_share"
    )
    joined_df = (
        fit_return_trend(ratios)
        .select("funding_type", "slope")
        .join(year_ratios, "funding_type", "left")
    )
    return joined_df.toDF("leading_type", "return_slope", f"return_{year}")
