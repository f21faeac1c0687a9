"""Monthly inventory of flats on the market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode_outer,
    expr,
    last_day,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from tallyhouse.functions.dates import Years, add_days
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.reshaping import explode_breakdowns, fill_series
from tallyhouse.sources.scratch import materialize

_REGION_MONTH_KEYS = ["region", "month_start"]


def compute_market_stock(adverts: DataFrame, years: Years) -> DataFrame:
    """Compute stock levels, flows and closing stock medians by region and month of ``years``.

    Pass adverts from all years, since older ones may still be active. An advert with a negative
    duration is treated as removed on its publication date. ``months_of_supply`` is closing stock
    divided by the month's removals. Each advert is exploded into one row per active month in
    ``years``, and those rows are aggregated in the same scan.
    """
    period = years.as_period()
    month = col("month_start")
    published_on = col("first_day_exposition")
    days = col("days_exposition")
    removed_on = add_days(published_on, when(days < 0, 0).otherwise(days))
    intervals = adverts.select(
        "region", "costs", published_on, trunc(removed_on, "month").alias("went")
    )
    intervals = materialize(intervals.filter(published_on.isNotNull()), "stays")

    publication_month = trunc(published_on, "month")
    removal_month = col("went")
    months = sequence(lit(period.first), lit(period.last), expr("INTERVAL 1 MONTH"))
    active_months = F.filter(
        months, lambda m: m.between(publication_month, coalesce(removal_month, m))
    )
    # Keep an uncounted placeholder row for adverts outside the period, so their region appears.
    advert_months = intervals.withColumn("month_start", explode_outer(active_months))
    in_closing_stock = month.isNotNull() & ~month.eqNullSafe(removal_month)
    flows = advert_months.groupBy(
        "region", coalesce(month, lit(period.first)).alias("month_start")
    ).agg(
        count_if(publication_month < month).alias("opening_stock"),
        count_if(publication_month == month).alias("published"),
        count_if(removal_month == month).alias("removed"),
        count_if(in_closing_stock).alias("closing_stock"),
    )

    measures = {
        "median_costs": col("costs"),
        "median_age_days": datediff(last_day(month), published_on).cast("double"),
    }
    measure_values = explode_breakdowns(
        advert_months.filter(in_closing_stock), measures, "measure", "value"
    )
    medians_long = percentiles(
        measure_values, "value", [50], [*_REGION_MONTH_KEYS, "measure"], rescan=True
    )
    medians = (
        medians_long.groupBy(*_REGION_MONTH_KEYS)
        .pivot("measure", list(measures))
        .agg(F.max("p50"))
    )
    return (
        fill_series(flows, ["region"], "month_start", months)
        .withColumn("months_of_supply", try_divide("closing_stock", "removed"))
        .join(medians, _REGION_MONTH_KEYS, "left")
    )
