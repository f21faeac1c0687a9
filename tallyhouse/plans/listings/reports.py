"""Reports on property adverts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    dense_rank,
    desc,
    desc_nulls_first,
    element_at,
    floor,
    inline,
    lit,
    log,
    month,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import finite, percent, round_measure
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.sketches import approximate_percentiles
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.pooling import limit_partitions
from tallyhouse.operators.quantiles import medians
from tallyhouse.operators.regression import fit_least_squares
from tallyhouse.operators.reshaping import explode_breakdowns
from tallyhouse.operators.survival import survival_curve
from tallyhouse.plans.listings.prepare import TRIM_RULES
from tallyhouse.sources.scratch import materialize

DECIMAL_PLACES = 2

# Russian month names, in calendar order.
MONTH_NAMES = (
    "Январь",
    "Февраль",
    "Март",
    "Апрель",
    "Май",
    "Июнь",
    "Июль",
    "Август",
    "Сентябрь",
    "Октябрь",
    "Ноябрь",
    "Декабрь",
)

EXPOSURE_FEATURES = ("total_area", "costs", "rooms", "floors_total")


def summarise_activity_segments(
    listings: DataFrame, share_within_region: bool = True
) -> DataFrame:
    """Compute counts, shares, mean prices and layout medians by region and activity segment.

    Shares are relative to the region, or to all listings if ``share_within_region`` is false. The
    input is scanned once and pre-aggregated by layout; means and medians both use that aggregate.
    """
    segment_cols = ["region", "activity_segment"]
    layout_cols = ["rooms", "balcony", "floors_total"]
    mean_cols = {
        "avg_price": "last_price",
        "avg_costs": "costs",
        "avg_total_area": "total_area",
    }
    layout_totals = materialize(
        listings.groupBy(*segment_cols, *layout_cols).agg(
            count("*").alias("flats"),
            *[F.sum(name).alias(f"sum_{name}") for name in mean_cols.values()],
            *[count(name).alias(f"known_{name}") for name in mean_cols.values()],
        ),
        "layouts",
    )

    def compute_mean(name: str) -> Column:
        return round_measure(
            try_divide(F.sum(f"sum_{name}"), F.sum(f"known_{name}")), DECIMAL_PLACES
        )

    # The window covers at most 12 rows (two regions by six segments).
    share_window = (
        Window.partitionBy("region") if share_within_region else Window.partitionBy()
    )
    share = percent(F.sum("flats"), F.sum(F.sum("flats")).over(share_window))
    summary = layout_totals.groupBy(*segment_cols).agg(
        F.sum("flats").alias("count_flats"),
        F.round(share, DECIMAL_PLACES).alias("share_count_flats"),
        *[compute_mean(name).alias(alias) for alias, name in mean_cols.items()],
    )
    return null_safe_join(
        summary,
        medians(layout_totals, layout_cols, segment_cols, "flats"),
        segment_cols,
    ).orderBy(desc("region"), "activity_segment")


def compute_seasonality(adverts: DataFrame) -> DataFrame:
    """Rank calendar months that have publications by publication count and by removal count.

    Removals are counted regardless of year. A month with no removals has null removal metrics and
    ranks first. Each advert is exploded into publication and removal events, so the input is
    scanned once.
    """
    event_months = {
        "publish": month("first_day_exposition"),
        "removing": month("removed_on"),
    }
    events = explode_breakdowns(adverts, event_months, "move", "number_month")

    def build_aggregates(event_type: str) -> list[Column]:
        is_event_type = col("move") == event_type
        avg_cost, avg_area = (
            avg(when(is_event_type, col(name))) for name in ("costs", "total_area")
        )
        return [
            F.sum(when(is_event_type, 1)).alias(f"{event_type}_count"),
            round_measure(avg_cost, DECIMAL_PLACES).alias(f"{event_type}_avg_cost"),
            round_measure(avg_area, DECIMAL_PLACES).alias(f"{event_type}_avg_area"),
        ]

    def build_ranked_columns(event_type: str) -> list[Column | str]:
        # The unpartitioned window covers at most 12 rows, one per month.
        rank_window = Window.orderBy(desc_nulls_first(f"{event_type}_count"))
        rank = dense_rank().over(rank_window).alias(f"{event_type}_rank")
        return [
            rank,
            f"{event_type}_count",
            f"{event_type}_avg_cost",
            f"{event_type}_avg_area",
        ]

    month_name = element_at(lit(list(MONTH_NAMES)), col("number_month"))
    return (
        events.groupBy("number_month")
        .agg(*build_aggregates("publish"), *build_aggregates("removing"))
        .filter(col("publish_count").isNotNull())
        .select(
            "number_month",
            month_name.alias("month"),
            *build_ranked_columns("publish"),
            *build_ranked_columns("removing"),
        )
        .orderBy("number_month")
    )


def compute_time_to_sale(adverts: DataFrame, as_of: Column) -> DataFrame:
    """Estimate the cumulative percentage of adverts removed, by region and week on market.

    Active adverts are right-censored at ``as_of``; dropping them would underestimate time to sale.
    Week 1 covers days 0 to 6. Adverts with a negative duration or an out-of-range removal date
    are excluded.
    """
    is_removed = all_not_null("days_exposition")
    end_date = when(is_removed, col("removed_on")).otherwise(as_of)
    week = floor(datediff(end_date, "first_day_exposition") / 7).cast("int") + 1
    durations = adverts.withColumn("week", week).filter(col("week") >= 1)
    return survival_curve(durations, "week", is_removed, ["region"]).select(
        "region",
        "week",
        col("at_risk").alias("on_market"),
        col("ended").alias("removed"),
        col("cut_off").alias("still_listed"),
        ((1 - col("survival")) * 100).alias("removed_percent"),
    )


def fit_exposure_model(listings: DataFrame) -> DataFrame:
    """Fit a linear regression of log days on market per region, using removed adverts."""
    removed_listings = listings.filter(col("days_exposition") >= 1)
    training_df = removed_listings.withColumn("log_days", log("days_exposition"))
    return fit_least_squares(training_df, "log_days", EXPOSURE_FEATURES, ["region"])


def estimate_trim_limits(flats: DataFrame) -> DataFrame:
    """Estimate outlier thresholds with quantile sketches, in one pass without shuffling values."""
    limits = []
    for rule in TRIM_RULES:
        value = finite(col(rule.column).cast("double"))
        estimates = approximate_percentiles(value, rule.percents)
        limits += [
            struct(
                lit(rule.column).alias("column_name"),
                lit(pct).alias("pct"),
                count(value).alias("n"),
                estimates[index].alias("estimate"),
            )
            for index, pct in enumerate(rule.percents)
        ]
    return (
        limit_partitions(flats)
        .agg(array(*limits).alias("limits"))
        .select(inline("limits"))
    )
