"""Reports on funded companies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.dates import Years, days_between
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.binning import histogram
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.outliers import compute_box_plot_stats
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshaping import fill_series, union_with_label
from tallyhouse.operators.segments import MID, NICHE, SizeLimits, segment_keys
from tallyhouse.operators.series import find_growing_keys, pivot_years
from tallyhouse.plans.funding.prepare import (
    MISSING_PLACEHOLDER,
    TOTAL_FUNDING_COLUMN,
    trim_markets,
)
from tallyhouse.sources.schemas import FUNDING_TYPES
from tallyhouse.sources.scratch import materialize

# Funding duration labels: a single round, up to a year, over a year.
SINGLE_ROUND = "Единичное финансирование"
UP_TO_A_YEAR = "Срок финансирования до года"
OVER_A_YEAR = "Срок финансирования более года"
# Market size labels: mass, mid-size, niche.
SIZE_CLASSES = ("Массовые", "Средние", "Нишевые")

HISTOGRAM_BINS = 300
CHECKED_YEARS = Years(2005, 2014)
PIVOT_YEARS = Years(2000, 2014)
GROWTH_YEARS = Years(2013, 2014)


def cleaning_count_exprs() -> list[Column]:
    """Return the aggregates over deduplicated records for :func:`count_rows_after_cleaning`."""
    return [
        sum_or_zero("copies").alias("exported"),
        count("*").alias("duplicates"),
        count(TOTAL_FUNDING_COLUMN).alias("missing_totals"),
    ]


def count_rows_after_cleaning(records: DataFrame) -> DataFrame:
    """Count exported rows, then those left after dropping ``duplicates`` and ``missing_totals``."""
    return records.agg(*cleaning_count_exprs())


def count_rows_after_filters(year_counts: DataFrame) -> DataFrame:
    """Count cleaned companies, then those left after dropping ``outliers`` and ``thin_years``."""
    company_count = col("companies")
    return year_counts.agg(
        sum_or_zero(company_count + col("outliers")).alias("cleaned"),
        sum_or_zero(company_count).alias("outliers"),
        sum_or_zero(when(col("is_active"), company_count)).alias("thin_years"),
    )


def summarise_duration_groups(companies: DataFrame) -> DataFrame:
    """Aggregate company counts and funding by duration group, excluding unclassified companies."""
    rounds = col("funding_rounds")
    days = days_between("first_funding_at", "last_funding_at")
    duration_label = when(days <= 365, UP_TO_A_YEAR).when(days > 365, OVER_A_YEAR)
    group = when(rounds == 1, SINGLE_ROUND).when(rounds > 1, duration_label)
    global_window = Window.partitionBy()  # At most three rows, one per group.
    share_columns = {"company_share": "companies", "funds_share": "total_funding"}
    return (
        companies.groupBy(group.alias("funding_group"))
        .agg(
            count(group).alias("companies"),
            F.sum(TOTAL_FUNDING_COLUMN).alias("total_funding"),
        )
        .filter(col("companies") > 0)
        .withColumns(
            {
                name: try_divide(metric, F.sum(metric).over(global_window))
                for name, metric in share_columns.items()
            }
        )
    )


def classify_markets(companies: DataFrame, thresholds: SizeLimits) -> DataFrame:
    """Return each market's company count, size class and the number of markets in that class."""
    market_sizes = (
        trim_markets(companies).groupBy("market").agg(count("*").alias("companies"))
    )
    markets = market_sizes.withColumn(
        "size_class", thresholds.choose(col("companies"), *SIZE_CLASSES)
    )
    class_counts = markets.groupBy("size_class").agg(
        count("*").alias("markets_in_class")
    )
    return null_safe_join(markets, broadcast(class_counts), ["size_class"])


def summarise_collapsed_markets(
    companies: DataFrame, thresholds: SizeLimits
) -> DataFrame:
    """Count companies and markets per segment after collapsing rare markets."""
    return (
        segment_keys(trim_markets(companies), "market", thresholds)
        .groupBy("segment")
        .agg(F.sum("size").alias("companies"), count("*").alias("markets"))
    )


def build_histograms(companies: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build funding and market size histograms from materialized companies with trimmed markets."""
    market_sizes = companies.groupBy("market").count()
    histograms = {
        TOTAL_FUNDING_COLUMN: histogram(companies, TOTAL_FUNDING_COLUMN, bins),
        "market_size": histogram(market_sizes, "count", bins),
    }
    return union_with_label(histograms, "subject")


def typical_range(companies: DataFrame) -> DataFrame:
    """Return box-plot statistics of total funding as a single row."""
    return compute_box_plot_stats(companies, TOTAL_FUNDING_COLUMN).select(
        col("n").alias("companies"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def get_top_outlier_segments(flagged_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` segments by outlier share, breaking ties by ascending name."""
    segments = (
        flagged_df.groupBy("segment")
        .agg(count("*").alias("total"), count_if("is_outlier").alias("outliers"))
        .withColumn("share_outliers", try_divide("outliers", "total"))
    )
    return top_k(segments, k, [desc("share_outliers"), "segment"])


def compute_month_completeness(
    companies: DataFrame, fund_returns: DataFrame, years: Years = CHECKED_YEARS
) -> DataFrame:
    """Count companies by last funding month for each of ``years``, and flag years with returns."""
    months = {f"m{month:02}": month for month in range(1, 13)}
    monthly_counts = companies.groupBy(year("last_funding_at").alias("year")).agg(
        *[
            count_if(F.month("last_funding_at") == month).alias(name)
            for name, month in months.items()
        ]
    )
    years_with_returns = fund_returns.select(
        "year", lit(True).alias("has_returns")
    ).distinct()
    year_spine = companies.sparkSession.range(
        years.first, years.last + 1, numPartitions=1
    )
    return (
        year_spine.select(col("id").cast("int").alias("year"))
        .join(monthly_counts, "year", "left")
        .fillna(0)
        .withColumn(
            "empty_months", sum((col(name) == 0).cast("int") for name in months)
        )
        .join(years_with_returns, "year", "left")
        .fillna(False)
    )


def funding_type_agg_exprs() -> list[Column]:
    """Return aggregate expressions for each funding type's total amount and company count."""
    templates = ("sum({0}) AS {0}", "count_if({0} != 0) AS {0}_users")
    return [
        expr(template.format(name)) for name in FUNDING_TYPES for template in templates
    ]


def compute_funding_type_totals(aggregated_df: DataFrame) -> DataFrame:
    """Sum and rank each type's amount and companies from :func:`funding_type_agg_exprs` rows."""
    structs_sql = ", ".join(
        f"struct('{name}' AS funding_type, coalesce(sum({name}), 0) AS total_usd,"
        f" coalesce(sum({name}_users), 0) AS companies)"
        for name in FUNDING_TYPES
    )
    type_totals = aggregated_df.selectExpr(f"array({structs_sql}) AS types").select(
        inline("types")
    )
    return type_totals.withColumns(  # Only 13 rows, so unpartitioned windows are safe.
        {
            "usd_per_company": try_divide("total_usd", "companies"),
            "amount_rank": dense_rank().over(Window.orderBy(desc("total_usd"))),
            "popularity_rank": dense_rank().over(Window.orderBy(desc("companies"))),
        }
    )


def compute_yearly_activity(final_df: DataFrame) -> DataFrame:
    """Aggregate companies with known rounds, total rounds, median round size and funding by year.

    ``final_df`` is scanned several times, so pass a materialized table.
    """
    yearly_totals = final_df.groupBy("mid_year").agg(
        count("funding_rounds").alias("company_count"),
        F.sum("funding_rounds").alias("rounds_sum"),
        F.sum(TOTAL_FUNDING_COLUMN).alias("total_funding"),
    )
    medians = percentiles(final_df, "avg_round_usd", [50], ["mid_year"], rescan=True)
    return null_safe_join(yearly_totals, medians, ["mid_year"]).select(
        "mid_year",
        "company_count",
        "rounds_sum",
        col("p50").alias("avg_round_med"),
        "total_funding",
    )


def exclude_placeholder_segment(df: DataFrame) -> DataFrame:
    """Filter out the placeholder segment used for unknown markets."""
    return df.filter(col("segment") != MISSING_PLACEHOLDER)


def pivot_segments_by_year(df: DataFrame, years: Years = PIVOT_YEARS) -> DataFrame:
    """Pivot each mass segment's funding into one column for each of ``years``."""
    mass_segments = df.filter(~col("segment").isin(MID, NICHE))
    pivoted_df = pivot_years(
        mass_segments, "segment", "mid_year", TOTAL_FUNDING_COLUMN, years
    )
    return pivoted_df.withColumnRenamed("total", "total_funding")


def find_growing_segments(df: DataFrame, years: Years = GROWTH_YEARS) -> DataFrame:
    """Return the mass segments whose funding grew from the first of ``years`` to the last."""
    mass_segments = df.filter(~col("segment").isin(MID, NICHE))
    return find_growing_keys(
        mass_segments,
        "segment",
        "mid_year",
        TOTAL_FUNDING_COLUMN,
        years.first,
        years.last,
    ).withColumnsRenamed(
        {"before": f"funding_{years.first}", "after": f"funding_{years.last}"}
    )


def build_growing_segment_series(
    df: DataFrame, years: Years = GROWTH_YEARS
) -> DataFrame:
    """Return each growing segment's funding for every year in which any of them has a company."""
    yearly_totals = materialize(
        df.groupBy("segment", "mid_year").agg(
            F.sum(TOTAL_FUNDING_COLUMN).alias(TOTAL_FUNDING_COLUMN)
        ),
        "segment-years",
    )
    series = yearly_totals.join(
        find_growing_segments(yearly_totals, years), "segment", "left_semi"
    )
    all_years = series.agg(collect_set("mid_year")).scalar()
    filled_df = fill_series(series, ["segment"], "mid_year", all_years)
    return filled_df.withColumnRenamed(TOTAL_FUNDING_COLUMN, "total_funding")
