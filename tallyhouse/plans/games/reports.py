"""Game catalogue reports. Rows with a null name count towards sales but not game counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.dates import Years
from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.operators.cleaning import impute_group_means
from tallyhouse.operators.joins import with_share
from tallyhouse.operators.profiling import count_missing_values
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.reshaping import fill_series, union_with_label
from tallyhouse.plans.games.prepare import IMPUTED_SALES_COLUMNS, is_complete

SALES_REGIONS = ("na", "eu", "jp", "other")
ROLE_PLAYING = "role-playing"


def _global_sales() -> Column:
    return sum(coalesce(f"{region}_sales", lit(0.0)) for region in SALES_REGIONS)


def build_missing_value_report(typed_df: DataFrame, imputed_df: DataFrame) -> DataFrame:
    """Report the columns that contain nulls before and after imputation."""
    missing_by_stage = {
        "typed": count_missing_values(typed_df),
        "filled": count_missing_values(imputed_df),
    }
    return union_with_label(missing_by_stage, "stage")


def count_dropped_rows(typed_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a single row reconciling the row counts of the typed and cleaned catalogues."""
    counts = typed_df.agg(
        count("*").alias("initial_rows"),
        count_if(~is_complete()).alias("incomplete_rows"),
    ).withColumn("final_rows", clean_df.groupBy().count().scalar())
    removed_count = col("initial_rows") - col("final_rows")
    return counts.select(
        "initial_rows",
        "incomplete_rows",
        (removed_count - col("incomplete_rows")).alias("duplicate_rows"),
        "final_rows",
        removed_count.alias("removed_rows"),
        F.round(percent(removed_count, "initial_rows"), 2).alias("removed_percent"),
    )


def impute_sales_by_platform_and_year(typed_df: DataFrame) -> DataFrame:
    """Impute and flag missing sales using the mean by platform and year, keeping all rows."""
    sales = typed_df.select(
        "name", "platform", "year_of_release", *IMPUTED_SALES_COLUMNS
    )
    return impute_group_means(
        sales, IMPUTED_SALES_COLUMNS, ["platform", "year_of_release"]
    )


def count_by_score_category(scored_games: DataFrame) -> DataFrame:
    """Count the games in each user and critic score category."""
    categories = scored_games.select(
        "name",
        *[
            col(f"{scorer}_score_category").alias(scorer)
            for scorer in ("user", "critic")
        ],
    )
    return (
        categories.unpivot("name", None, "scorer", "category")
        .groupBy("scorer", "category")
        .agg(count("name").alias("games"))
    )


def get_top_platforms(games: DataFrame, k: int = 7) -> DataFrame:
    """Return the top ``k`` platforms by game count, breaking ties by ascending platform name."""
    counts = (
        games.filter(all_not_null("platform"))
        .groupBy("platform")
        .agg(count("name").alias("games"))
    )
    return top_k(counts, k, [desc("games"), "platform"])


def compute_platform_trend(games: DataFrame, years: Years) -> DataFrame:
    """Compute releases, sales and sales share by platform and year, including empty years."""
    yearly_totals = (
        games.filter(all_not_null("platform") & years.holds("year_of_release"))
        .groupBy("platform", "year_of_release")
        .agg(count("name").alias("games"), F.sum(_global_sales()).alias("total_sales"))
    )
    series = fill_series(
        yearly_totals, ["platform"], "year_of_release", years.numbers()
    )
    return with_share(series, "total_sales", "sales_share", ["year_of_release"])


def compute_genre_region_sales(games: DataFrame) -> DataFrame:
    """Compute sales by genre and region, with each genre's share of the regional total."""
    sales = (
        games.groupBy("genre")
        .agg(
            *[sum_or_zero(f"{region}_sales").alias(region) for region in SALES_REGIONS]
        )
        .unpivot("genre", None, "region", "total_sales")
    )
    return with_share(sales, "total_sales", "region_share", ["region"])


def compute_role_playing_trend(games: DataFrame) -> DataFrame:
    """Compute yearly RPG releases and sales, their shares of all games, and mean RPG scores."""
    is_rpg = col("genre") == ROLE_PLAYING
    rpg_releases = count(when(is_rpg, col("name")))
    rpg_sales = sum_or_zero(when(is_rpg, _global_sales()))
    avg_scores = [
        avg(when(is_rpg & (col(score) >= 0), col(score))).alias(f"avg_{score}")
        for score in ("critic_score", "user_score")
    ]
    return games.groupBy("year_of_release").agg(
        rpg_releases.alias("rpg_games"),
        try_divide(rpg_releases, count("name")).alias("games_share"),
        rpg_sales.alias("rpg_sales"),
        try_divide(rpg_sales, F.sum(_global_sales())).alias("sales_share"),
        *avg_scores,
    )
