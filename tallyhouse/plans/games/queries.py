"""Entry points that run each video game report on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Years
from tallyhouse.plans.games import prepare, reports
from tallyhouse.plans.games.prepare import STUDY_YEARS
from tallyhouse.sources.tables import read_table


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_games")


def games_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in the catalogue before and after imputation."""
    typed_df = prepare.typed_games(_read_catalogue(spark, data_dir))
    return reports.build_missing_value_report(typed_df, prepare.impute_games(typed_df))


def games_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped during cleaning, by reason."""
    catalogue = _read_catalogue(spark, data_dir)
    return reports.count_dropped_rows(
        prepare.typed_games(catalogue), prepare.clean_games(catalogue)
    )


def games_sales_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing European and Japanese sales by platform and year instead of genre."""
    return reports.impute_sales_by_platform_and_year(
        prepare.typed_games(_read_catalogue(spark, data_dir))
    )


def games_scored_slice(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    include_top: bool = True,
) -> DataFrame:
    """Return cleaned games released in ``years``, with their score categories."""
    games = prepare.clean_games(_read_catalogue(spark, data_dir))
    return prepare.select_scored_games(games, years, include_top)


def games_score_category_counts(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    include_top: bool = True,
) -> DataFrame:
    """Count the games in each user and critic score category."""
    return reports.count_by_score_category(
        games_scored_slice(spark, data_dir, years, include_top)
    )


def games_top_platforms(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS, top: int = 7
) -> DataFrame:
    """Return the platforms with the most releases."""
    return reports.get_top_platforms(games_scored_slice(spark, data_dir, years), top)


def games_platform_trend(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Report yearly releases, sales and market share for each platform."""
    return reports.compute_platform_trend(
        games_scored_slice(spark, data_dir, years), years
    )


def games_genre_region_sales(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Report each genre's sales and market share by region."""
    return reports.compute_genre_region_sales(
        games_scored_slice(spark, data_dir, years)
    )


def games_rpg_evolution(
    spark: SparkSession, data_dir: str, years: Years = STUDY_YEARS
) -> DataFrame:
    """Report yearly releases, sales, market share and scores for role-playing games."""
    return reports.compute_role_playing_trend(
        games_scored_slice(spark, data_dir, years)
    )
