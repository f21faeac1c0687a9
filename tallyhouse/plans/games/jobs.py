"""Repeatable jobs that load, clean and analyse the game catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Years
from tallyhouse.operators.reshaping import unpivot_reports
from tallyhouse.plans.games import prepare, reports
from tallyhouse.sources.delimited import (
    COMMA_SEPARATED,
    Dialect,
    load_delimited,
    read_source,
)
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_validated_tables

REPORT_KEYS = {
    "games_missing_report": ["stage", "column_name"],
    "games_row_loss": [],
    "games_score_category_counts": ["scorer", "category"],
    "games_top_platforms": ["platform"],
}


def load_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dialect: Dialect = COMMA_SEPARATED,
) -> DataFrame:
    """Publish ``video_games.csv`` as the typed table ``games_typed``, and return it.

    Malformed records go to ``video_games_rejects``.
    """
    return load_delimited(
        Publisher(spark, output_dir),
        data_dir,
        "video_games",
        dialect,
        target="games_typed",
        convert=prepare.typed_games,
    )


def games_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned catalogue, validate the written table, and return it."""
    cleaned_df = prepare.clean_games(
        *read_validated_tables(spark, data_dir, "video_games")
    )
    games = Publisher(spark, output_dir).publish("games_clean", cleaned_df)
    prepare.validate_clean_games(games)
    return games


def games_market_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = prepare.STUDY_YEARS,
    input_format: str = "parquet",
    include_top: bool = True,
) -> DataFrame:
    """Publish the cleaned and scored games and four reports; return the unpivoted reports.

    The raw text is parsed once. Reports are written only if the cleaned games pass validation.
    """
    publisher = Publisher(spark, output_dir)
    catalogue = read_source(publisher, data_dir, "video_games", input_format)
    typed_df = materialize(prepare.typed_games(catalogue), "typed-games")
    imputed_df = prepare.impute_games(typed_df)
    games = publisher.publish("games_clean", prepare.deduplicate_games(imputed_df))
    prepare.validate_clean_games(games)
    scored_df = prepare.select_scored_games(games, years, include_top)
    published = publisher.publish_all(
        {
            "games_scored_slice": lambda: scored_df,
            "games_missing_report": lambda: reports.build_missing_value_report(
                typed_df, imputed_df
            ),
            "games_row_loss": lambda: reports.count_dropped_rows(typed_df, games),
            "games_score_category_counts": lambda: reports.count_by_score_category(
                scored_df
            ),
            "games_top_platforms": lambda: reports.get_top_platforms(scored_df),
        }
    )
    return unpivot_reports(published, REPORT_KEYS)
