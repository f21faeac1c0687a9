"""Queries for the talks dashboard tiles. Each reads its input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Period
from tallyhouse.operators.spellings import normalise_spellings
from tallyhouse.plans.talks import reports
from tallyhouse.plans.talks.prepare import (
    SELECT_ALL,
    Selection,
    select_conferences,
    select_talks,
    with_measures,
)
from tallyhouse.sources.tables import read_table, read_tables

# Default filters for the detail view.
INITIAL_SELECTION = Selection(
    countries=("Norvessa",),
    tags=("science", "technology", "design"),
    filmed=Period(date(2015, 1, 1), date(2019, 12, 31)),
)


def _load_selected_talks(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    if selection == SELECT_ALL:
        return read_table(spark, data_dir, "talks")
    return select_talks(*read_tables(spark, data_dir, "talks", "lookups"), selection)


def _load_measures_and_conferences(
    spark: SparkSession, data_dir: str, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    conferences = select_conferences(read_table(spark, data_dir, "lookups"), selection)
    return with_measures(_load_selected_talks(spark, data_dir, selection)), conferences


def talks_volume_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count conferences, talks, speakers and tags."""
    return reports.compute_volume_kpis(
        *_load_measures_and_conferences(spark, data_dir, selection)
    )


def talks_country_drilldown(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return talk metrics at the overall, country and conference levels."""
    return reports.build_country_drilldown(
        *_load_measures_and_conferences(spark, data_dir, selection)
    )


def talks_conference_format(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the average speaker count, talk count and durations, for conference planning."""
    return reports.summarise_conference_format(
        *_load_measures_and_conferences(spark, data_dir, selection)
    )


def talks_top_funniest(
    spark: SparkSession, data_dir: str, top: int = 10, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top talks by laughter count."""
    return reports.get_funniest_talks(
        _load_selected_talks(spark, data_dir, selection), top
    )


def talks_top_tags(
    spark: SparkSession, data_dir: str, top: int = 20, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the top tags by talk count."""
    return reports.get_top_tags(
        with_measures(_load_selected_talks(spark, data_dir, selection)), top
    )


def talks_tag_reaction(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return views, laughter and applause per tag, without normalising tag spellings."""
    return reports.compute_reaction_by_tag(
        _load_selected_talks(spark, data_dir, selection)
    )


def talks_topic_reaction(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return views, laughter and applause per topic, after normalising tag spellings."""
    talks = normalise_spellings(
        _load_selected_talks(spark, data_dir, selection), "main_tag"
    )
    return reports.compute_reaction_by_tag(talks)


def talks_length_reaction(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return views, laughter and applause per duration bucket, to help choose slot lengths."""
    return reports.compute_reaction_by_length(
        _load_selected_talks(spark, data_dir, selection)
    )


def talks_occupation_applause(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank speaker occupations by total applause."""
    return reports.rank_occupations_by_applause(
        with_measures(_load_selected_talks(spark, data_dir, selection))
    )


def talks_speaker_appeal(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Rank speakers by total views."""
    return reports.rank_speakers_by_views(
        with_measures(_load_selected_talks(spark, data_dir, selection))
    )


def talks_detail_selection(
    spark: SparkSession, data_dir: str, selection: Selection = INITIAL_SELECTION
) -> DataFrame:
    """Return talk details for drill-through, filtered by country, conference, tag and film date."""
    return reports.select_talk_details(
        *read_tables(spark, data_dir, "talks", "lookups"), selection
    )
