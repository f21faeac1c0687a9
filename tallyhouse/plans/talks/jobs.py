"""Repeatable jobs that publish the talks dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.talks import cube, prepare, reports
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_validated_tables

# Grouping keys for the pre-aggregation shared by six of the tiles.
_TILE_KEYS = (
    "event_id",
    "main_tag",
    "speaker_id",
    "speaker_name",
    "speaker_occupation",
)


def talks_dashboard_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: prepare.Selection = prepare.SELECT_ALL,
) -> DataFrame:
    """Publish the detail dataset and the eight tiles for a selection; return the detail dataset."""
    all_talks, lookups = read_validated_tables(spark, data_dir, "talks", "lookups")
    talks = prepare.select_talks(all_talks, lookups, selection)
    conferences = prepare.select_conferences(lookups, selection)
    measures = materialize(
        prepare.aggregate_measures(prepare.with_measures(talks), *_TILE_KEYS), "tallies"
    )
    published = Publisher(spark, output_dir).publish_all(
        {
            "talks_speaker_appeal": lambda: reports.rank_speakers_by_views(measures),
            "talks_occupation_applause": lambda: reports.rank_occupations_by_applause(
                measures
            ),
            "talks_detail": lambda: prepare.build_detail_dataset(talks, conferences),
            "talks_volume_kpis": lambda: reports.compute_volume_kpis(
                measures, conferences
            ),
            "talks_country_drilldown": lambda: reports.build_country_drilldown(
                measures, conferences
            ),
            "talks_conference_format": lambda: reports.summarise_conference_format(
                measures, conferences
            ),
            "talks_top_funniest": lambda: reports.get_funniest_talks(talks),
            "talks_top_tags": lambda: reports.get_top_tags(measures),
            "talks_tag_reaction": lambda: reports.compute_reaction_by_tag(talks),
        }
    )
    return published["talks_detail"]


def talks_selector_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the metrics cube over country, conference, tag and film year."""
    talks, lookups = read_validated_tables(spark, data_dir, "talks", "lookups")
    conferences = prepare.select_conferences(lookups)
    detail = prepare.build_detail_dataset(
        prepare.select_talks(talks, lookups), conferences
    )
    return Publisher(spark, output_dir).publish(
        "talks_selector_cube", cube.build_selector_cube(detail)
    )
