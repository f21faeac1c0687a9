"""Dashboard filters and preparation of the talk and conference data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import Period
from tallyhouse.functions.predicates import all_of
from tallyhouse.operators.group_figures import join_lookup

DETAIL_COLUMNS = (
    "conf_id",
    "event_name",
    "country",
    "talk_id",
    "title",
    "url",
    "film_date",
    "duration",
    "views_count",
    "main_tag",
    "laughter_count",
    "applause_count",
    "speaker_id",
    "speaker_name",
    "speaker_occupation",
)

# Maps each measure column to the aggregate function used to roll it up.
MEASURE_AGGREGATES = {
    "talks": F.sum,
    "timed_talks": F.sum,
    "duration": F.sum,
    "views_count": F.sum,
    "max_views": F.max,
    "laughter_count": F.sum,
    "applause_count": F.sum,
}


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. An unset filter matches every row; an active filter excludes nulls."""

    countries: Sequence[str] | None = None
    conference_names: Sequence[str] | None = None
    tags: Sequence[str] | None = None
    filmed: Period | None = None

    def passes_conference(self) -> Column:
        """Return the predicate for the ``country`` and ``event_name`` filters."""
        return _build_isin_filter(
            country=self.countries, event_name=self.conference_names
        )

    def passes_talk(self) -> Column:
        """Return the predicate for all four filters. Requires talks joined to their conferences."""
        predicate = self.passes_conference() & _build_isin_filter(main_tag=self.tags)
        return predicate & self.filmed.holds("film_date") if self.filmed else predicate


SELECT_ALL = Selection()


def _build_isin_filter(**allowed_values: Sequence[str] | None) -> Column:
    return all_of(
        col(name).isin([values] if isinstance(values, str) else list(values))
        for name, values in allowed_values.items()
        if values is not None
    )


def select_conferences(
    lookups: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return ``conf_id``, ``event_name`` and ``country`` for the selected conferences."""
    return (
        lookups.filter(col("kind") == "conference")
        .select(
            col("code").alias("conf_id"), col("name").alias("event_name"), "country"
        )
        .filter(selection.passes_conference())
    )


def select_talks(
    talks: DataFrame, lookups: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the selected talks with their conference columns, which are null if unmatched."""
    conferences = select_conferences(lookups).withColumn("event_id", col("conf_id"))
    return join_lookup(talks, conferences, "event_id").filter(selection.passes_talk())


def with_measures(talks: DataFrame) -> DataFrame:
    """Add the per-talk measure columns required by ``MEASURE_AGGREGATES``."""
    return talks.withColumns(
        {
            "talks": lit(1),
            "timed_talks": col("duration").isNotNull().cast("int"),
            "max_views": col("views_count"),
        }
    )


def aggregate_measures(measures: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up measures by ``keys``; the result can feed any tile that needs only those keys."""
    return measures.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in MEASURE_AGGREGATES.items()]
    )


def find_conferences_without_talks(
    talks: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Return the conferences that have no matching talks."""
    conf_ids_with_talks = talks.select(col("event_id").alias("conf_id")).distinct()
    return conferences.join(conf_ids_with_talks, "conf_id", "left_anti")


def build_detail_dataset(talks: DataFrame, conferences: DataFrame) -> DataFrame:
    """Return one row per talk from :func:`select_talks`, plus one per conference without talks.

    Equivalent to a full outer join, but avoids shuffling every talk by conference.
    """
    return talks.select(*DETAIL_COLUMNS).unionByName(
        find_conferences_without_talks(talks, conferences), allowMissingColumns=True
    )
