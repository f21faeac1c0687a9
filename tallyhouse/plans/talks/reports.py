"""Reports for the talks dashboard. Tags and occupations are compared by exact string match.

Reports that take ``measures_df`` accept either talk-level or pre-aggregated rows, so several
reports can share one scan; see :func:`with_measures` and :func:`aggregate_measures`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.operators.group_figures import join_lookup
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.ranking import top_k, with_dense_rank, with_row_number
from tallyhouse.operators.reshaping import append_null_row
from tallyhouse.plans.talks.prepare import (
    Selection,
    find_conferences_without_talks,
    aggregate_measures,
    select_talks,
)
from tallyhouse.sources.scratch import materialize


def compute_volume_kpis(measures_df: DataFrame, conferences: DataFrame) -> DataFrame:
    """Return a single row of conference, talk, speaker and tag counts."""
    volumes = measures_df.agg(
        sum_or_zero("talks").alias("talks"),
        count_distinct("speaker_id").alias("speakers"),
        count_distinct("main_tag").alias("tags"),
    )
    conferences_without_talks = find_conferences_without_talks(measures_df, conferences)
    return volumes.select(
        conferences.groupBy().count().scalar().alias("conferences"),
        conferences_without_talks.groupBy()
        .count()
        .scalar()
        .alias("conferences_without_talks"),
        "*",
    )


def _aggregate_by_conference_and_speaker(
    measures_df: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Aggregate talks by known conference and speaker, the grain needed to count distinct speakers."""
    appearances = aggregate_measures(
        measures_df, col("event_id").alias("conf_id"), "speaker_id"
    )
    return join_lookup(appearances, conferences, "conf_id", "inner")


def build_country_drilldown(
    measures_df: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Roll up talk duration, max views, applause and speakers by conference, country and total.

    Includes conferences without talks. Each speaker is counted once per group at each level.
    """
    df = _aggregate_by_conference_and_speaker(measures_df, conferences).unionByName(
        conferences, allowMissingColumns=True
    )
    level = col("level")
    return (
        append_null_row(df)
        .withColumn("level", explode(lit(["conference", "country", "total"])))
        .filter(col("conf_id").isNotNull() | (level == "total"))
        .groupBy(
            "level",
            when(level != "total", col("country")).alias("country"),
            when(level == "conference", col("conf_id")).alias("conf_id"),
            when(level == "conference", col("event_name")).alias("event_name"),
        )
        .agg(
            sum_or_zero("talks").alias("talks"),
            try_divide(F.sum("duration"), F.sum("timed_talks")).alias("avg_duration"),
            F.max("max_views").alias("max_views"),
            F.sum("applause_count").alias("applause"),
            count_distinct("speaker_id").alias("speakers"),
        )
    )


def summarise_conference_format(
    measures_df: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Return a single row of averages over conferences with talks; durations are in seconds."""
    conference_totals = (
        _aggregate_by_conference_and_speaker(measures_df, conferences)
        .groupBy("conf_id")
        .agg(
            count("speaker_id").alias("speakers"),
            *[F.sum(name).alias(name) for name in ("talks", "timed_talks", "duration")],
        )
    )
    return conference_totals.agg(
        count("*").alias("conferences"),
        avg("speakers").alias("avg_speakers"),
        avg("talks").alias("avg_talks"),
        try_divide(F.sum("duration"), F.sum("timed_talks")).alias("avg_talk_duration"),
        avg("duration").alias("avg_conference_duration"),
    )


def get_funniest_talks(talks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` talks by laughter count, breaking ties by ascending talk ID."""
    laughter_counts = talks.select("talk_id", "title", "speaker_name", "laughter_count")
    return top_k(
        laughter_counts.filter(all_not_null("laughter_count")),
        k,
        [desc("laughter_count"), "talk_id"],
    )


def get_top_tags(measures_df: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` tags by talk count, breaking ties by ascending tag."""
    tag_counts = (
        measures_df.filter(all_not_null("main_tag"))
        .groupBy("main_tag")
        .agg(F.sum("talks").alias("talks"))
    )
    return top_k(tag_counts, k, [desc("talks"), "main_tag"])


def compute_reaction_by_tag(talks: DataFrame) -> DataFrame:
    """Aggregate views, laughter and applause by tag; untagged talks are grouped into one row."""
    return talks.groupBy("main_tag").agg(
        count("*").alias("talks"),
        F.sum("views_count").alias("total_views"),
        avg("views_count").alias("avg_views"),
        avg("laughter_count").alias("avg_laughter"),
        avg("applause_count").alias("avg_applause"),
    )


def compute_reaction_by_length(talks: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Compute median views, and laughs and applause per ten minutes, for each duration bucket.

    Rates are used because longer talks have more time to draw reactions. Each rate covers only
    talks where that count is non-null. Talks without a positive duration are excluded.
    """
    bucket_start = floor(col("duration") / (60 * bucket_minutes)) * bucket_minutes
    bucketed_talks = talks.filter(col("duration") > 0).withColumn(
        "from_minutes", bucket_start.cast("int")
    )

    def rate_per_ten_minutes(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col) * 600.0,
            F.sum(when(all_not_null(count_col), col("duration"))),
        )

    reactions = bucketed_talks.groupBy("from_minutes").agg(
        count("*").alias("talks"),
        rate_per_ten_minutes("laughter_count").alias("laughs_per_10_minutes"),
        rate_per_ten_minutes("applause_count").alias("applause_per_10_minutes"),
    )
    view_percentiles = percentiles(
        bucketed_talks, "views_count", [50], ["from_minutes"], rescan=True
    )
    medians = view_percentiles.select("from_minutes", col("p50").alias("median_views"))
    return reactions.join(medians, "from_minutes")


def rank_occupations_by_applause(measures_df: DataFrame) -> DataFrame:
    """Rank all occupations by applause. They are free text, so their cardinality is unbounded."""
    occupations = (
        measures_df.filter(all_not_null("speaker_occupation"))
        .groupBy("speaker_occupation")
        .agg(
            F.sum("talks").alias("talks"),
            count_distinct("speaker_id").alias("speakers"),
            sum_or_zero("applause_count").alias("applause"),
        )
    )
    ranked_df = with_row_number(
        occupations, [desc("applause"), "speaker_occupation"], "place"
    )
    return ranked_df.select(col("place").cast("int"), *occupations.columns)


def rank_speakers_by_views(measures_df: DataFrame) -> DataFrame:
    """Dense-rank all speakers by the total views of their talks."""
    speakers = (
        measures_df.filter(all_not_null("speaker_id"))
        .groupBy("speaker_id")
        .agg(
            F.min("speaker_name").alias("speaker_name"),
            F.sum("talks").alias("talks"),
            sum_or_zero("views_count").alias("total_views"),
            sum_or_zero("laughter_count").alias("laughter"),
            sum_or_zero("applause_count").alias("applause"),
        )
    )
    return with_dense_rank(
        materialize(speakers, "speakers"), "total_views", "views_rank"
    )


def select_talk_details(
    talks: DataFrame, lookups: DataFrame, selection: Selection
) -> DataFrame:
    """Return details of the talks matching ``selection``, including their descriptions."""
    return select_talks(talks, lookups, selection).select(
        "talk_id",
        "event_name",
        "country",
        "title",
        "description",
        "url",
        "film_date",
        "main_tag",
        "speaker_name",
        "speaker_occupation",
        "duration",
        "views_count",
        "laughter_count",
        "applause_count",
    )
