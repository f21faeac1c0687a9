"""Cube of dashboard metrics, precomputed so that any filter combination is a row lookup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.predicates import all_of
from tallyhouse.plans.talks.prepare import aggregate_measures, with_measures

CUBE_DIMENSIONS = ("country", "event_name", "main_tag", "film_year")


def build_selector_cube(detail: DataFrame) -> DataFrame:
    """Build a cube with one row per filter combination that matches at least one detail row.

    Unfiltered dimensions are null. Distinct speakers are counted as total talks minus repeat and
    null-speaker talks, so a speaker with a single talk in a cell adds nothing to its shuffle.
    """
    measures = with_measures(detail).withColumns(
        {
            "film_year": year("film_date"),
            "talks": col("talk_id").isNotNull().cast("int"),
        }
    )
    # Set explicit partition counts, or AQE would coalesce partitions by their pre-explode size.
    # Speakers have nearly one row per talk, so they get more partitions to limit groups per task.
    num_partitions = int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    surplus_talks = (
        _aggregate_per_selection(measures, "speaker_id", 4 * num_partitions)
        .select(*CUBE_DIMENSIONS, (col("talks") - col("members")).alias("surplus"))
        .filter(col("surplus") != 0)
    )
    cell_metrics = (
        _aggregate_per_selection(measures, "conf_id", num_partitions)
        .unionByName(surplus_talks, allowMissingColumns=True)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            sum_or_zero("members").alias("conferences"),
            sum_or_zero("talks").alias("talks"),
            (sum_or_zero("talks") - sum_or_zero("surplus")).alias("speakers"),
            try_divide(F.sum("duration"), F.sum("timed_talks")).alias("avg_duration"),
            F.max("max_views").alias("max_views"),
            F.sum("laughter_count").alias("laughter"),
            F.sum("applause_count").alias("applause"),
        )
    )
    # Each tag has one row per combination of the other three dimensions, so this count is distinct.
    tag_count = count("main_tag").over(
        Window.partitionBy("country", "event_name", "film_year")
    )
    return cell_metrics.select(
        *CUBE_DIMENSIONS,
        "conferences",
        "talks",
        "speakers",
        when(col("main_tag").isNull(), tag_count).otherwise(1).alias("tags"),
        "avg_duration",
        "max_views",
        "laughter",
        "applause",
    )


def _aggregate_per_selection(
    measures: DataFrame, id_column: str, num_partitions: int
) -> DataFrame:
    """Aggregate measures by cube cell and ``id_column``, with ``members`` = 1 for non-null ids.

    Rows are repartitioned by id first, so their expansion to 16 grouping sets needs no shuffle.
    Pre-aggregation limits each id to one row per combination of dimension values, regardless of
    its talk count. Rows with a null id need not be co-located, so they are salted with a hash of
    the dimensions and have ``members`` = 0.
    """
    group_keys = (*CUBE_DIMENSIONS, id_column)
    repartitioned = (
        aggregate_measures(measures, *group_keys)
        .withColumn("members", col(id_column).isNotNull().cast("int"))
        .withColumn(id_column, coalesce(id_column, F.hash(*CUBE_DIMENSIONS)))
        .repartition(num_partitions, id_column)
    )
    return aggregate_measures(
        _expand_grouping_sets(repartitioned), *group_keys, "members"
    ).drop(id_column)


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each dimension into null (unfiltered) and its original value, if that is non-null."""
    for dimension in CUBE_DIMENSIONS:
        df = df.withColumn(
            dimension, explode(array_distinct(array(lit(None), dimension)))
        )
    return df


def lookup_cube_row(cube: DataFrame, **filters: str | int) -> DataFrame:
    """Return the published cube's row for the given filters, or no rows if nothing matches."""
    if unknown := filters.keys() - CUBE_DIMENSIONS:
        raise ValueError(
            f"{sorted(unknown)} are not among the selectors {CUBE_DIMENSIONS}"
        )
    return cube.filter(
        all_of(col(name).eqNullSafe(filters.get(name)) for name in CUBE_DIMENSIONS)
    )
