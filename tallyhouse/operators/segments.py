"""Segment key values by row count and collapse rare categories."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.group_figures import join_group_stats

MID = "mid"
NICHE = "niche"


@dataclass(frozen=True)
class SizeLimits:
    """Inclusive size bounds of the mid segment; smaller groups are niche, larger ones are mass."""

    mid_from: int = 35
    mid_to: int = 120

    def __post_init__(self) -> None:
        if self.mid_from > self.mid_to:
            raise ValueError(
                f"middling sizes cannot run from {self.mid_from} to {self.mid_to}"
            )

    def choose(self, size: Column, mass: Column | str, mid: str, niche: str) -> Column:
        """Return ``mass``, ``mid`` or ``niche`` according to the segment that ``size`` falls in."""
        return (
            when(size > self.mid_to, mass)
            .when(size >= self.mid_from, mid)
            .otherwise(niche)
        )


def segment_keys(df: DataFrame, key: str, thresholds: SizeLimits) -> DataFrame:
    """Return each ``key`` with its ``size`` and ``segment``: the key itself, 'mid' or 'niche'."""
    sizes = df.groupBy(key).agg(count("*").alias("size"))
    return sizes.withColumn(
        "segment", thresholds.choose(col("size"), col(key), MID, NICHE)
    )


def collapse_rare(df: DataFrame, key: str, thresholds: SizeLimits) -> DataFrame:
    """Add each row's ``segment``. Long-tail keys are left out of the join and default to niche."""
    segments = segment_keys(df, key, thresholds).withColumnRenamed("size", "_rows")
    frequent_keys = segments.filter(col("_rows") >= thresholds.mid_from)
    joined = join_group_stats(df, frequent_keys, [key], "left", group_size="_rows")
    segment = when(col("_rows").isNull(), NICHE).otherwise(col("segment"))
    return joined.withColumn("segment", segment).drop("_rows")
