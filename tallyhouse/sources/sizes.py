"""Check a DataFrame's size from its input files, without triggering a Spark job."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import iter_input_file_sizes

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def is_input_size_within(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files total at most ``max_bytes``; false if ``df`` is not file-backed."""
    total_bytes = 0
    for size in iter_input_file_sizes(df):
        total_bytes += size
        if total_bytes > max_bytes:
            return False
    return total_bytes > 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table, or a subset of one, is within the broadcast join threshold."""
    return is_input_size_within(df, get_broadcast_threshold(df.sparkSession))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)
