"""Write job results as tables that are overwritten on each run."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import table_path, write_table

_MAX_CONCURRENT_WRITES = 6

log = logging.getLogger(__name__)


class Publisher:
    """Writes named tables to one output directory.

    Tables are always fully overwritten, so an interrupted job can safely be rerun. Without an
    ``output_dir``, tables are written to scratch storage and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "output")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame that reads it back."""
        path = table_path(self.output_dir, name)
        published_df = write_table(df, path)
        log.info("published %s", path)
        return published_df

    def publish_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return DataFrames that read them.

        The final stages of a report have few tasks, so overlapping them improves cluster utilisation.
        """

        def build_and_publish(name: str) -> DataFrame:
            return self.publish(name, builders[name]())

        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            # One wrapper per table: each thread needs its own copy of the caller's job group.
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(build_and_publish), name
                )
                for name in builders
            }
        return {name: future.result() for name, future in futures.items()}
