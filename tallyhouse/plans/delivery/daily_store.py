"""Daily metrics per city, updated incrementally with each load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.plans.delivery import prepare
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.tables import (
    read_if_present,
    replace_partitions,
    table_path,
    write_table,
)

METRICS_SCHEMA = "city_id bigint, log_date date, active_users bigint, dau bigint, orders bigint, revenue double"


def daily_metrics(activity: DataFrame) -> DataFrame:
    """Aggregate active users, ordering users, orders and revenue by city and day."""
    return (
        prepare.aggregate_user_days(activity, "city_id")
        .groupBy("city_id", "log_date")
        .agg(
            count("*").alias("active_users"),
            count_if(col("orders") > 0).alias("dau"),
            F.sum("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


class DailyMetricsStore:
    """Store for the metrics table, partitioned by day, and its source activity.

    Distinct counts are not additive, and resent orders must be deduplicated across loads. Activity
    is therefore partitioned by load name, and the days a load affects are recomputed from all
    loads. Loads are idempotent and safe to retry after a failure at any point, but they are
    append-only: a corrected log requires a new folder. Do not apply loads concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.activity_path = table_path(folder, "delivery_activity")
        self.metrics_path = table_path(folder, "delivery_daily_metrics")

    def apply_load(self, events: DataFrame, load_name: str) -> list[str]:
        """Merge a load of events into the store and return the refreshed dates as ISO strings.

        Raises ``ValueError`` if a load with this name already exists with different activity.
        """
        if not load_name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a load is named with letters, digits, - and _, not {load_name!r}"
            )
        # A refresh skips other months via partition pruning and other days via Parquet statistics.
        activity = prepare.activity(events).withColumn(
            "month", trunc("log_date", "month")
        )
        stored = self._keep(activity, f"{self.activity_path}/load={load_name}")
        # Collect as strings, because a mistyped year may not round-trip through a Python date.
        dates = (
            stored.select("log_date").distinct().select(col("log_date").cast("string"))
        )
        days = sorted(row.log_date for row in dates.collect())
        self._refresh(
            self.spark.read.schema(stored.schema).parquet(self.activity_path), days
        )
        return days

    def metrics(self) -> DataFrame:
        """Read the current metrics table."""
        return read_if_present(self.spark, self.metrics_path, METRICS_SCHEMA)

    def _keep(self, activity: DataFrame, path: str) -> DataFrame:
        if not exists(self.spark, f"{path}/_SUCCESS"):
            return write_table(
                activity.sortWithinPartitions("month", "log_date"), path, "month"
            )
        stored = self.spark.read.schema(activity.schema).parquet(path)
        row_counts = activity.unionByName(stored).groupBy(*activity.columns).count()
        if not row_counts.filter(col("count") != 2).isEmpty():
            raise ValueError(
                f"{path} holds other events; rebuild a corrected log in a new folder"
            )
        return stored

    def _refresh(self, all_loads: DataFrame, days: Sequence[str]) -> None:
        if not days:
            return
        dates_sql = ", ".join(f"DATE '{day}'" for day in days)
        months_sql = ", ".join(f"trunc(DATE '{day}', 'month')" for day in days)
        affected_activity = all_loads.filter(
            f"month IN ({months_sql}) AND log_date IN ({dates_sql})"
        )
        metrics = daily_metrics(affected_activity.drop("load", "month").distinct())
        replace_partitions(metrics, self.metrics_path, "log_date")
