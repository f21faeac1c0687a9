"""Plain Parquet tables maintained by streaming queries, with exactly-once updates on restart."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import is_local, with_defaults
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import (
    read_if_present,
    replace_partitions,
    table_path,
    write_table,
)

Merge = Callable[[DataFrame, DataFrame], DataFrame]

STATE_DEFAULTS = {
    # Use RocksDB because the state holds every distinct key and would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHARD = "shard"


def upsert_on(*keys: str) -> Merge:
    """Return a merge function that upserts rows by ``keys``."""

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return null_safe_join(
            existing_df, updates_df.select(*keys), keys, "left_anti"
        ).unionByName(updates_df)

    return upsert


@dataclass(frozen=True)
class LiveTable(ABC):
    """Base class for a table ``name`` updated incrementally from new files of table ``source``.

    ``changes`` transforms the input stream into updated rows; subclasses define how to store them.
    """

    name: str
    source: str
    schema: str
    changes: Callable[[DataFrame], DataFrame]

    def start(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        every: str | None = None,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Start or resume the streaming query over the Parquet files in ``inbox``.

        ``every`` is the trigger interval, such as ``'1 minute'``. If omitted, the query processes
        all available files and stops. The checkpoint and state are stored under ``output_dir``.
        The number of shuffle partitions for the state is fixed on the first run, so allow for
        growth on a cluster.
        """
        source_df = (
            spark.readStream.schema(SCHEMAS[self.source])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(inbox)
        )
        writer = (
            self.changes(source_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", table_path(output_dir, self.name, "checkpoint")
            )
            .foreachBatch(
                lambda batch, number: self._apply(spark, output_dir, batch, number)
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A streaming query copies the session configuration when it starts.
        with with_defaults(spark, _state_defaults(spark)):
            return writer.start()

    @abstractmethod
    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the current table, which is empty before the first micro-batch."""

    @abstractmethod
    def _apply(
        self, spark: SparkSession, output_dir: str, batch: DataFrame, number: int
    ) -> None:
        """Write a micro-batch of updates. Must be idempotent, as a restart may replay the batch."""


@dataclass(frozen=True)
class ShardedTable(LiveTable):
    """A table overwritten in place, suited to small tables or updates that affect few shards.

    ``merge`` applies one batch of updates to the existing rows. The table is partitioned by the SQL
    expression ``shard``, which must produce a bounded set of integers and must not change for the
    lifetime of the table. A batch reads and overwrites only the affected shards.

    Parquet has no transactions, so new shards are written to a staging directory before they
    replace the old ones. A batch replayed after a restart reuses the staged shards, so it neither
    applies its updates twice nor reads a partially overwritten table. Concurrent readers may
    briefly see a shard missing while it is replaced.
    """

    merge: Merge
    shard: str = "0"

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return self._read_shards(spark, table_path(output_dir, self.name)).drop(_SHARD)

    def _read_shards(self, spark: SparkSession, path: str) -> DataFrame:
        return read_if_present(spark, path, f"{self.schema}, {_SHARD} int")

    def _apply(
        self, spark: SparkSession, output_dir: str, batch: DataFrame, number: int
    ) -> None:
        target_path, changes_path, staging_path = (
            table_path(output_dir, self.name, kind)
            for kind in ("parquet", "changes", "staging")
        )
        # Always consume the batch, and only once: Spark saves state as the rows are processed.
        write_table(batch, changes_path)
        # Read back in the caller's session, since the streaming session has AQE disabled.
        updates_df = spark.read.schema(batch.schema).parquet(changes_path)
        if not all(
            exists(spark, f"{staging_path}/{entry}")
            for entry in (f"batch={number}", "_SUCCESS")
        ):
            self._stage(updates_df, number, target_path, staging_path)
        replace_partitions(self._read_shards(spark, staging_path), target_path, _SHARD)

    def _stage(
        self, updates_df: DataFrame, number: int, target_path: str, staging_path: str
    ) -> None:
        shard = expr(self.shard).cast("int")
        affected_shards = updates_df.agg(collect_set(shard)).first()[0]
        existing_df = self._read_shards(updates_df.sparkSession, target_path).filter(
            col(_SHARD).isin(affected_shards)
        )
        merged_df = self.merge(existing_df.drop(_SHARD), updates_df)
        write_table(
            merged_df.withColumns({_SHARD: shard, "batch": lit(number)}),
            staging_path,
            "batch",
        )


@dataclass(frozen=True)
class LoggedTable(LiveTable):
    """A merge-on-read table, suited to large tables with scattered updates.

    Each batch writes only its updated rows to a change log, tagged with the batch ID, and reads
    return the latest row per ``keys``. Every ``compact_every`` batches, the log is compacted into
    a snapshot and its directories are reused; this interval must not change for the lifetime of
    the table. Compaction alternates between two snapshots, so an interrupted write is ignored and
    never overwrites data that is still needed.
    """

    keys: tuple[str, ...]
    compact_every: int = 50

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        return self._latest(spark, output_dir, turns=(0, 1)).drop("batch")

    def _apply(
        self, spark: SparkSession, output_dir: str, batch: DataFrame, number: int
    ) -> None:
        cycle, slot = divmod(number, self.compact_every)
        write_table(
            batch.withColumn("batch", lit(number)), self._part(output_dir, "log", slot)
        )
        if slot == self.compact_every - 1:
            compacted_df = self._latest(spark, output_dir, turns=[(cycle + 1) % 2])
            snapshot_path = self._part(output_dir, "snapshot", cycle % 2)
            write_table(compacted_df.withColumn("batch", lit(number)), snapshot_path)

    def _part(self, output_dir: str, kind: str, number: int) -> str:
        return f"{table_path(output_dir, self.name, kind)}/{number}"

    def _latest(
        self, spark: SparkSession, output_dir: str, turns: Iterable[int]
    ) -> DataFrame:
        """Read the latest snapshot among the slots in ``turns`` and upsert newer log rows."""
        reader = spark.read.schema(f"{self.schema}, batch bigint")

        def list_committed_paths(kind: str, slots: Iterable[int]) -> list[str]:
            paths = (self._part(output_dir, kind, slot) for slot in slots)
            return [path for path in paths if exists(spark, f"{path}/_SUCCESS")]

        snapshots = [
            (row.batch, [path])
            for path in list_committed_paths("snapshot", turns)
            for row in reader.parquet(path).select("batch").take(1)
        ]
        snapshot_batch_id, snapshot_paths = max(snapshots, default=(-1, []))
        log_df = reader.parquet(*list_committed_paths("log", range(self.compact_every)))
        latest_row = max_by(struct(*log_df.columns), "batch").alias("row")
        updates_df = (
            log_df.filter(col("batch") > snapshot_batch_id)
            .groupBy(*self.keys)
            .agg(latest_row)
        )
        return upsert_on(*self.keys)(
            reader.parquet(*snapshot_paths), updates_df.select("row.*")
        )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults, with one shuffle partition per core in local mode.

    Each partition commits a state store in every batch, so extra partitions add overhead.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_DEFAULTS | local_conf if is_local(spark) else STATE_DEFAULTS
