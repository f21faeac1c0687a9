from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.streaming import delivery, live_table, purchases
from tests.comparison import assert_rows

MAY_3, MAY_10, MAY_17, JUNE_7 = (
    date(2021, *day) for day in ((5, 3), (5, 10), (5, 17), (6, 7))
)


def order(user_id, log_date, **overrides):
    return {
        "event": "order",
        "user_id": user_id,
        "log_date": log_date,
        "revenue": 10.0,
        **overrides,
    }


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a helper that writes one input file per batch, runs the stream and reads its table."""

    def run_stream(stream, *batches):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "out")
        for rows in batches:
            table(stream.source, *rows).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        stream.start(spark, input_dir, output_dir, files_per_batch=1).awaitTermination()
        return stream.read(spark, output_dir)

    return run_stream


def test_daily_users_are_deduplicated_and_late_events_rewrite_only_their_month(
    deliver, tmp_path
):
    stream = delivery.daily_active_users()
    first_batch = [
        order(1, MAY_3),
        order(None, JUNE_7),
        order(2, None),
        order(3, MAY_3, event="ORDER"),
    ]
    assert_rows(deliver(stream, first_batch), [(None, MAY_3, 1), (None, JUNE_7, 0)])
    june_partition = tmp_path / "out" / f"{stream.name}.parquet" / "shard=202106"
    june_files = set(june_partition.iterdir())

    late_batch = [order(1, MAY_3), order(2, MAY_3), order(2, MAY_3, city_id=5)]
    assert_rows(
        deliver(stream, late_batch),
        [(None, MAY_3, 2), (5, MAY_3, 1), (None, JUNE_7, 0)],
    )
    assert set(june_partition.iterdir()) == june_files


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, deliver, tmp_path
):
    stream = delivery.daily_active_users()
    deliver(stream, [order(1, MAY_3)])
    offset_file = tmp_path / "out" / f"{stream.name}.checkpoint" / "offsets" / "0"
    assert "RocksDBStateStoreProvider" in offset_file.read_text()
    assert not any(spark.conf.get(key, None) for key in live_table.STATE_DEFAULTS)


def test_ltv_ignores_duplicate_orders_after_restart(deliver):
    stream = delivery.customer_ltv()
    deliver(stream, [order(1, MAY_10, order_id=7), order(2, None, revenue=0.0)])
    duplicates = [
        order(1, MAY_10, order_id=7, received_at=datetime(2022, 1, 1)),
        order(2, None, revenue=-0.0),
    ]
    new_orders = [order(1, MAY_3, order_id=8), order(3, MAY_3, revenue=float("nan"))]
    assert_rows(
        deliver(stream, duplicates, new_orders),
        [(1, 2, 20.0, MAY_10), (2, 1, 0.0, None)],
    )


def test_ltv_batch_writes_only_updated_customers(spark, deliver, tmp_path):
    stream = delivery.customer_ltv()
    deliver(stream, [order(user_id, MAY_3) for user_id in range(10_000)])
    existing_files = set((tmp_path / "out").rglob("part-*"))
    ltv_df = deliver(stream, [order(user_id, MAY_10) for user_id in range(40)])
    new_files = set((tmp_path / "out").rglob("part-*")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 40
    assert_rows(ltv_df.groupBy("orders").count(), [(1, 9960), (2, 40)])


@pytest.mark.parametrize("part", ["log", "snapshot"])
@pytest.mark.parametrize("stop", ["before", "halfway", "afterwards"])
def test_failure_during_log_write_or_compaction_loses_no_data(
    deliver, monkeypatch, part, stop
):
    stream = delivery.customer_ltv(compact_every=2)
    original_write = live_table.write_table

    def failing_write(df, path):
        if part not in path or df.filter("user_id = 4").count() == 0:
            return original_write(df, path)
        if stop != "before":
            original_write(df, path)
        if stop == "halfway":
            Path(path, "_SUCCESS").unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_table, "write_table", failing_write)
        deliver(
            stream,
            *([order(0, MAY_3, order_id=n), order(n, MAY_3)] for n in range(1, 5)),
        )

    recovered_df = deliver(stream, [order(0, MAY_10), order(4, MAY_3)])
    assert_rows(
        recovered_df.select("user_id", "orders"),
        [(0, 5), (1, 1), (2, 1), (3, 1), (4, 1)],
    )


def test_late_event_reassigns_user_and_removes_empty_cohort(deliver):
    stream = delivery.retention_cohorts()
    sunday = date(2021, 5, 16)
    assert_rows(
        deliver(stream, [order(1, sunday), order(2, MAY_3)], [order(1, MAY_17)]),
        [(MAY_3, 0, 1, 1, 100.0), (MAY_10, 0, 1, 1, 100.0), (MAY_10, 1, 1, 1, 100.0)],
    )
    assert_rows(
        deliver(stream, [order(1, MAY_3), order(1, MAY_10)]),
        [(MAY_3, 0, 2, 2, 100.0), (MAY_3, 1, 2, 1, 50.0), (MAY_3, 2, 2, 1, 50.0)],
    )


@pytest.mark.parametrize(
    "stop", ["before staging", "before replacing", "halfway", "afterwards"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(deliver, monkeypatch, stop):
    stream = delivery.retention_cohorts()
    original_replace = live_table.replace_partitions
    deliver(stream, [order(1, MAY_3)])

    def failing_replace(df, path, partition_col):
        if stop == "halfway":
            df.limit(0).write.parquet(path, mode="overwrite", partitionBy=partition_col)
        if stop == "afterwards":
            original_replace(df, path, partition_col)
        raise InterruptedError

    def failing_stage(self, batch_df, *paths):
        batch_df.count()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_table, "replace_partitions", failing_replace)
        if stop == "before staging":
            patch.setattr(live_table.ShardedTable, "_stage", failing_stage)
        deliver(stream, [order(2, MAY_3), order(1, MAY_10)])

    recovered_df = deliver(stream, [order(2, MAY_3), order(3, MAY_3), order(4, MAY_3)])
    assert_rows(recovered_df, [(MAY_3, 0, 4, 4, 100.0), (MAY_3, 1, 4, 1, 25.0)])


def test_item_sales_keeps_duplicate_rows_and_counts_distinct_buyers(deliver, table):
    lookups_df = table("lookups", {"code": 1, "kind": "item", "name": "Sword"})
    stream = purchases.item_sales(lookups_df)
    sale = {"item_code": 1, "id": 9, "amount": 2.5}
    deliver(stream, [sale, {"id": 9, "amount": 0.0}])
    next_batch = [
        sale,
        sale | {"id": None},
        sale | {"id": 8, "amount": 0.0},
        {"item_code": 2},
    ]
    assert_rows(
        deliver(stream, next_batch, [{"amount": 0.0}]),
        [
            (1, "Sword", 3, 7.5, 1, 1),
            (None, None, 0, 0.0, 0, 2),
            (2, None, 0, 0.0, 0, 0),
        ],
    )
