from types import SimpleNamespace

import pytest

from tallyhouse.sources.filesystem import exists, create_temp_dir
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    frees_scratch,
    materialize,
    get_shared_root,
)
from tallyhouse.sources.sizes import is_input_size_within
from tallyhouse.sources.tables import read_if_present, replace_partitions, write_table
from tests.comparison import assert_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_create_temp_dir_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_dir(spark, str(tmp_path))


def test_publish_all_propagates_failure_and_rerun_overwrites_tables(spark, tmp_path):
    publisher = Publisher(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(ZeroDivisionError):
        publisher.publish_all(
            {"a": lambda: spark.range(9), "b": lambda: spark.range(1 // 0)}
        )
    published = publisher.publish_all(
        {"a": lambda: spark.range(2), "b": lambda: spark.range(1)}
    )
    assert_rows(published["a"], [(0,), (1,)])
    assert {path.name for path in tmp_path.iterdir()} == {
        "a.parquet",
        "b.parquet",
        "notes.txt",
    }


def test_replace_partitions_overwrites_only_incoming_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "part int, x string"
    assert_rows(read_if_present(spark, path, schema), [])
    for rows in ([(1, "old"), (2, "old")], [(2, "new"), (3, "new")], []):
        replace_partitions(spark.createDataFrame(rows, schema), path, "part")
    assert_rows(
        read_if_present(spark, path, schema), [(1, "old"), (2, "new"), (3, "new")]
    )


def test_input_size_check_sums_all_files_and_is_false_without_files(spark, tmp_path):
    table_dir = tmp_path / "100% odd näme"
    stored_df = write_table(spark.range(0, 100, numPartitions=3), str(table_dir))
    total_bytes = sum(file.stat().st_size for file in table_dir.glob("part-*"))
    assert is_input_size_within(stored_df.filter("id < 5"), total_bytes)
    assert not is_input_size_within(stored_df.filter("id < 5"), total_bytes - 1)
    assert not is_input_size_within(spark.range(1), total_bytes)


def test_frees_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @frees_scratch
    def double_ids(df):
        intermediate_dfs.append(materialize(df, "step"))
        return intermediate_dfs[0].selectExpr("id * 2 AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert not any(exists(spark, path) for path in intermediate_dfs[0].inputFiles())
