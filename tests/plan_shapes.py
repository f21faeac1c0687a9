"""Test helpers for inspecting Spark's executed physical plans."""

import contextlib
import io
import math
from collections.abc import Callable, Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def explained(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop joins, per-row Python UDFs or cache scans."""
    # Avoid explain() here because capturing stdout is not thread-safe.
    plan = df._jdf.queryExecution().executedPlan().toString()
    banned = (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "InMemoryTableScan",
    )
    assert [node_name for node_name in banned if node_name in plan] == []


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive (AQE) plan, including subqueries."""
    df.collect()
    plan_lines, skip_depth = [], math.inf
    for line in explained(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line:
            skip_depth = min(skip_depth, depth)
        elif depth < skip_depth:
            plan_lines.append(line)
            skip_depth = math.inf
    return "\n".join(plan_lines)


def measure_shuffle_bytes(build_df: Callable[[], DataFrame]) -> int:
    """Build and execute a DataFrame and return its shuffle bytes, including intermediate tables."""
    dfs = []
    with inspecting_writes(dfs.append):
        dfs.append(build_df())

    def sum_shuffle_bytes(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (
            metric.get().value() if node.nodeName() == "Exchange" else 0
        )

    # Spark prunes subplans that produce no rows, so their shuffles would not be counted.
    assert all(df.collect() for df in dfs)
    return sum(sum_shuffle_bytes(df._jdf.queryExecution().executedPlan()) for df in dfs)


@contextlib.contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration values."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextlib.contextmanager
def inspecting_writes(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Temporarily patch Parquet writes to call ``inspect`` on each DataFrame before writing it."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        inspect(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield
