"""Intermediate tables in the cluster's shared checkpoint folder.

Unlike a cache, a written table outlives the executors that computed it. It also has a known
size, so Spark broadcasts it in a join only if it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import lru_cache, wraps

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local, with_defaults
from tallyhouse.sources.filesystem import create_temp_dir, temporary_folder
from tallyhouse.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a step's table is written, nothing reads that step's shuffle files again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_intermediate_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share; only a local session may go without naming one."""
    named = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if named:
        return named.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


@lru_cache(maxsize=8)
def _get_run_dir(spark: SparkSession, root: str) -> str:
    folder = f"{root}/tallyhouse-{uuid.uuid4().hex}"
    create_temp_dir(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in shared storage; what is put there lasts until the application ends."""
    return f"{_get_run_dir(spark, get_shared_root(spark))}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a frame now and continue from its stored rows, cutting its lineage."""
    steps = _intermediate_dir.get()
    path = (
        f"{steps}/{label}-{uuid.uuid4().hex}"
        if steps
        else new_scratch_path(df.sparkSession, label)
    )
    return write_table(df, path, mode="errorifexists")


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator of many steps store its result and drop the tables stored on the way."""

    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        parent = _get_run_dir(spark, get_shared_root(spark))
        with temporary_folder(spark, parent) as steps, with_defaults(
            spark, _SHUFFLE_CLEANUP_SETTINGS
        ):
            outer = _intermediate_dir.set(steps)
            try:
                result = operator(df, *args, **kwargs)
            finally:
                _intermediate_dir.reset(outer)
            return materialize(result, operator.__name__.strip("_"))

    return run
