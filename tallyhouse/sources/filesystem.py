"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Yield each input file's size in bytes, fetched lazily as there may be millions of files."""
    for uri in df._jdf.inputFiles():
        file_system, hadoop_path = _resolve_path(df.sparkSession, unquote(uri))
        yield file_system.getFileStatus(hadoop_path).getLen()


def footer_has_columns(spark: SparkSession, path: str, columns: Iterable[str]) -> bool:
    """Return whether the first Parquet file at or directly under ``path`` has all ``columns``.

    Reads only the file footer and does not trigger a Spark job.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    files = (
        file_system.listFiles(hadoop_path, False)
        if file_system.exists(hadoop_path)
        else None
    )
    while files is not None and files.hasNext():
        file_path = files.next().getPath()
        if not file_path.getName().startswith(("_", ".")):
            reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
            footer = reader.readFooter(file_system.getConf(), file_path)
            return all(map(footer.getFileMetaData().getSchema().containsField, columns))
    return False


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits.

    Raises ``FileExistsError`` if the path already exists, so pre-existing data is never deleted.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/steps-{uuid.uuid4().hex}"
    create_temp_dir(spark, path)
    file_system, hadoop_path = _resolve_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
