"""Read and write Parquet tables stored in one directory as ``<name>.parquet``.

``catalog:<namespace>`` is accepted wherever an input directory is expected. Inputs are then read
from the tables or views in that namespace, regardless of the underlying format or database.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import exists, footer_has_columns
from tallyhouse.sources.names import require_columns, to_snake_case
from tallyhouse.sources.schemas import COLUMN_ALIASES, SCHEMAS

CATALOG_PREFIX = "catalog:"

# Overwrite all partitions and write a _SUCCESS marker, regardless of the cluster defaults.
_FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(base_dir: str, name: str, extension: str = "parquet") -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{str(base_dir).rstrip('/')}/{name}.{extension}"


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its stored schema rather than the declared one."""
    if _is_catalog_source(data_dir):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; a missing column raises ``ValueError``.

    If a file's footer lists all columns under their declared names, this skips the schema
    inference job that :func:`read_validated_tables` requires.
    """
    path = table_path(data_dir, name)
    declared_schema = SCHEMAS[name]
    if _is_catalog_source(data_dir) or not footer_has_columns(
        spark, path, declared_schema.names
    ):
        return read_validated_tables(spark, data_dir, name)[0]
    return spark.read.schema(declared_schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read input tables and validate their stored schemas; use this in jobs that publish results.

    Column names are normalised to snake_case and types are widened to the declared types. A missing
    column or an incompatible type raises an error.
    """
    tables = []
    for name in names:
        source_df = read_with_stored_schema(spark, data_dir, name)
        declared_schema = SCHEMAS[name]
        columns = to_snake_case(source_df.columns, COLUMN_ALIASES)
        require_columns(columns, declared_schema.names, f"{name} in {data_dir}")
        tables.append(source_df.toDF(*columns).to(declared_schema))
    return tables


def write_table(
    df: DataFrame, path: str, *partitions: str, mode: str = "overwrite"
) -> DataFrame:
    """Create or fully overwrite a Parquet table, and return a DataFrame that reads it back."""
    df.write.options(**_FULL_OVERWRITE_OPTIONS).parquet(path, mode, list(partitions))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if it is missing."""
    declared_schema = StructType.fromDDL(schema)
    if not exists(spark, path):
        return spark.createDataFrame([], declared_schema).limit(0)
    return (
        spark.read.schema(declared_schema).parquet(path).select(*declared_schema.names)
    )


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.hint("rebalance", partition)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=partition)
    )


def _is_catalog_source(data_dir: str) -> bool:
    return str(data_dir).startswith(CATALOG_PREFIX)
