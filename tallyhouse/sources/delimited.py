"""Load delimited text files with a declared schema, preserving malformed records."""

import csv
import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark import RDD
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, from_csv, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.csv_records import split_records
from tallyhouse.sources.names import require_columns, to_snake_case
from tallyhouse.sources.publishing import Publisher
from tallyhouse.sources.schemas import COLUMN_ALIASES, SCHEMAS
from tallyhouse.sources.tables import read_validated_tables, table_path

MALFORMED_RECORD_COLUMN = "malformed_record"
# "single-line-csv" has no line breaks inside values, so a file can be split across tasks.
INPUT_FORMATS = ("parquet", "csv", "single-line-csv")

# A quote that is still open this many characters after its line is treated as unmatched.
MAX_QUOTED_TEXT_LENGTH = 1 << 24

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited UTF-8 files with a header and RFC 4180 quoting.

    Compression is inferred from file names, and line endings may be mixed. With ``multiline``,
    quoted values may contain line breaks, and each file is read by one task; without it, large
    uncompressed files are split across tasks.
    """

    separator: str = ","
    multiline: bool = True


COMMA_SEPARATED = Dialect()
# Dialect overrides for inputs that are not comma-separated.
DIALECTS = {"investments": Dialect(separator=";")}


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = COMMA_SEPARATED,
) -> DataFrame:
    """Read the declared columns of all records, plus the raw text of malformed records.

    A record is malformed if its quoting is invalid or its fields don't match the header and schema.
    Columns are matched by normalised header name, in any order; extra columns are ignored. A header
    with a missing or duplicate column raises ``ValueError``. One file's header is read eagerly, and
    tasks fail on any file whose header differs from it.
    """
    separator = dialect.separator
    max_lookahead_chars = MAX_QUOTED_TEXT_LENGTH * dialect.multiline

    def parse_header(line: str) -> list[str]:
        return [
            name.strip().lower()
            for name in next(csv.reader([line], delimiter=separator), [])
        ]

    first_line = spark.read.text(path).first()
    header = parse_header(first_line.value if first_line else "")
    columns = to_snake_case(header, COLUMN_ALIASES)
    require_columns(columns, schema.names, path)

    def is_data_line(offset: int, line: str) -> bool:
        if offset == 0 and parse_header(line) != header:
            raise ValueError(f"a header does not conform to {header}: {line!r}")
        return offset > 0

    def extract_records(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[str, bool]]:
        data_lines = (line for offset, line in lines if is_data_line(offset, line))
        return split_records(data_lines, separator, len(header), max_lookahead_chars)

    records_rdd = _read_lines(spark, path, dialect.multiline).mapPartitions(
        extract_records
    )
    records_df = spark.createDataFrame(
        records_rdd, "text string, is_sound boolean", verifySchema=False
    )
    declared_types = {field.name: field.dataType for field in schema}
    fields = [
        StructField(name, declared_types.get(name, StringType()))
        for name in (*columns, MALFORMED_RECORD_COLUMN)
    ]
    options = {
        "sep": separator,
        "escape": '"',
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
    }
    parsed = when(
        col("is_sound"), from_csv("text", StructType(fields).toDDL(), options)
    )
    is_malformed = ~col("is_sound") | col("fields")[MALFORMED_RECORD_COLUMN].isNotNull()
    return records_df.withColumn("fields", parsed).select(
        *[col("fields")[name].alias(name) for name in schema.names],
        when(is_malformed, col("text")).alias(MALFORMED_RECORD_COLUMN),
    )


def _read_lines(spark: SparkSession, path: str, whole_files: bool) -> RDD:
    """Read ``(offset, line)`` pairs; unlike Spark's text source, this can disable file splitting."""
    hadoop_conf = {"textinputformat.record.delimiter": "\n"}
    if whole_files:
        hadoop_conf["mapreduce.input.fileinputformat.split.minsize"] = str(sys.maxsize)
    return spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf=hadoop_conf,
    )


def load_delimited(
    publisher: Publisher,
    data_dir: str,
    name: str,
    dialect: Dialect = COMMA_SEPARATED,
    *,
    target: str,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Load ``<name>.csv`` (a file or directory) into the table ``target`` and return that table.

    ``convert`` is applied to valid records before writing. Malformed records are written with their
    raw text to ``<name>_rejects``; the files are parsed a second time only if there are rejects.
    """
    path = table_path(data_dir, name, "csv")
    records_df = read_delimited(publisher.spark, path, SCHEMAS[name], dialect)
    observation = Observation()
    valid_df = (
        records_df.observe(
            observation, count(MALFORMED_RECORD_COLUMN).alias("rejected")
        )
        .filter(col(MALFORMED_RECORD_COLUMN).isNull())
        .drop(MALFORMED_RECORD_COLUMN)
    )
    published_df = publisher.publish(target, convert(valid_df) if convert else valid_df)

    rejected_df = records_df.filter(col(MALFORMED_RECORD_COLUMN).isNotNull())
    if observation.get["rejected"]:
        log.warning(
            "%d malformed records of %s are set aside",
            observation.get["rejected"],
            path,
        )
    else:
        rejected_df = rejected_df.filter(lit(False))
    publisher.publish(f"{name}_rejects", rejected_df)
    return published_df


def read_source(
    publisher: Publisher, data_dir: str, name: str, input_format: str
) -> DataFrame:
    """Read a study's input from ``<name>.parquet`` or ``<name>.csv``, with snake_case column names.

    CSV input is first staged in the study's output directory to avoid parsing it repeatedly.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"the input format must be one of {INPUT_FORMATS}, not {input_format!r}"
        )
    if input_format == "parquet":
        return read_validated_tables(publisher.spark, data_dir, name)[0]
    dialect = replace(
        DIALECTS.get(name, COMMA_SEPARATED), multiline=input_format == "csv"
    )
    return load_delimited(publisher, data_dir, name, dialect, target=f"{name}_loaded")
