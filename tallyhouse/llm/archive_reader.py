"""Read ZIP-packaged web archives (WACZ) without extracting them.

The first stage parses each archive's directories and indexes into a table of record locations,
which can be filtered by URL. The second stage fetches only those byte ranges. Ranges are
partitioned by offset, so a single large archive is read in parallel across the cluster.

Archives are identified by absolute path or URI, on any file system that PyArrow can access from
the executors. Unreadable data produces a row with an ``error`` and does not affect other rows.
"""

import gzip
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, first, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.warc_records import parse_record, scan_gzipped, scan_plain
from tallyhouse.llm.zip_directory import DEFLATED, STORED, Member, list_members
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.filesystem import exists

MANIFEST = "manifest.parquet"
SPLIT_BYTES = 8 << 20

_READ_BYTES, _GAP_BYTES = 1 << 20, 1 << 16
_LOCATION_BATCH_SIZE = 10_000
_TEXT = pa.string()
_FIELDS = pa.map_(pa.string(), pa.string())
_LOCATION_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "member": _TEXT,
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": _TEXT,
        "error": _TEXT,
    }
)
# Maps output columns to the WARC headers they are copied from.
_HEADER_COLUMNS = {
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {field.name: field.type for field in _LOCATION_SCHEMA}
    | dict.fromkeys(_HEADER_COLUMNS, _TEXT)
    | {"headers": _FIELDS, "http_headers": _FIELDS, "payload": pa.binary()}
)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records of all archives in a directory; see :func:`read_records` for the schema."""
    return read_records(locate_records(list_archives(spark, input_dir)))


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ``archive`` paths from the manifest, falling back to a recursive directory listing."""
    manifest_path = f"{input_dir}/{MANIFEST}"
    if exists(spark, manifest_path):
        path = concat(lit(f"{input_dir}/"), "name")
        return spark.read.parquet(manifest_path).select(path.alias("archive"))
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def locate_records(archives: DataFrame, use_indexes: bool = True) -> DataFrame:
    """Return each record's ``archive``, ``member``, ``offset``, ``length``, ``url`` and ``error``.

    Offsets are relative to the start of the archive. Records are located through its CDXJ indexes.
    Unindexed WARC members are scanned instead, which leaves ``url`` null. Crawlers rarely index
    request and metadata records; set ``use_indexes=False`` to include them.
    """

    def locate_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["archive"].to_pylist())
        rows = (
            {"archive": path, **row}
            for path in paths
            for row in _locate_archive_records(path, use_indexes)
        )
        while chunk := list(islice(rows, _LOCATION_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, _LOCATION_SCHEMA)

    unique_archives = (
        archives.select("archive")
        .dropna()
        .repartition(_get_partition_count(archives), "archive")
        .distinct()
    )
    return unique_archives.mapInArrow(
        locate_partition, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch and parse the located records, validating each response against its digest.

    Extends the location columns with ``record_type``, ``record_id``, ``refers_to``,
    ``payload_digest``, the ``headers`` and ``http_headers`` maps, and the raw ``payload``.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (archive, error), group in groupby(rows, itemgetter("archive", "error")):
            for records in [list(group)] if error else _fetch_records(archive, group):
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    split_id = floor(col("offset") / split_bytes)
    partitioned = locations.select(*_LOCATION_SCHEMA.names).repartition(
        _get_partition_count(locations), "archive", split_id
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response a revisit refers to, or null.

    ``records`` is scanned twice, so materialise it first, dropping payloads unless they are needed.
    """
    responses = records.where("record_type = 'response' AND record_id IS NOT NULL")
    originals = responses.groupBy(col("record_id").alias("refers_to")).agg(
        first(struct(*columns)).alias("original")
    )
    base_df = records.drop("original")
    referenced = originals.join(
        base_df.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    return join_group_stats(base_df, referenced, ["refers_to"], "left")


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped, Spark-style path or URI to a PyArrow file system and path."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, ":/@")
    )


def _get_partition_count(df: DataFrame) -> int:
    """Return an explicit count so AQE does not coalesce partitions of small but expensive rows."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _open_archive(archive: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(archive)
    return file_system.open_input_file(path)


def _locate_archive_records(archive: str, use_indexes: bool) -> Iterator[dict]:
    with _open_archive(archive) as file:
        try:
            members = list(list_members(file))
        except ValueError as error:
            yield {"error": f"not a readable ZIP file: {error}"}
            return
        warcs = [
            member for member in members if member.name.endswith((".warc", ".warc.gz"))
        ]
        indexed_members = set()
        for index in members if use_indexes else []:
            if index.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
                for row in _capture_read_errors(
                    index, _locate_from_index(file, index, warcs)
                ):
                    indexed_members.add(row["member"])
                    yield row
        for warc in warcs:
            if warc.name not in indexed_members:
                yield from _capture_read_errors(warc, _locate_by_scan(file, warc))


def _capture_read_errors(member: Member, rows: Iterator[dict]) -> Iterator[dict]:
    try:
        yield from rows
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"member": member.name, "error": str(error)}


def _locate_from_index(
    file: pa.NativeFile, index: Member, warcs: list[Member]
) -> Iterator[dict]:
    warcs_by_name = {
        name: w for w in warcs for name in (posixpath.basename(w.name), w.name)
    }
    for line in _open_member(file, index):
        if line.isspace() or line.startswith(b"!"):
            continue
        try:
            entry = json.loads(line.split(b" ", 2)[2])
            warc, offset, length = (
                warcs_by_name[entry["filename"]],
                entry["offset"],
                entry["length"],
            )
            if warc.method == STORED:
                yield _build_location(warc, int(offset), int(length)) | {
                    "url": entry.get("url")
                }
        except (LookupError, TypeError, ValueError) as error:
            yield {
                "member": index.name,
                "error": f"an index line is unusable: {error!r}",
            }


def _locate_by_scan(file: pa.NativeFile, warc: Member) -> Iterator[dict]:
    if warc.method != STORED:
        raise ValueError(
            "it is compressed as a whole, so its records have no byte ranges"
        )
    scan = scan_gzipped if warc.name.endswith(".gz") else scan_plain
    for offset, length in scan(io.BufferedReader(_MemberStream(file, warc))):
        yield _build_location(warc, offset, length)


def _build_location(warc: Member, offset: int, length: int) -> dict:
    if not 0 <= offset < offset + length <= warc.size:
        raise ValueError(f"the range {offset}+{length} lies outside {warc.name}")
    return {"member": warc.name, "offset": warc.offset + offset, "length": length}


def _open_member(file: pa.NativeFile, member: Member) -> io.BufferedIOBase:
    stream = io.BufferedReader(_MemberStream(file, member))
    return gzip.GzipFile(fileobj=stream) if member.name.endswith(".gz") else stream


class _MemberStream(io.RawIOBase):
    """A stream that reads a stored or deflated ZIP member in chunks."""

    def __init__(self, file: pa.NativeFile, member: Member) -> None:
        if member.method not in (STORED, DEFLATED):
            raise ValueError(f"ZIP compression method {member.method} is not supported")
        self.source = file.get_stream(member.offset, member.size)
        self.inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if member.method == DEFLATED else None
        )
        self.ready = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self.ready.readinto(buffer)
        while not bytes_read and (data := self.source.read(_READ_BYTES)):
            self.ready = io.BytesIO(
                self.inflater.decompress(data) if self.inflater else data
            )
            bytes_read = self.ready.readinto(buffer)
        return bytes_read


def _fetch_records(archive: str, locations: Iterable[dict]) -> Iterator[list[dict]]:
    with _open_archive(archive) as file:
        for group in _group_nearby_locations(locations):
            start = group[0]["offset"]
            data = file.read_at(
                max(row["offset"] + row["length"] for row in group) - start, start
            )
            yield [
                row | _parse_record_fields(data, row["offset"] - start, row["length"])
                for row in group
            ]


def _group_nearby_locations(locations: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted locations that are close enough to fetch in a single range read."""
    group = []
    for row in locations:
        if group:
            gap = row["offset"] - group[-1]["offset"] - group[-1]["length"]
            if gap > _GAP_BYTES or row["offset"] - group[0]["offset"] > _READ_BYTES:
                yield group
                group = []
        group.append(row)
    yield group


def _parse_record_fields(data: bytes, start: int, length: int) -> dict:
    try:
        record = parse_record(data[start : start + length])
    except ValueError as error:
        return {"error": str(error)}
    header_values = {
        column: record.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    return header_values | record._asdict()
