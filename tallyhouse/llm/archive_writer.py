"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating payloads."""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha2, unhex

from tallyhouse.llm.archive_reader import MANIFEST, resolve_filesystem
from tallyhouse.llm.rows import document_key, clean_text
from tallyhouse.llm.warc_records import build_record, payload_digest
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.tables import write_table

PAGE_ID_HEADER = "Page-ID"
PACKAGE_BYTES = 256 << 20

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row, and return the manifest: each package's ``name`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id (nulls last) is written as a response and the others as revisits. Null HTML is
    treated as empty, a null or empty URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Duplicate rows produce duplicate records. The writer rolls over to a new
    package once the records in the current one reach ``package_bytes``.

    Each task attempt writes its own files, and only committed attempts appear in the manifest, so
    a lost executor may leave an orphaned file but never duplicates a record. Fails if
    ``output_dir`` already contains a manifest.
    """
    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    page_key = document_key(id_column, url_column).withField(
        "url", clean_text(url_column)
    )
    rows = pages.select(
        page_key.alias("page"), clean_text(html_column).cast("binary").alias("payload")
    )
    hashed = rows.withColumn("digest", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_originals = join_group_stats(
        hashed, duplicates, ["digest"], "left", group_size="copies"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (row for batch in batches for row in batch.to_pylist())
        records = (_build_capture(**row, moment=moment) for row in captures)
        for first in records:
            name = f"{uuid.uuid4().hex}.wacz"
            count = _write_package(
                f"{output_dir}/{name}", chain([first], records), package_bytes
            )
            yield pa.RecordBatch.from_pylist([{"name": name, "records": count}])

    manifest = with_originals.select("page", "original", "payload").mapInArrow(
        write_partition, "name string, records long"
    )
    return write_table(manifest, f"{output_dir}/{MANIFEST}", mode="errorifexists")


def _build_capture(
    page: dict, original: dict | None, payload: bytes, moment: datetime
) -> tuple[bytes, str, dict]:
    """Return a page's WARC record, CDXJ sort key and index entry."""
    digest = payload_digest(payload)
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"

    def build_target_uri(page_key: dict) -> str:
        return quote(page_key["url"], safe=punctuation) or "about:blank"

    def build_record_id(page_key: dict) -> str:
        uuid_name = (
            f"{build_target_uri(page_key)} {warc_date} {page_key['id']} {digest}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"

    is_revisit = original not in (None, page)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers[PAGE_ID_HEADER] = quote(str(page["id"]))
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    mime = "warc/revisit" if is_revisit else "text/html"
    entry = {
        "url": build_target_uri(page),
        "mime": mime,
        "status": "200",
        "digest": digest,
    }
    return (
        build_record(headers, block),
        f"{_surt_key(entry['url'])} {moment:%Y%m%d%H%M%S}",
        entry,
    )


def _surt_key(url: str) -> str:
    """Convert a URL to a SURT index key with the host reversed, such as ``com,example)/path``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return (
        ",".join(reversed(host.removeprefix("www.").lstrip("!").split(".")))
        + ")/"
        + path
    )


def _write_package(
    uri: str, records: Iterator[tuple[bytes, str, dict]], target_bytes: int
) -> int:
    """Write records to one package until they reach ``target_bytes``; return the record count."""
    file_system, path = resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(path) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_WARC, "w", force_zip64=True) as warc:
            for record, key, entry in records:
                location = dict(
                    filename=posixpath.basename(_WARC), offset=size, length=len(record)
                )
                index_lines.append(f"{key} {json.dumps(entry | location)}\n")
                warc.write(record)
                checksum.update(record)
                size += len(record)
                if size >= target_bytes:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
        members = [(_WARC, size, checksum), (_INDEX, len(index), hashlib.sha256(index))]
        package.writestr("datapackage.json", _build_datapackage_json(members))
    return len(index_lines)


def _build_datapackage_json(members: list[tuple]) -> str:
    resources = [
        {
            "name": posixpath.basename(path),
            "path": path,
            "bytes": size,
            "hash": f"sha256:{checksum.hexdigest()}",
        }
        for path, size, checksum in members
    ]
    return json.dumps(
        {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
    )
