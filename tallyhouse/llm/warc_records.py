"""Build and parse individual WARC 1.1 records, and locate them in a stream."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed record with lowercase header names. A non-HTTP record's payload is its block."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload digest in the conventional WARC format, base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Build a record as a standalone gzip member that can be decompressed independently."""
    fields = {**headers, "Content-Length": len(block)}
    header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return zlib.compress(
        b"".join([header.encode(), b"\r\n", block, b"\r\n\r\n"]), 3, GZIP_WBITS
    )


def parse_record(data: bytes) -> Record:
    """Parse a plain or gzipped record; raise ``ValueError`` on truncation or digest mismatch."""
    try:
        uncompressed = gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"a record cannot be decompressed: {error}") from error
    headers, body = _split_headers_and_body(uncompressed)
    length = int(headers.get("content-length", -1))
    if not uncompressed.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("there is no whole WARC record here")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(body[:length]) if is_http else ({}, body[:length])
    )

    # Crawlers disagree on whether a digest covers the framing of a chunked body.
    should_verify = (
        headers.get("warc-type") == "response"
        and "transfer-encoding" not in http_headers
    )
    declared_digest = re.fullmatch(
        "sha1:[A-Z2-7]{32}", headers.get("warc-payload-digest", "")
    )
    if (
        should_verify
        and declared_digest
        and declared_digest[0] != payload_digest(payload)
    ):
        raise ValueError("a payload does not match its digest")
    return Record(headers, http_headers, payload)


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}, b"".join(
        body
    )


def scan_gzipped(stream: BinaryIO) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each gzip member in a stream."""
    offset, buffer = 0, stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError("the last record is cut short")
            decompressor.decompress(buffer)
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length
        offset += length


def scan_plain(stream: BinaryIO) -> Iterator[tuple[int, int]]:
    """Yield the offset and length of each record in an uncompressed stream."""
    offset, header = 0, b""
    for line in stream:
        if line.strip():
            header += line
        elif header:
            remaining = int(
                _split_headers_and_body(header + line)[0].get("content-length", 0)
            )
            length = len(header) + len(line) + remaining
            header = b""
            while skipped := len(stream.read(min(remaining, _READ_BYTES))):
                remaining -= skipped
            yield offset, length
            offset += length
        else:
            offset += len(line)
