"""Locate the members of a ZIP archive from its central directory, using range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"a ZIP record {self.signature!r} is missing or cut short")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record layouts. The struct formats skip unused fields.
_EOCD = _RecordLayout(b"PK\5\6", "<4xH6xLLH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\6\7", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\6\6", "<16xL20xQQ")
_CENTRAL_DIRECTORY_ENTRY = _RecordLayout(b"PK\1\2", "<8xHH8xLLHHH8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_IN_ZIP64_FIELD, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class Member(NamedTuple):
    """A ZIP archive member whose compressed data occupies ``size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members in the central directory; raise ``ValueError`` if it is unreadable."""
    size, offset = _find_directory(file)
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_offset = pos + _CENTRAL_DIRECTORY_ENTRY.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header repeats the name, but its extra field may have a different length.
        local_lengths = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(local_lengths),
            compressed_size,
        )
        pos = name_offset + sum(lengths)


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Read the central directory's size and offset from the EOCD records at the end of the file."""
    locator_size = _ZIP64_LOCATOR.size
    eocd_size = _EOCD.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(tail_size - eocd_size + len(_EOCD.signature), 0)
    )
    while pos >= 0 and pos + eocd_size + _EOCD.unpack(tail, pos)[-1] != tail_size:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("it has no central directory")

    disk_number, size, offset, _ = _EOCD.unpack(tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        (zip64_offset,) = _ZIP64_LOCATOR.unpack(tail, pos - locator_size)
        disk_number, size, offset = _ZIP64_EOCD.unpack(
            file.read_at(_ZIP64_EOCD.size, zip64_offset)
        )
    if disk_number or offset + size > file.size():
        raise ValueError("its central directory lies outside the file")
    return size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    zip64_values = []
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = [
                int.from_bytes(extra[pos : pos + 8], "little")
                for pos in range(4, length, 8)
            ]
        extra = extra[4 + length :]
    if values.count(_IN_ZIP64_FIELD) > len(zip64_values):
        raise ValueError("an entry lacks its ZIP64 sizes")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]
