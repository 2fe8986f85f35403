"""Encode and parse WARC records (ISO 28500), uncompressed or with one gzip member per record.

Headers are parsed eagerly, while content blocks are read only on demand.
"""

from __future__ import annotations

import io
import math
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_CHUNK_BYTES = 1 << 16

_GZIP_MAGIC = b"\x1f\x8b\x08"

# A gzip member header with the extra field "sl", which holds the member's compressed and uncompressed lengths.
_SKIPPABLE_MEMBER = (
    _GZIP_MAGIC + b"\x04\x00\x00\x00\x00\x00\xff" + b"\x0c\x00sl\x08\x00"
)


class WarcError(ValueError):
    """Raised when an archive is truncated or is not valid WARC."""


class WarcRecord(NamedTuple):
    """The byte offset of a record or its gzip member, its headers with lowercased names, and a reader for its block.

    The block can be read only once, and only before advancing to the next record.
    """

    offset: int
    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(
    headers: Iterable[tuple[str, str | None]], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, setting Content-Length, omitting null headers and replacing header newlines with spaces."""
    fields = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = ["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]
    header_text = "\r\n".join(
        line.replace("\r", " ").replace("\n", " ") for line in lines
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    if not compress:
        return record
    deflated = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II", len(_SKIPPABLE_MEMBER) + len(deflated) + 16, len(record)
    )
    return b"".join(
        [
            _SKIPPABLE_MEMBER,
            lengths,
            deflated,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def read_range(archive: BinaryIO, start: int, end: int) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in this byte range. Ranges that partition a file yield each once.

    The first member is found by scanning for its signature, which can falsely match a payload that is itself a
    compressed archive. The preceding range detects this: it follows the true member boundaries and raises
    ``WarcError`` unless they lead to the offset that the scan finds.
    """
    first_offset = _find_gzip_member(archive, start, end) if start else 0
    if first_offset is None:
        return
    archive.seek(first_offset)
    yield from read_records(archive, end)
    stop_offset = archive.tell()
    next_offset = stop_offset if archive.read(1) else None
    if _find_gzip_member(archive, end, stop_offset + 1) != next_offset:
        raise WarcError(f"the archive cannot be split at byte {end}; read it whole")


def read_records(archive: BinaryIO, end: float = math.inf) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file, excluding gzip members that start at or after ``end``.

    Unread blocks are skipped by seeking wherever the format allows it.
    """
    while archive.tell() < end and (prefix := archive.read(len(_SKIPPABLE_MEMBER) + 4)):
        offset = archive.seek(-len(prefix), io.SEEK_CUR)
        if not prefix.startswith(_GZIP_MAGIC):
            yield from _iter_records(archive, archive.tell)
            return
        records = _iter_records(
            io.BufferedReader(_GzipMemberReader(archive), 1024), lambda: offset
        )
        if (
            prefix[3:4] == _SKIPPABLE_MEMBER[3:4]
            and prefix[10:-4] == _SKIPPABLE_MEMBER[10:]
            and any(prefix[-4:])
        ):
            yield next(records)
            archive.seek(offset + int.from_bytes(prefix[-4:], "little") - 1)
            _read_exactly(archive, 1)
        else:
            yield from records


def extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return the raw body of an HTTP message, or the block unchanged for any other content type."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    message = io.BytesIO(block)
    while message.readline().strip():
        pass
    return message.read()


def _find_gzip_member(archive: BinaryIO, start: int, end: int) -> int | None:
    """Return the offset of the first gzip member in this range that starts with a WARC record, or None."""
    for chunk_start in range(start, end, _CHUNK_BYTES):
        archive.seek(chunk_start)
        for match in re.finditer(
            _GZIP_MAGIC,
            archive.read(min(_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1),
        ):
            offset = archive.seek(chunk_start + match.start())
            with suppress(WarcError, zlib.error):
                if (
                    io.BufferedReader(_GzipMemberReader(archive), 16)
                    .read(16)
                    .lstrip()
                    .startswith(b"WARC/")
                ):
                    return offset
    return None


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once it is fully read, the archive is positioned at the next member."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            deflated = self._inflater.unconsumed_tail or self._archive.read(4096)
            data = self._inflater.decompress(deflated, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not deflated and not data:
                raise WarcError("the archive ends within a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _iter_records(
    stream: BinaryIO, get_offset: Callable[[], int]
) -> Iterator[WarcRecord]:
    remaining_bytes = 0

    def read_block() -> bytes:
        nonlocal remaining_bytes
        block, remaining_bytes = _read_exactly(stream, remaining_bytes), 0
        return block

    while True:
        offset, version = get_offset(), stream.readline(_CHUNK_BYTES)
        if not version:
            return
        if not version.strip():
            continue
        headers = _read_headers(stream) if version.startswith(b"WARC/") else {}
        if not headers.get("content-length", "").isdecimal():
            raise WarcError(f"no record with a length starts at byte {offset}")
        remaining_bytes = int(headers["content-length"])
        yield WarcRecord(offset, headers, read_block)
        if remaining_bytes and stream.seekable():
            stream.seek(remaining_bytes - 1, io.SEEK_CUR)
            remaining_bytes = 1
        while remaining_bytes:
            remaining_bytes -= len(
                _read_exactly(stream, min(remaining_bytes, _CHUNK_BYTES))
            )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line, unfolding continuation lines and comma-joining repeated fields."""
    headers: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("the archive ends within a record")
    return data
