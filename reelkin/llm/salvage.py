"""Read and compress WARC records on executors. Memory usage is bounded by record size, not archive size."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("damage", pa.string()),
        ("header", pa.string()),
        ("payload", pa.binary()),
    ]
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 11
_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r")
_BLOCK_DIGEST = re.compile(
    rb"(?i)\nwarc-block-digest:[ \t]*(md5|sha1|sha256|sha512):([0-9a-z]*)"
)
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\ncontent-type:[ \t]*application/http")
_MAX_HEADER_BYTES = 1 << 24
_CHUNK_SIZE = 1 << 13
_BUFFER_SIZE = 1 << 22
_COMPRESSION_LEVEL = 4
_TRUNCATED = "truncated member"


class CorruptRecordError(Exception):
    """Raised when a record or gzip member cannot be read. The message gives the reason."""


def _read_header(stream: BinaryIO) -> bytes:
    header = bytearray(stream.readline(_MAX_START_MARKER_BYTES))
    if not _VERSION_LINE.fullmatch(header):
        raise CorruptRecordError("no record start")
    while not header.endswith(_BLANK_LINE):
        line = stream.readline(_MAX_HEADER_BYTES - len(header))
        # A truncated header runs into the next record's version line.
        if not line.endswith(b"\r\n") or _VERSION_LINE.search(line):
            raise CorruptRecordError("broken header")
        header += line
    return bytes(header)


def _read_record(stream: BinaryIO, most_bytes: int) -> tuple[str, bytes]:
    """Read the uncompressed record at the current stream position and return its header and payload."""
    header = _read_header(stream)
    if not (length_match := _LENGTH.search(header)):
        raise CorruptRecordError("no content length")
    if int(length_match[1]) > most_bytes:
        raise CorruptRecordError("oversized record")
    block = stream.read(int(length_match[1]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong content length")
    if digest_match := _BLOCK_DIGEST.search(header):
        digest = hashlib.new(digest_match[1].decode().lower(), block).digest()
        if digest_match[2].upper() not in (
            base64.b16encode(digest),
            base64.b32encode(digest).rstrip(b"="),
        ):
            raise CorruptRecordError("wrong block digest")
    return header.decode(errors="replace"), (
        block.partition(_BLANK_LINE)[2] if _HTTP_CONTENT_TYPE.search(header) else block
    )


def _inflate(stream: BinaryIO, start: int) -> Iterator[bytes]:
    """Yield all recoverable chunks of the gzip member at ``start``. Raise on truncation, corruption or a bad checksum."""
    decompressor = zlib.decompressobj(wbits=31)
    stream.seek(start)
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_SIZE)):
            raise CorruptRecordError(_TRUNCATED)
        snapshot = decompressor.copy()
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            with suppress(zlib.error):
                yield from (snapshot.decompress(bytes([byte])) for byte in chunk)
            raise CorruptRecordError("corrupt member") from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)


class _InflatedStream:
    """A stream over decompressed chunks. ``seek`` discards earlier data, so seek offsets must never decrease."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._held = bytearray()
        self._start = 0
        self._at = 0

    def _hold(self, n_bytes: int) -> bool:
        with suppress(CorruptRecordError, StopIteration):
            while len(self._held) < n_bytes:
                self._held += next(self._pieces)
        return len(self._held) >= n_bytes

    def tell(self) -> int:
        return self._start + self._at

    def seek(self, position: int) -> None:
        self._hold(position - self._start)
        del self._held[: position - self._start]
        self._start, self._at = position, 0

    def read(self, n_bytes: int) -> bytes:
        self._hold(self._at + n_bytes)
        content = bytes(self._held[self._at : self._at + n_bytes])
        self._at += len(content)
        return content

    def readline(self, limit: int) -> bytes:
        search_start, end = self._at, self._at + limit
        while search_start < end and self._hold(search_start + 1):
            if (newline_index := self._held.find(b"\n", search_start, end)) >= 0:
                return self.read(newline_index + 1 - self._at)
            search_start = len(self._held)
        return self.read(limit)


class _GzipMember:
    """A gzip member, decompressed once to find its ``end`` and ``damage``. Large members are decompressed again on read."""

    def __init__(self, stream: BinaryIO, start: int):
        self._stream = stream
        self._start = start
        self._size = 0
        self._pieces = []
        self._read_to = 0
        self.damage = None
        try:
            for chunk in _inflate(stream, start):
                self._size += len(chunk)
                if self._size <= _BUFFER_SIZE:
                    self._pieces.append(chunk)
        except CorruptRecordError as error:
            self.damage = str(error)
        self.end = stream.tell()

    def entries(self, most_bytes: int) -> Iterator[tuple]:
        """Yield ``(damage, header, payload)`` for each record and, if the member is intact, each unreadable gap.

        A record in a damaged member is accepted only if another record starts right after it. Unless the
        member is only truncated, the record must also have a valid block digest.
        """
        content = _InflatedStream(
            iter(self._pieces)
            if self._size <= _BUFFER_SIZE
            else _inflate(self._stream, self._start)
        )
        position, in_gap = 0, False
        while position < self._size:
            content.seek(position)
            try:
                header, payload = _read_record(content, most_bytes)
            except CorruptRecordError as error:
                if not (in_gap or self.damage):
                    yield str(error), None, None
                position, in_gap = (
                    _find_next_start(content, position + 1, self._size, _VERSION_LINE),
                    True,
                )
                continue
            position, in_gap = content.tell(), False
            is_trusted = self.damage in (None, _TRUNCATED) or _BLOCK_DIGEST.search(
                header.encode()
            )
            if is_trusted and (
                not self.damage
                or _VERSION_LINE.match(content.read(_MAX_START_MARKER_BYTES))
            ):
                self._read_to = position
                yield None, header, payload

    def salvaged_to(self) -> int:
        """Return the archive offset at which the last record yielded by ``entries`` ends."""
        decompressor = zlib.decompressobj(wbits=31)
        remaining_bytes = self._read_to
        self._stream.seek(self._start)
        while remaining_bytes:
            remaining_bytes -= len(
                decompressor.decompress(self._stream.read(_CHUNK_SIZE), remaining_bytes)
            )
        return self._stream.tell() - len(decompressor.unconsumed_tail)


def _find_next_start(
    stream: BinaryIO, position: int, size: int, pattern: re.Pattern = _RECORD_START
) -> int:
    """Return the offset of the next candidate gzip member or version line, or ``size`` if there is none."""
    while position < size:
        stream.seek(position)
        if match := pattern.search(stream.read(_CHUNK_SIZE + _MAX_START_MARKER_BYTES)):
            return position + match.start()
        position += _CHUNK_SIZE
    return size


def recover_records(stream: BinaryIO, most_bytes: int) -> Iterator[tuple]:
    """Yield ``(offset, length, damage, header, payload)`` for each valid record and each unreadable gap.

    Entries inside a gzip member report the offset and length of that member.
    """
    size, position = stream.seek(0, io.SEEK_END), 0
    gap_start, gap_reason = 0, None
    while position < size:
        stream.seek(position)
        member = (
            _GzipMember(stream, position)
            if stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            else None
        )
        stream.seek(position)
        try:
            entries = (
                member.entries(most_bytes)
                if member
                else [(None, *_read_record(stream, most_bytes))]
            )
        except CorruptRecordError as error:
            gap_reason, position = gap_reason or str(error), _find_next_start(
                stream, position + 1, size
            )
            continue
        end = member.end if member else stream.tell()
        for entry in entries:
            if gap_reason:
                yield gap_start, position - gap_start, gap_reason, None, None
                gap_reason = None
            yield position, end - position, *entry
        if member and member.damage:
            end = member.salvaged_to()
            gap_start, gap_reason = (
                (gap_start, gap_reason) if gap_reason else (end, member.damage)
            )
            position = _find_next_start(stream, max(end, position + 1), size)
        else:
            position = end
            gap_start = gap_start if gap_reason else end
    if gap_reason:
        yield gap_start, size - gap_start, gap_reason, None, None


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, file_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(file_path), _BUFFER_SIZE)


def salvage_files(
    file_batches: Iterator[pa.RecordBatch], most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Parse each file into ``ENTRY_SCHEMA`` batches of a few megabytes. Read from ``path`` if ``content`` is null."""
    for batch in file_batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, n_bytes = [], 0
            with _open(path, content.as_py()) as stream:
                for entry in recover_records(stream, most_bytes):
                    rows.append((path, *entry))
                    n_bytes += len(path) + sum(len(field or "") for field in entry[2:])
                    if n_bytes >= _BUFFER_SIZE:
                        yield pa.record_batch(list(zip(*rows)), ENTRY_SCHEMA)
                        rows, n_bytes = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), ENTRY_SCHEMA)


def _compress_record(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring that the output ends in a zero byte.

    A member ends with the most significant byte of the uncompressed length. That byte is nonzero for
    records of 16 MiB or more, so an empty member is appended in that case.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def pack_archives(
    record_batches: Iterator[pa.RecordBatch], most_records: int, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Gzip the ``record`` column into size-limited archives. Yield one row per archive, without its trailing zero byte."""
    members, n_bytes = [], 0
    for member in (
        _compress_record(record.as_py())
        for batch in record_batches
        for record in batch["record"]
    ):
        if members and (
            len(members) >= most_records or n_bytes + len(member) > most_bytes
        ):
            yield pa.record_batch({"archive": [b"".join(members)[:-1]]})
            members, n_bytes = [], 0
        members.append(member)
        n_bytes += len(member)
    if members:
        yield pa.record_batch({"archive": [b"".join(members)[:-1]]})
