"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as gzip members."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_CHUNK_BYTES = 8192

type Record = tuple[dict[str, str], bytes]


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields that are None and percent-encoding line breaks in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines.append(f"Content-Length: {len(block)}")
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip the HTTP header, if any, from a content block. Transfer and content encodings are not decoded."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


class Archive:
    """Reader for an open WARC file of ``length`` bytes.

    An *entry* is either an uncompressed record or a gzip member containing complete records.
    """

    def __init__(self, file: io.BufferedReader, length: int):
        self._file, self._length = file, length
        self.position = 0
        self._magic = (
            GZIP_MAGIC if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )

    def candidates(self, start: int, stop: int) -> dict[int, int]:
        """Map each offset in the range that parses as an entry to the offset just after that entry."""
        self._file.seek(start)
        data = self._file.read(stop - start + len(self._magic) - 1)
        successors = {}
        index = -1
        while (index := data.find(self._magic, index + 1)) >= 0:
            try:
                successors[start + index] = self._skip_entry(start + index)
            except CorruptArchiveError:
                continue
        return successors

    def records(self, start: int, stop: int) -> Iterator[tuple[int, Record]]:
        """Yield ``(offset, record)`` from the entry at ``start`` through the last entry that begins before ``stop``."""
        self.position = start
        while self.position < stop:
            self._file.seek(self.position)
            if self._magic == PLAIN_MAGIC:
                yield self.position, _read_record(self._file)
            else:
                member = io.BufferedReader(_GzipMember(self._file))
                while member.peek(1):
                    record = _read_record(member)
                    # If the member ends here, peeking verifies its checksum before the record is yielded.
                    member.peek(1)
                    yield self.position, record
            self.position = self._file.tell()

    def _skip_entry(self, offset: int) -> int:
        self._file.seek(offset)
        if self._magic == PLAIN_MAGIC:
            block_bytes = _read_header(self._file)[1]
            self._file.seek(min(self._file.tell() + block_bytes, self._length))
            _read_trailer(self._file)
        else:
            member = io.BufferedReader(_GzipMember(self._file))
            while member.read(_CHUNK_BYTES):
                continue
        return self._file.tell()


class _GzipMember(io.RawIOBase):
    """Decompressed stream of the gzip member at the file's current position.

    Reading to EOF leaves the underlying file positioned just after the member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read1(
                _CHUNK_BYTES
            )
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise CorruptArchiveError(f"bad gzip member: {error}") from None
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise CorruptArchiveError("the file ends inside a gzip member")
        buffer[: len(data)] = data
        return len(data)


def _read_record(stream: BinaryIO) -> Record:
    fields, remaining = _read_header(stream)
    # Read in chunks, since a corrupt Content-Length may far exceed the available data.
    chunks = []
    while remaining and (chunk := stream.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    _read_trailer(stream)
    return fields, b"".join(chunks)


def _read_header(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return the header fields keyed by lowercase name, and the block length. Repeated fields are comma-joined."""
    if stream.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise CorruptArchiveError("no WARC version line")
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptArchiveError("a header line is not a field")
        name = name.strip().lower()
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    length = fields.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptArchiveError("no Content-Length")
    return fields, int(length)


def _read_trailer(stream: BinaryIO) -> None:
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptArchiveError("the record does not end where its length says")
