"""WARC record serialisation and parsing, with lazily read payloads."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property
from typing import BinaryIO

# A gzip header with the "sl" (skip lengths) extra field, which holds the member's compressed and
# uncompressed sizes. This lets a reader skip a record without decompressing it.
_GZIP_HEADER_FORMAT = "<4s6s6sII"
_GZIP_HEADER_BYTES = struct.calcsize(_GZIP_HEADER_FORMAT)
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_MTIME_XFL_OS = b"\0\0\0\0\0\xff"

_HEADER_BYTES = 1024
_MAX_LINE_BYTES = 1 << 26
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")


class WarcRecord:
    """A WARC record with parsed headers, keyed by lower-case name, and a lazily read block."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        self.headers, self._stream = headers, stream
        if not (length := headers.get("content-length", "")).isdecimal():
            raise ValueError("A record has no valid Content-Length.")
        self.block_bytes = int(length)

    @cached_property
    def content(self) -> tuple[int | None, bytes]:
        """The HTTP status and payload. For non-HTTP records, the payload is the entire block."""
        block = self._stream.read(self.block_bytes)
        if len(block) < self.block_bytes:
            raise ValueError("The file ends inside a record.")
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        http_header, *payload = _EMPTY_LINE.split(block, maxsplit=1)
        status_match = re.match(rb"HTTP/\S+ (\d{3})", http_header)
        return status_match and int(status_match[1]), b"".join(payload)


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise one record, as a standalone gzip member if ``compress`` is set."""
    lines = "".join(
        f"{name}: {_sanitise_header_value(value)}\r\n"
        for name, value in headers.items()
    )
    warc_header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    record = warc_header.encode() + block + b"\r\n\r\n"
    if not compress:
        return record
    body = zlib.compress(record, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    sizes = (_GZIP_HEADER_BYTES + len(body), len(record))
    return (
        struct.pack(
            _GZIP_HEADER_FORMAT,
            _GZIP_WITH_EXTRA,
            _GZIP_MTIME_XFL_OS,
            _SKIP_FIELD,
            *sizes,
        )
        + body
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped file. Read a record's content before advancing.

    Unread blocks are skipped. Only gzip files without skip lengths need to decompress them.
    """
    while prefix := file.read(_GZIP_HEADER_BYTES):
        offset = file.seek(-len(prefix), io.SEEK_CUR)
        magic, _, field, size, _ = struct.unpack(
            _GZIP_HEADER_FORMAT, prefix.ljust(_GZIP_HEADER_BYTES)
        )
        if (magic, field) != (
            _GZIP_WITH_EXTRA,
            _SKIP_FIELD,
        ) or size <= _GZIP_HEADER_BYTES:
            yield from _iter_stream_records(
                gzip.open(file) if magic[:2] == b"\x1f\x8b" else file
            )
            return
        if record := _next_record(
            io.BufferedReader(_GzipMemberReader(file), _HEADER_BYTES)
        ):
            yield record
        file.seek(offset + size - 1)
        if not file.read(1):
            raise ValueError("The file ends inside a record.")


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed := self._inflater.unconsumed_tail
                or self._file.read(len(buffer))
            ):
                raise ValueError("The file ends inside a record.")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _iter_stream_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while record := _next_record(stream):
        end = stream.tell() + record.block_bytes
        yield record
        stream.seek(end)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("A record does not end where its Content-Length says.")


def _next_record(stream: BinaryIO) -> WarcRecord | None:
    while (line := stream.readline(_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("A record does not start with a WARC version.")
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return WarcRecord(headers, stream)


def _sanitise_header_value(value: str) -> str:
    """Percent-encode line breaks to prevent header injection from crawled URLs."""
    return value.replace("\r", "%0D").replace("\n", "%0A")
