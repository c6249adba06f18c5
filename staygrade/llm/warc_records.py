"""Serialize, parse and skip individual WARC 1.1 records in plain or gzipped files."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
# The wbits value that makes zlib write and expect a gzip header and checksum.
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 8192


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete record."""


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path that tasks use for a ``filesystem.resolve_path`` result."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting None fields. A compressed record is its own gzip member."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    record = header + block + BLANK_LINE
    return zlib.compress(record, 1, _GZIP) if compressed else record


def skip_record(file: BinaryIO, size: int, compressed: bool) -> None:
    """Advance from the start of a record to its end without holding its block in memory."""
    if compressed:
        for _ in _inflate(file):
            pass
        return
    _, length = _read_header(file)
    file.seek(min(file.tell() + length, size))
    _read_terminator(file)


def read_record(
    file: BinaryIO, size: int, compressed: bool
) -> tuple[dict[str, str], bytes]:
    """Read the current record and return its fields, keyed by lowercase name, and its block."""
    if compressed:
        member = b"".join(_inflate(file))
        file, size = io.BytesIO(member), len(member)
    fields, length = _read_header(file)
    if file.tell() + length > size:
        raise CorruptRecordError("the record is cut off")
    block = file.read(length)
    _read_terminator(file)
    if compressed and file.tell() < size:
        raise CorruptRecordError("a gzip member holds more than one record")
    return fields, block


def _read_header(file: BinaryIO) -> tuple[dict[str, str], int]:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise CorruptRecordError("no record starts here")
    fields, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
        else:
            raise CorruptRecordError("a header line is no field")
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise CorruptRecordError("the record states no length")
    return fields, int(length)


def _read_terminator(file: BinaryIO) -> None:
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the record does not end where it says")


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Decompress the current gzip member in chunks, leaving the file positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP)
    while not decompressor.eof:
        if not (data := file.read(_READ_BYTES)):
            raise CorruptRecordError("the gzip member is cut off")
        try:
            yield decompressor.decompress(data)
        except zlib.error as error:
            raise CorruptRecordError("the gzip member is damaged") from error
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
