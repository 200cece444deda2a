"""Serialise and parse WARC 1.1 records (ISO 28500), and read and write archive files from Spark tasks."""

import base64
import hashlib
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20


class DamagedArchive(ValueError):
    """Raised when an archive is truncated or does not consist of valid WARC records."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lower-case field name."""
    unfolded = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in fields}


def read_record_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Returns empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise DamagedArchive(f"Expected a record but found {line[:40]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
            raise DamagedArchive("A record's head does not end")
        header += line
    return bytes(header)


def iter_content_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in chunks, keeping memory use bounded for records of any size."""
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchive("A record has no valid Content-Length")
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
            raise DamagedArchive("A record is cut off")
        remaining -= len(chunk)
        yield chunk


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a plain path, or an unescaped URI as produced by Spark, to a filesystem and a path within it."""
    if "://" not in path or path.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_archive(path: str) -> BinaryIO:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden per-attempt temp file and rename on success, so a failed task leaves no partial archive."""
    file_system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as output:
        yield output
    file_system.move(temp_path, location)
