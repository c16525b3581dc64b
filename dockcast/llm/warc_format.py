"""WARC record format (ISO 28500): a version line, header fields, a blank line, a content block and two CRLFs."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a WARC record."""


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete WARC record. Field values must not contain line breaks."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, keyed by lowercase name. Skip the first line and join folded lines."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> bytes:
    """Skip leading blank lines, then read up to and including the next blank line. Return empty bytes at EOF."""
    header = b""
    while line := stream.readline(_MAX_HEADER_BYTES - len(header)):
        if line not in (b"\r\n", b"\n"):
            header += line
        elif header:
            return header + line
    return header


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], bytes, Iterator[bytes]]]:
    """Yield each record's fields, raw header and content chunks. Consume the chunks before reading the next record."""
    while header := read_header(stream):
        fields = parse_header_fields(header)
        length = fields.get("content-length", "")
        if not (
            header.startswith(b"WARC/")
            and header.endswith((b"\n\r\n", b"\n\n"))
            and length.isdecimal()
        ):
            raise CorruptArchiveError(f"No complete WARC head at {header[:40]!r}.")
        yield fields, header, _read_chunks(stream, int(length))


def _read_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, 2**20))
        if not chunk:
            raise CorruptArchiveError("The archive ends inside a record.")
        size -= len(chunk)
        yield chunk
