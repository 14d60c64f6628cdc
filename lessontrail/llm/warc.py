"""Serialization and parsing of individual WARC records (ISO 28500) and CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

GZIP_WINDOW = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_URL = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)/?([^#]*)")


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its raw payload."""

    fields: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 of a payload, the digest format used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting null fields."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, GZIP_WINDOW
    )


def parse_record(data: bytes) -> Record:
    """Parse one plain or gzipped record, raising ``ValueError`` or ``zlib.error`` if corrupt."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW)
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    parts = (line.partition(":") for line in lines)
    fields = {name.strip().lower(): value.strip() for name, _, value in parts}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("this is no whole WARC record")
    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


def format_index_line(url: str, timestamp: str, metadata: Mapping[str, object]) -> str:
    """Format a CDXJ line whose key sorts by reversed host name, then path."""
    match = _URL.match(url.lower())
    key = (
        f"{','.join(reversed(match[1].split('.')))})/{match[2]}"
        if match
        else url.lower()
    )
    return f"{key} {timestamp} {json.dumps({'url': url, **metadata})}\n"


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse the URL, file name, offset and length from a CDXJ line."""
    entry = json.loads(line.split(b" ", 2)[-1])
    return (
        entry.get("url"),
        entry["filename"],
        int(entry["offset"]),
        int(entry["length"]),
    )
