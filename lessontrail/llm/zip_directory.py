"""Read the central directory of a ZIP or ZIP64 file using a few small range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record formats as (signature, struct layout). Only the required fields are unpacked.
_EOCD = (b"PK\x05\x06", struct.Struct("<12xIIH"))
_ZIP64_EOCD_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<40xQQ"))
_DIRECTORY_ENTRY = (b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_FIELD = 1
_OVERFLOWED = 0xFFFFFFFF
_ENCRYPTED = 1
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """Metadata for a file in a ZIP archive."""

    name: str
    method: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(source: pa.NativeFile) -> list[Member]:
    """List the central directory's members, raising ``ValueError`` if it is missing or invalid."""
    size, offset = _locate_directory(source)
    if offset + size > source.size():
        raise ValueError("the central directory lies outside the file")
    directory = source.read_at(size, offset)
    pos = 0
    members = []
    while pos < size:
        flags, method, compressed_size, file_size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_start = pos + _DIRECTORY_ENTRY[1].size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(errors="replace")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        members.append(
            Member(
                name,
                method,
                *_resolve_zip64_values(
                    [file_size, compressed_size, header_offset], extra
                ),
            )
        )
        pos = name_start + sum(lengths)
    return members


def read_data_offset(source: pa.NativeFile, member: Member) -> int:
    """Find a member's data offset from its local header, whose length is not in the directory."""
    fixed_size = _LOCAL_HEADER[1].size
    lengths = _unpack(_LOCAL_HEADER, source.read_at(fixed_size, member.header_offset))
    return member.header_offset + fixed_size + sum(lengths)


def iter_member_chunks(source: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in bounded chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    start = read_data_offset(source, member)
    end = start + member.packed_size
    offsets = range(start, end, _READ_BYTES)
    chunks = (
        source.read_at(min(_READ_BYTES, end - offset), offset) for offset in offsets
    )
    return (
        chunks
        if member.method == STORED
        else decompress_chunks(chunks, -zlib.MAX_WBITS)
    )


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in bounded chunks."""
    inflater = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if inflater.eof:
                inflater = zlib.decompressobj(window_bits)
            yield inflater.decompress(chunk, _READ_BYTES)
            chunk = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
    yield inflater.flush()


def _unpack(
    record: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise ValueError(f"a ZIP record {signature!r} is missing or cut short")
    return layout.unpack_from(data, offset)


def _locate_directory(source: pa.NativeFile) -> tuple[int, int]:
    """Read the central directory's size and offset from the EOCD records at the end of the file."""
    eocd_size = _EOCD[1].size
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(source.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = source.read_at(tail_size, source.size() - tail_size)
    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    pos = max(tail_size - eocd_size + len(_EOCD[0]), 0)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        size, offset, comment_length = _unpack(_EOCD, tail, pos)
        if pos + eocd_size + comment_length != tail_size:
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], pos - locator_size
        ):
            (zip64_eocd_offset,) = _unpack(
                _ZIP64_EOCD_LOCATOR, tail, pos - locator_size
            )
            return _unpack(
                _ZIP64_EOCD, source.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
            )
        return size, offset
    raise ValueError("there is no end of central directory")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each overflowed 32-bit value with the next value from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if tag == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_OVERFLOWED) > len(zip64_values):
        raise ValueError("a ZIP64 extra field is missing")
    return [zip64_values.pop(0) if value == _OVERFLOWED else value for value in values]
