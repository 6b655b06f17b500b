"""Locate the members of a ZIP or ZIP64 file using a few range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 2**20
# zlib `wbits` values for raw deflate streams and gzip members.
RAW_DEFLATE, GZIP = -15, 31


class _RecordLayout:
    def __init__(self, signature: bytes, layout: str):
        self.signature = signature
        self.size = struct.calcsize(layout)
        self._layout = layout

    def unpack(self, data: bytes | memoryview) -> tuple:
        if len(data) < self.size or data[:4] != self.signature:
            raise ValueError(
                f"damaged ZIP file: expected a record that starts with {self.signature}"
            )
        return struct.unpack_from(self._layout, data)


# ZIP record signatures and struct formats. Unused fields are skipped as padding.
_EOCD = _RecordLayout(
    b"PK\x05\x06", "<12xIIH"
)  # directory size, directory offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordLayout(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")  # directory size, directory offset
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(
    b"PK\x01\x02", "<8xHH8xIIHHH8xI"
)  # flags, method, two sizes, three lengths, offset
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")  # name length, extra length
_ZIP64_EXTRA = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF


class Member(NamedTuple):
    """A central directory entry. `size` is the compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries. Raises ValueError if the file is corrupt or encrypted."""
    directory = memoryview(file.read_at(*_locate_directory(file)))
    pos = 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory[pos:])
        )
        if flags & 1:
            raise ValueError("encrypted members cannot be read")
        name_end = pos + _CENTRAL_DIRECTORY_HEADER.size + lengths[0]
        name = str(directory[name_end - lengths[0] : name_end], "utf-8", "replace")
        zip64_fields = _zip64_values(directory[name_end : name_end + lengths[1]])
        _, size, offset = [
            next(zip64_fields, value) if value == _SEE_ZIP64 else value
            for value in (uncompressed_size, size, offset)
        ]
        yield Member(name, method, offset, size)
        pos += _CENTRAL_DIRECTORY_HEADER.size + sum(lengths)


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. This requires reading the local header, which has its own extra field."""
    lengths = _LOCAL_FILE_HEADER.unpack(
        file.read_at(_LOCAL_FILE_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_FILE_HEADER.size + sum(lengths)


def read_blocks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the contents of a stored or deflated member in blocks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    start = data_offset(file, member)
    blocks = (
        file.read_at(min(READ_BYTES, member.size - pos), start + pos)
        for pos in range(0, member.size, READ_BYTES)
    )
    return inflate(blocks, RAW_DEFLATE) if member.method == DEFLATED else blocks


def inflate(blocks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(wbits)
    for pending in blocks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(pending, READ_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("compressed data ends too early")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    pos = max(tail_length - _EOCD.size + len(_EOCD.signature), 0)
    # The signature may also appear in the archive comment, so look for the EOCD record whose comment ends at EOF.
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_length = _EOCD.unpack(tail[pos:])
        if pos + _EOCD.size + comment_length == tail_length:
            locator = tail[max(pos - _ZIP64_EOCD_LOCATOR.size, 0) : pos]
            if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
                return _ZIP64_EOCD.unpack(
                    file.read_at(_ZIP64_EOCD.size, *_ZIP64_EOCD_LOCATOR.unpack(locator))
                )
            return size, offset
    raise ValueError("no central directory: not a ZIP file, or cut short")


def _zip64_values(extra: memoryview) -> Iterator[int]:
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
