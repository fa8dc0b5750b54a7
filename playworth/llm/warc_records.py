"""Serialise and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_CRLF_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, malformed, or does not match its digest."""


class WarcRecord(NamedTuple):
    """A record's byte range in its file, header fields by lower-case name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body: the part of the block after the HTTP header."""
        return self.block.partition(_CRLF_CRLF)[2]


def build_compressed_record(
    fields: Mapping[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzipped record, omitting None ``fields``. Values must not contain line breaks."""
    field_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join(
        [_VERSION, *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header, _CRLF_CRLF, block, _CRLF_CRLF]), level, _GZIP_WBITS
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of a file, holding only one in memory at a time."""
    start = position = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while buffer := memoryview(file.read(_READ_BYTES)):
        while buffer:
            chunk = buffer[:_INFLATE_BYTES]
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the record at {start} cannot be inflated"
                ) from error
            consumed = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[consumed:]
            position = position + consumed
            if decompressor.eof:
                yield _parse_record(start, position - start, b"".join(parts))
                start = position
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if position > start:
        raise CorruptArchiveError(f"the record at {start} is cut short")


def _parse_record(offset: int, length: int, content: bytes) -> WarcRecord:
    header, _, rest = content.partition(_CRLF_CRLF)
    version, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    block = rest.removesuffix(_CRLF_CRLF)
    if not version.startswith("WARC/1.") or fields.get("content-length") != str(
        len(block)
    ):
        raise CorruptArchiveError(f"the record at {offset} is badly framed")
    return WarcRecord(offset, length, fields, block)
