"""Serialization and parsing of Zstandard-compressed web archives (WARC).

Records follow ISO 28500 (WARC 1.1). Compression follows the IIPC's "Zstandard compression for WARC
files": an optional dictionary in a leading skippable frame, then one frame per record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

from pitledger.errors import InvalidInputError

# Magic numbers for the dictionary frame, skippable frames in general, and an uncompressed
# dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*?)[ \t]*")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 14


class CorruptArchive(InvalidInputError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record with header ``fields``, keyed by lowercase name, and a content ``block``."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse the record in a decompressed frame, validating its header, length and block digest."""
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise CorruptArchive(f"unknown version line {version[:20]!r}")
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise CorruptArchive("a header line is not a name and a value")
    fields = {match[1].lower(): match[2] for match in matches}
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise CorruptArchive(f"the header lacks {', '.join(missing)}")

    block = body.removesuffix(_BLANK_LINE)
    length = fields["content-length"]
    if len(block) == len(body) or length.lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptArchive(
            f"the record doesn't end after its stated length of {length[:20]}"
        )
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and expected_digest != digest(block):
        if expected_digest != hashlib.sha1(block).hexdigest().upper():
            raise CorruptArchive("the block doesn't match its digest")
    return Record(fields, block)


class FrameReader:
    """Streaming reader that decompresses an archive frame by frame, keeping one record in memory.

    ``offset`` is the starting byte offset of the last frame read, even if that read failed.
    """

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._unused = b""
        self._bytes_read = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        while True:
            self.offset = self._bytes_read - len(self._unused)
            magic_bytes = self._take(4)
            if not magic_bytes:
                return
            magic = int.from_bytes(magic_bytes, "little")
            try:
                if magic_bytes == zstandard.FRAME_HEADER:
                    yield self._decode(magic_bytes, decompressor)
                elif magic not in SKIPPABLE_FRAME_MAGIC_RANGE:
                    raise CorruptArchive("no Zstandard frame begins here")
                elif magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = zstandard.ZstdDecompressor(
                        _load_dictionary(self._skippable())
                    )
                else:
                    self._skippable()
            except zstandard.ZstdError as error:
                raise CorruptArchive(f"the frame can't be decoded: {error}") from error

    def _decode(
        self, magic_bytes: bytes, decompressor: zstandard.ZstdDecompressor
    ) -> bytes:
        decoder = decompressor.decompressobj()
        parts = [decoder.decompress(magic_bytes)]
        while not decoder.eof:
            if not (chunk := self._next_chunk()):
                raise CorruptArchive("the archive ends inside a frame")
            parts.append(decoder.decompress(chunk))
        self._unused = decoder.unused_data
        return b"".join(parts)

    def _skippable(self) -> bytes:
        size_field = self._take(4)
        content = self._take(size := int.from_bytes(size_field, "little"))
        if len(size_field) < 4 or len(content) < size:
            raise CorruptArchive("the archive ends inside a skippable frame")
        return content

    def _take(self, num_bytes: int) -> bytes:
        buffer = bytearray()
        while len(buffer) < num_bytes and (chunk := self._next_chunk()):
            remaining = num_bytes - len(buffer)
            buffer += chunk[:remaining]
            self._unused = chunk[remaining:]
        return bytes(buffer)

    def _next_chunk(self) -> bytes:
        chunk, self._unused = self._unused, b""
        if not chunk:
            chunk = self._stream.read(_READ_BYTES)
            self._bytes_read += len(chunk)
        return chunk


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    if not content.startswith(DICTIONARY_MAGIC):
        raise CorruptArchive("the dictionary frame holds no dictionary")
    return zstandard.ZstdCompressionDict(content)
