"""Serialize and parse WARC records (ISO 28500) in Zstandard files. A file holds an optional dictionary in a leading
skippable frame, followed by one frame per record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, a dictionary, and the skippable frame that stores an archive's dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)

# Header fields required for all records, plus additional required fields by record type.
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "resource", "request", "conversion", "continuation"),
        ("warc-target-uri",),
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII | re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 8_192


class CorruptRecordError(ValueError):
    """Raised when a frame cannot be decoded or does not contain exactly one valid record."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @cached_property
    def _http_head_and_payload(self) -> tuple[bytes, bytes]:
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[::2] if is_http else (b"", self.block)

    @property
    def payload(self) -> bytes | None:
        """The content block without HTTP headers. None for a revisit, whose payload is in the referenced record."""
        return (
            None
            if self.fields["warc-type"] == "revisit"
            else self._http_head_and_payload[1]
        )

    @property
    def payload_bytes(self) -> int | None:
        """The size of the full payload. For a revisit, this comes from the HTTP Content-Length header."""
        if self.payload is not None:
            return len(self.payload)
        length_match = re.search(
            rb"(?i)\r\ncontent-length:[ \t]*(\d{1,18})", self._http_head_and_payload[0]
        )
        return int(length_match[1]) if length_match else None

    @cached_property
    def payload_digest(self) -> str | None:
        """The base32 SHA-1 of the full payload. For a revisit, this comes from the WARC-Payload-Digest header."""
        return (
            self.stated_digest("warc-payload-digest")
            if self.payload is None
            else sha1_base32(self.payload)
        )

    def stated_digest(self, field: str) -> str | None:
        algorithm, _, value = self.fields.get(field, "").upper().partition(":")
        if algorithm != "SHA1":
            return None
        return (
            base64.b32encode(bytes.fromhex(value)).decode()
            if re.fullmatch("[0-9A-F]{40}", value)
            else value
        )


class Frame(NamedTuple):
    """A frame's byte range within its file, with either the parsed record or an error message."""

    offset: int
    length: int
    record: Record | None
    error: str | None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(
        (
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode(),
            block,
            b"",
        )
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, required fields, length and any SHA-1 digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("not a WARC record")
    field_matches = [*map(_FIELD_PATTERN.fullmatch, lines)]
    if not all(field_matches):
        raise CorruptRecordError("malformed header line")
    fields = {match[1].lower(): match[2].strip(" \t") for match in field_matches}
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise CorruptRecordError(f"missing {name}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise CorruptRecordError("malformed warc-date")
    record = Record(fields, body.removesuffix(_BLANK_LINE))
    if not body.endswith(_BLANK_LINE) or fields["content-length"].lstrip("0") != str(
        len(record.block)
    ).lstrip("0"):
        raise CorruptRecordError("wrong content-length")
    if (
        expected_digest := record.stated_digest("warc-block-digest")
    ) and expected_digest != sha1_base32(record.block):
        raise CorruptRecordError("wrong warc-block-digest")
    is_complete = fields.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
    if is_complete and record.stated_digest("warc-payload-digest") not in (
        None,
        record.payload_digest,
    ):
        raise CorruptRecordError("wrong warc-payload-digest")
    return record


def read_frames(stream: BinaryIO, max_record_bytes: int) -> Iterator[Frame]:
    """Stream an archive one record at a time. On a corrupt frame, yield the error and resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while header := _read_at(stream, offset, 8):
        record = end = None
        try:
            if _SKIPPABLE_MAGIC.match(header):
                end = offset + 8 + int.from_bytes(header[4:], "little")
                if end > stream.seek(0, 2):
                    end = None
                    raise CorruptRecordError("truncated frame")
                if offset == 0 and header.startswith(DICTIONARY_FRAME_MAGIC):
                    decompressor = _build_decompressor(stream, end, max_record_bytes)
            else:
                data, end = _decode_frame(
                    stream, offset, decompressor, max_record_bytes
                )
                record = parse_record(data)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            end = end or _find_next_frame(stream, offset + 1)
            yield Frame(offset, end - offset, None, str(error))
        if record:
            yield Frame(offset, end - offset, record, None)
        offset = end


def _build_decompressor(
    stream: BinaryIO, end: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    dictionary = _read_at(stream, 8, min(end - 8, max_bytes))
    if dictionary.startswith(FRAME_MAGIC):
        dictionary, _ = _decode_frame(
            stream, 8, zstandard.ZstdDecompressor(), max_bytes
        )
    if not dictionary.startswith(DICTIONARY_MAGIC):
        raise CorruptRecordError("not a dictionary")
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(
    stream: BinaryIO,
    offset: int,
    decompressor: zstandard.ZstdDecompressor,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and exclusive end offset."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    stream.seek(offset)
    while not decoder.eof:
        chunk = stream.read(_READ_BYTES)
        if not chunk:
            raise CorruptRecordError("truncated frame")
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptRecordError(f"record of more than {max_bytes} bytes")
    return bytes(content), stream.tell() - len(decoder.unused_data)


def _find_next_frame(stream: BinaryIO, offset: int) -> int:
    while (
        len(window := _read_at(stream, offset, _READ_BYTES)) == _READ_BYTES
        and FRAME_MAGIC not in window
    ):
        offset += _READ_BYTES - len(FRAME_MAGIC)
    return offset + len(window.partition(FRAME_MAGIC)[0])


def _read_at(stream: BinaryIO, offset: int, size: int) -> bytes:
    stream.seek(offset)
    return stream.read(size)
