"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

# A body that decompresses to more than this size is reported as unreadable.
MAX_DECOMPRESSED_BYTES = 256 << 20

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record or its body is corrupt. The message gives the reason."""


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}

    def as_json(self) -> dict[str, str | list[str]]:
        """Return all headers in their original case. Repeated headers map to a list of values."""
        headers: dict[str, list[str]] = {}
        for name, value in self.fields:
            headers.setdefault(name, []).append(value)
        return {
            name: values if len(values) > 1 else values[0]
            for name, values in headers.items()
        }


def parse_record(data: bytes | None) -> Message:
    """Parse a WARC record, trimming its body to the declared ``Content-Length``."""
    record = Message.parse(data or b"")
    if not record.first_line.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise CorruptRecordError("block is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields that are None or empty."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, RECORD_END, block, RECORD_END])


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield an archive's records, including corrupt ones so they can be reported downstream."""
    for line in archive:
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(archive.readline())
        header = b"".join(lines)
        try:
            length = _parse_content_length(Message.parse(header))
        except CorruptRecordError:
            length = 0
        block = archive.read(length)
        yield header + block + (RECORD_END if len(block) == length else b"")


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(declared: str | None, data: bytes) -> bool | None:
    """Check a base16, base32 or base64 digest against the data. Return None if unverifiable."""
    algorithm, _, value = (declared or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual, value = hashlib.new(algorithm, data).digest(), value.rstrip("=").encode()
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    return any(
        encode(actual).rstrip(b"=") in (value, value.upper()) for encode in encoders
    )


def dechunk_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    """Decode chunked transfer encoding if present. Many crawlers have already removed it."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, position = [], 0
    while (match := _CHUNK_HEADER.match(body, position)) and (
        size := int(match[1], 16)
    ):
        position = min(match.end() + size, len(body))
        chunks.append(body[match.end() : position])
    return b"".join(chunks) if chunks or match else body


def decompress_body(body: bytes, headers: Mapping[str, str]) -> bytes:
    """Decompress a gzip- or deflate-encoded entity body."""
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise CorruptRecordError("unknown content encoding")
    # Auto-detect a gzip or zlib header, then fall back to raw deflate, which some servers send.
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            content = zlib.decompressobj(wbits).decompress(
                body, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(content) > MAX_DECOMPRESSED_BYTES:
            raise CorruptRecordError("body unpacks to an implausible size")
        return content
    raise CorruptRecordError("body cannot be decompressed")


def _parse_content_length(record: Message) -> int:
    length = record.by_name().get("content-length", "")
    if not re.fullmatch("[0-9]{1,10}", length):
        raise CorruptRecordError("no valid Content-Length")
    return int(length)
