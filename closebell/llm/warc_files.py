"""Read records from plain or gzipped WARC files, resuming after corrupt sections."""

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

from closebell.llm.warc_records import split_records

_GZIP_MEMBER = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 16 << 10


def read_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    """Yield the records in a file, with None for each corrupt or truncated gzip member.

    Crawlers compress each record as a separate member, so reading resumes at the next member.
    """
    header_match = _GZIP_MEMBER.match(content)
    if not header_match:
        yield from split_records(io.BufferedReader(pa.BufferReader(content)))
    while header_match:
        reader = _GzipMemberReader(content, header_match.start())
        try:
            yield from split_records(io.BufferedReader(reader))
            return
        except (zlib.error, EOFError):
            yield None
            header_match = _GZIP_MEMBER.search(content, reader.member_start + 1)


class _GzipMemberReader(io.RawIOBase):
    """Multi-member gzip reader that, unlike ``GzipFile``, exposes each member's start offset."""

    def __init__(self, content: pa.Buffer, start: int):
        self.stored = memoryview(content)
        self.member_start = self.position = start
        self.member = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not (self.member.eof and self.position == len(self.stored)):
            data = self._unpack(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _unpack(self, max_bytes: int) -> bytes:
        if self.member.eof:
            self.member_start, self.member = self.position, zlib.decompressobj(
                _GZIP_WBITS
            )
        compressed = self.stored[self.position : self.position + _READ_CHUNK_BYTES]
        data = self.member.decompress(compressed, max_bytes)
        if not (compressed or data):
            raise EOFError("The last gzip member is cut short")
        unconsumed = (
            self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        )
        self.position += len(compressed) - len(unconsumed)
        return data
