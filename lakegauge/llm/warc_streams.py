"""Convert between WARC record streams and chunks within a task.

Reading and writing hold at most one payload chunk in memory. Digests are computed incrementally.
"""

import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

MAX_HEAD_BYTES = 16 * 1024**2
END_OF_RECORD = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_MEMBER = 16 + zlib.MAX_WBITS
_MEMBER_START = _GZIP_MAGIC + b"\x08"
_RECORD_START = b"WARC/"
_SCAN_BYTES = 64 * 1024
_RECORD_ID_PATTERN = re.compile(rb"\nWARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE)
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


class Chunk(NamedTuple):
    """A slice of a record's payload, with the record's WARC `header` and any `http_head`."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    header: bytes
    http_head: bytes
    data: bytes


class GzipMemberRun(NamedTuple):
    """A contiguous run of valid gzip members, and whether the first one starts a WARC record."""

    offset: int
    end: int
    opens_record: bool


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield each `Chunk` of a plain or gzipped stream, with the cumulative payload size and SHA-1.

    Each tuple ends with None, or with the error that ended the stream: `truncated` or `malformed`.
    """
    stream = io.BufferedReader(source)
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while True:
        record_id, header, http_head = None, b"", b""
        chunk_no, size, digest = 0, 0, hashlib.sha1()
        try:
            header = _read_header(stream, MAX_HEAD_BYTES)
            if not header:
                return
            if header.isspace():
                continue
            record_id, remaining = _parse_header(header)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header):
                http_head = _read_header(stream, min(remaining, MAX_HEAD_BYTES))
            remaining -= len(http_head)
            for chunk_no in itertools.count():
                data = stream.read(min(remaining, chunk_bytes))
                if len(data) < min(remaining, chunk_bytes):
                    raise EOFError
                digest.update(data)
                size, remaining = size + len(data), remaining - len(data)
                chunk = Chunk(
                    record_id, chunk_no, not remaining, header, http_head, data
                )
                yield *chunk, size, digest.hexdigest(), None
                if not remaining:
                    break
        except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
            problem = "truncated" if isinstance(error, EOFError) else "malformed"
            chunk = Chunk(record_id, chunk_no, True, header, http_head, b"")
            yield *chunk, size, digest.hexdigest(), problem
            return


def write_record(
    sink: BinaryIO, first_chunk: Chunk, next_chunks: Iterator[Chunk], level: int
) -> tuple:
    """Write a record as one gzip member, consuming its remaining chunks from `next_chunks`.

    Returns the size and SHA-1 of the payload that was written.
    """
    compressor = zlib.compressobj(level, wbits=_GZIP_MEMBER)
    digest = hashlib.sha1()
    size = 0
    sink.write(compressor.compress(first_chunk.header + first_chunk.http_head))
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], next_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            break
        digest.update(chunk.data)
        size += len(chunk.data)
        sink.write(compressor.compress(chunk.data))
        if (
            chunk.is_last
            and len(first_chunk.http_head) + size
            == _parse_header(first_chunk.header)[1]
        ):
            sink.write(compressor.compress(END_OF_RECORD) + compressor.flush())
            return size, digest.hexdigest()
    raise ValueError(
        f"The chunks of {first_chunk.record_id} are incomplete or out of order"
    )


def find_member_runs(file: BinaryIO, start: int, stop: int) -> list[GzipMemberRun]:
    """Find runs of gzip members that start in [`start`, `stop`); they may extend past `stop`.

    False matches on the gzip magic bytes fail the checksum and are skipped, as are corrupt members.
    """
    runs, offset = [], start
    while (offset := _find_next_member(file, offset, stop)) < stop:
        member = _read_member_at(file, offset)
        if member is None:
            offset += 1
            continue
        if (
            runs
            and runs[-1].end == offset
            and (runs[-1].opens_record or not member.opens_record)
        ):
            runs[-1] = runs[-1]._replace(end=member.end)
        else:
            runs.append(member)
        offset = member.end
    return runs


def _find_next_member(file: BinaryIO, start: int, stop: int) -> int:
    """Return the first candidate member offset from `start`, or at least `stop` if there is none."""
    for offset in range(start, stop, _SCAN_BYTES):
        file.seek(offset)
        if (
            match_index := file.read(_SCAN_BYTES + len(_MEMBER_START)).find(
                _MEMBER_START
            )
        ) >= 0:
            return offset + match_index
    return stop


def _read_member_at(file: BinaryIO, offset: int) -> GzipMemberRun | None:
    """Validate the member at `offset` by streaming it; return None if truncated or corrupt."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_MEMBER)
    prefix = b""
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or file.read(_SCAN_BYTES)
        try:
            decompressed = decompressor.decompress(compressed, _SCAN_BYTES)
        except zlib.error:
            return None
        if not (compressed or decompressed):
            return None
        prefix += decompressed[: len(_RECORD_START) - len(prefix)]
    return GzipMemberRun(
        offset, file.tell() - len(decompressor.unused_data), prefix == _RECORD_START
    )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read through the first blank line, stopping early at EOF or after `max_bytes`."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header(header: bytes) -> tuple[str, int]:
    """Return the record id and content length from a WARC header."""
    id_match = _RECORD_ID_PATTERN.search(header)
    length_match = _CONTENT_LENGTH_PATTERN.search(header)
    if header.startswith(_RECORD_START) and not header.endswith((b"\n\r\n", b"\n\n")):
        raise EOFError
    if not (header.startswith(_RECORD_START) and id_match and length_match):
        raise ValueError("Not the header of a WARC record")
    return id_match[1].decode(), int(length_match[1])
