"""Executor-side Python I/O: list folders, read byte ranges and detect CSV quote state.

This module and `transports` are pickled by value and sent to executors. They must not use functions
or classes from the rest of the package.
"""

import codecs
import itertools
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from lakegauge.functions.csv_text import QUOTED_SECTION, LITERAL_QUOTE
from lakegauge.sources.transports import Transport

STATUS_DENIED = "denied"
STATUS_MISSING = "missing"
STATUS_UNVISITED = "unvisited"

# A Spark row, like any JVM array, is limited to just under 2 GiB.
MAX_SPARK_ROW_BYTES = 2**31 - 2**16

_BYTES_PER_BATCH = 16 * 1024**2
_BYTES_PER_ROW = 1024
_LOOKAHEAD_BYTES = 64 * 1024
_ACCESS_ERRORS = (PermissionError, FileNotFoundError)
_LINE_BREAK = re.compile(rb"[\r\n]")
_ALL_QUOTES_CLOSED = re.compile(
    rf'(?:[^"]++|{QUOTED_SECTION}|{LITERAL_QUOTE})*+'.encode()
)
_FIRST_RECORD = re.compile(
    rf'(?:[^"\r\n]++|{QUOTED_SECTION}|{LITERAL_QUOTE})*+[\r\n]'.encode()
)

Row = dict[str, object]
TaskFunction = Callable[[Transport, str, Iterable[Row]], Iterator[Row]]


def make_arrow_mapper(
    connect: Callable[[], Transport],
    root: str,
    task_fn: TaskFunction,
    schema: pa.Schema,
):
    """Wrap `task_fn` for `mapInArrow`, with one connection per task and bounded output batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        buffer, buffer_bytes = [], 0
        with connect() as transport:
            for row in task_fn(transport, root, itertools.chain([first_row], rows)):
                buffer.append(row)
                buffer_bytes += _BYTES_PER_ROW + len(row.get("content") or b"")
                if buffer_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches


def walk(
    transport: Transport, root: str, folders: Iterable[Row], budget: int
) -> Iterator[Row]:
    """List all input folders, then their subfolders until `budget` entries have been seen."""
    pending = deque(row["file_path"] for row in folders)
    remaining_inputs = len(pending)
    while pending and (remaining_inputs > 0 or budget > 0):
        folder, remaining_inputs = pending.popleft(), remaining_inputs - 1
        try:
            for path, size in _list_children(transport, root, folder):
                budget -= 1
                if size is None:
                    pending.append(path)
                else:
                    yield {"file_path": path, "size_bytes": size}
        except _ACCESS_ERRORS as error:
            yield {"file_path": folder, "problem": _error_to_status(error)}
    yield from (
        {"file_path": folder, "problem": STATUS_UNVISITED} for folder in pending
    )


def fetch(transport: Transport, root: str, ranges: Iterable[Row]) -> Iterator[Row]:
    """Read each file from `start` to `end` into `content`, or set `problem` on an access error."""
    for row in ranges:
        length = row["end"] - row["start"]
        path = _join_path(root, row["file_path"])
        _validate_row_size(path, row["start"], length)
        try:
            yield {**row, "content": transport.read(path, row["start"], length)}
        except _ACCESS_ERRORS as error:
            yield {**row, "problem": _error_to_status(error)}


def probe_quotes(
    transport: Transport,
    root: str,
    pieces: Iterable[Row],
    length: int,
    skips_mark: bool,
) -> Iterator[Row]:
    """Detect the final quote state of the lines starting within `length` bytes of each `offset`.

    `opens` is true if the lines end inside quotes when they start outside quotes. `stays_open` is
    true if they end inside quotes when they start inside quotes. The first complete record starts
    at `line_start` or `start_if_quoted`, respectively. Callers can also request the lines as
    `content`, and any access error as `problem`. If `skips_mark` is set, a leading UTF-8 byte order
    mark (BOM) is ignored when matching quotes.
    """
    for chunk in pieces:
        path = _join_path(root, chunk["file_path"])
        try:
            line_start, lines = _read_lines_in_range(
                transport, path, chunk["offset"], length
            )
            chunk = {**chunk, "content": lines}
        except _ACCESS_ERRORS as error:
            chunk, line_start, lines = (
                {**chunk, "problem": _error_to_status(error)},
                None,
                b"",
            )
        if skips_mark and line_start == 0:
            lines = lines.removeprefix(codecs.BOM_UTF8)
        quoted_lines = b'"' + lines
        first_record = _FIRST_RECORD.match(quoted_lines)
        yield {
            **chunk,
            "line_start": line_start,
            "start_if_quoted": (
                line_start + first_record.end() - 1 if first_record else None
            ),
            "opens": not _ALL_QUOTES_CLOSED.fullmatch(lines),
            "stays_open": not _ALL_QUOTES_CLOSED.fullmatch(quoted_lines),
        }


def _read_lines_in_range(
    transport: Transport, path: str, offset: int, length: int
) -> tuple[int | None, bytes]:
    """Return the start offset and bytes of the complete lines that begin within the range."""
    read_offset = max(offset - 1, 0)
    last_index = offset + length - 1 - read_offset
    requested_bytes = last_index + _LOOKAHEAD_BYTES
    data = transport.read(path, read_offset, requested_bytes)
    start_index = 0
    if offset > 0:
        first_break = _LINE_BREAK.search(data, 0, last_index)
        if not first_break:
            return None, b""
        start_index = first_break.end()
    while not (final_break := _LINE_BREAK.search(data, last_index)):
        if len(data) < requested_bytes:
            return read_offset + start_index, data[start_index:]
        _validate_row_size(
            path, read_offset + start_index, requested_bytes - start_index
        )
        data += transport.read(path, read_offset + requested_bytes, requested_bytes)
        requested_bytes *= 2
    return read_offset + start_index, data[start_index : final_break.end()]


def _validate_row_size(path: str, start: int, length: int) -> None:
    if length > MAX_SPARK_ROW_BYTES:
        raise ValueError(
            f"{path} has a record after byte {start} that no Spark row can hold"
        )


def _list_children(
    transport: Transport, root: str, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the path and size of each folder entry. If the root is a file, its path is empty."""
    if not folder and (size := transport.file_size(root)) is not None:
        yield "", size
        return
    for name, size in transport.entries(_join_path(root, folder)):
        yield posixpath.join(
            folder, name.encode(errors="backslashreplace").decode()
        ), size


def _join_path(root: str, path: str) -> str:
    return posixpath.join(root, path) if path else root


def _error_to_status(error: OSError) -> str:
    return STATUS_DENIED if isinstance(error, PermissionError) else STATUS_MISSING
