"""Run vectorized text processing inside Spark tasks, in batches of bounded byte size."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakegauge.llm.corpus import text_or_empty

BATCH_BYTES = 2 * 1024**2

Columns = Sequence[pa.Array | np.ndarray | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield columns matching `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, in batches of about `batch_bytes` of `text` plus one document.

    Texts are never split or null and are valid UTF-8. `func` must yield columns matching `schema`.
    """

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return func(
            batch[rows]
            for batch in batches
            for rows in _slices(batch["text"], batch_bytes)
        )

    sanitized_docs = docs.withColumn("text", F.make_valid_utf8(text_or_empty()))
    return map_batches(sanitized_docs, apply_in_slices, schema)


def map_rows(
    df: DataFrame, func: Callable[[pa.StructScalar], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to one row at a time. Intended for rows that hold an entire block or shard."""

    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return itertools.chain.from_iterable(map(func, iter_large_rows(batches)))

    return map_batches(df, apply_per_row, schema)


def iter_large_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    """Yield the rows of all batches, releasing unused Arrow memory after each is processed."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row
            pa.default_memory_pool().release_unused()


def per_text(func: Callable[[pa.Array], pa.Array | list], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, batched as in `map_texts`."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[rows]), arrow_type)
            for rows in _slices(texts, BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return apply_in_slices(F.make_valid_utf8(text_or_empty()))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_list_items(parts, pc.binary_length(parts.flatten()).to_numpy() > 0)


def filter_list_items(lists: pa.ListArray, keep_mask: np.ndarray) -> pa.ListArray:
    """Filter the items of each list by `keep_mask`, a boolean mask over the flattened items."""
    offsets = lengths_to_offsets(keep_mask)[list_offsets(lists)]
    return pa.ListArray.from_arrays(offsets, lists.flatten().filter(keep_mask))


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in `lists.flatten()`, followed by the end offset."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are the bytes of `items` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // batch_bytes, prepend=-1)
    ).tolist()
    for start, stop in itertools.pairwise([*slice_starts, len(texts)]):
        yield slice(start, stop)
        # Arrow's memory pool retains freed memory, making it unavailable to NumPy and later tasks.
        pa.default_memory_pool().release_unused()
