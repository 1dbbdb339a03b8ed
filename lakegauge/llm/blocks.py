"""Blocks: a few megabytes of documents or numeric data, compressed into a single binary value.

Once a DataFrame of blocks is materialized, every reader sees the same documents in the same order
for a given `block` ID, even after executor loss. Results can thus reference positions in a block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import Columns, map_texts

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def build_text_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per `block`: its compressed `documents`, count of `rows` and text `bytes`.

    A block holds about `block_bytes` of `text` plus one document. Materialize the result before use.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield [len(batch)], [batch["text"].nbytes], [sink.getvalue().to_pybytes()]

    blocks = map_texts(
        docs, compress, "rows long, bytes long, documents binary", block_bytes
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a `documents` value from `build_text_blocks` into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def round_robin_partition(num_partitions: int) -> Column:
    """Assign each `block` to a partition round-robin, with each task starting at its own offset."""
    block = F.col("block")
    return (
        F.shiftright(block, _ROW_BITS) + block.bitwiseAND(2**_ROW_BITS - 1)
    ) % num_partitions


def pack_columns(columns: dict[str, np.ndarray]) -> bytes:
    """Serialize equal-length numeric columns as Parquet. Any `key` column should be ascending."""
    sink = pa.BufferOutputStream()
    encodings = dict.fromkeys(columns, "BYTE_STREAM_SPLIT") | {
        "key": "DELTA_BINARY_PACKED"
    }
    pq.write_table(
        pa.table(columns),
        sink,
        compression={name: "none" if name == "key" else "zstd" for name in columns},
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def unpack_columns(payload: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the columns written by `pack_columns`."""
    table = pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)
    return [column.to_numpy() for column in table.columns]
