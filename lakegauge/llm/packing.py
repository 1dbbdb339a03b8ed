"""Sequence packing: concatenate all documents' tokens and split them into fixed-length sequences.

The first pass tokenizes and computes offsets within each partition. A prefix sum of the partition
totals converts these to global offsets, which the second pass uses to split documents at sequence
boundaries. Neither pass shuffles any tokens.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    Columns,
    to_binary_array,
    list_offsets,
    map_texts,
    to_byte_buffer,
)
from lakegauge.llm.bpe import ENCODING_BATCH_BYTES, BytePairTokenizer
from lakegauge.llm.corpus import materialize

SEQUENCE_LENGTH = 4096
END_ID = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `ids` (token ids
    as little-endian 32-bit integers), `doc_tokens`, `sequence_id` and its `offset` in the sequence.
    Every input row is a document, regardless of its id, and ends with `eos_id`; a null or empty
    text yields only that token. Input order is preserved, and only the last sequence can be short.
    A very long text is encoded whole by one task, and its ids must fit the 2 GiB row limit.
    """
    tokens = materialize(_tokenize_with_offsets(docs, tokenizer, eos_id), "tokens")
    with_offsets = tokens.join(F.broadcast(_partition_offsets(tokens)), "partition")
    doc_start = F.col("before_partition") + F.col("within_partition")
    doc_end = doc_start + F.col("doc_tokens")
    seq_len = F.lit(sequence_length)
    sequence_ids = F.sequence(
        *(F.call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1))
    )

    seq_start = F.col("sequence_id") * seq_len
    piece_start = F.greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = F.least(doc_end, seq_start + seq_len) - piece_start
    ids = F.substring(
        "ids", start * _TOKEN_ID_DTYPE.itemsize + 1, length * _TOKEN_ID_DTYPE.itemsize
    )
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build training rows with `sequence_id`, `input_ids`, `n_tokens` and piece `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
        data, byte_offsets = to_byte_buffer(packed_ids.flatten())
        token_offsets = (
            byte_offsets[list_offsets(packed_ids)] // _TOKEN_ID_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(
            token_offsets, data.view(_TOKEN_ID_DTYPE).astype(np.int32)
        )

    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        F.concat(unpack_token_ids("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
    )


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer: BytePairTokenizer, eos_id: int
) -> DataFrame:
    """Return each document's token ids, its `partition` and its token offset in that partition."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_offset = 0
        for batch in batches:
            encoded = tokenizer.encode(batch["text"])
            offsets = list_offsets(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
                offsets[1:],
                eos_id,
            )
            offsets += np.arange(len(offsets))
            packed_ids = to_binary_array(ids, offsets)
            yield batch["doc_id"], batch_offset + offsets[:-1], np.diff(
                offsets
            ), packed_ids
            batch_offset += offsets[-1]

    schema = "doc_id long, within_partition long, doc_tokens long, ids binary"
    tokens = map_texts(
        docs.select("doc_id", "text"), tokenize, schema, ENCODING_BATCH_BYTES
    )
    return tokens.withColumn("partition", F.spark_partition_id())


def _partition_offsets(tokens: DataFrame) -> DataFrame:
    """Return each partition's global token offset: one row per task, small enough to broadcast."""
    totals = sorted(tokens.groupBy("partition").agg(F.sum("doc_tokens")).collect())
    offsets = itertools.accumulate((total for _, total in totals), initial=0)
    columns = {
        "partition": [partition_id for partition_id, _ in totals],
        "before_partition": list(offsets)[:-1],
    }
    schema = pa.schema({"partition": pa.int32(), "before_partition": pa.int64()})
    return tokens.sparkSession.createDataFrame(pa.table(columns, schema))
