"""Remove substrings that already occur in an earlier document.

Recompression assigns each word window an anchor: high-level symbols shared by identical windows,
and typically by several consecutive windows. The first Spark pass counts anchors to find candidate
duplicate spans. The second verifies only the windows in those spans by their signatures, and finds
the first document containing each one. There are no false negatives.

Both passes are aggregations whose results are joined back. Each block emits a key only once, and
intermediate stages pre-aggregate equal keys, so a passage found in every document causes no skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    Columns,
    to_binary_array,
    map_rows,
    lengths_to_offsets,
    ranges,
    to_byte_buffer,
)
from lakegauge.llm.blocks import deserialize_block, build_text_blocks
from lakegauge.llm.corpus import bucketed_table, materialize
from lakegauge.llm.recompression import compute_anchors, signatures
from lakegauge.llm.shards import (
    CELL_COLUMNS,
    CELL_SCHEMA,
    EntryLayout,
    ShardRouting,
    concat_in_shard_order,
)
from lakegauge.llm.word_names import Words, find_words
from lakegauge.toolkit.scratch import new_scratch_path, scratch_scope

WINDOW_WORDS = 13
BLOCK_BYTES = 3 * 1024**2
BLOCKS_PER_SHARD, BLOCKS_PER_BUCKET = 3, 8

# Entry layouts: anchor -> span count, and signature -> minimum id of the documents containing it.
_ANCHOR_COUNTS = EntryLayout(1, (np.add,))
_FIRST_HOLDERS = EntryLayout(2, (np.minimum,))
_WINDOW_CELLS_SCHEMA = f"{CELL_SCHEMA}, notes binary"


def remove_duplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and the deduplicated `text` for each row.

    A word and its trailing whitespace are removed if it is part of a `window_size`-word sequence
    that also occurs in a document with a smaller id. Windows are matched against the original
    input. Duplicates within a document, or between rows with the same id, are kept. Texts with a
    null id are excluded from matching and left unchanged. Null and empty texts yield an empty
    string. Each text is parsed in full by one task, using about 40 times its size in memory.
    """

    def deduplicate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        documents = deserialize_block(block["documents"][0])
        words = find_words(documents["text"])
        min_doc_ids, starts = _outcomes(responses, n_notes=1)
        duplicate_starts = starts[
            min_doc_ids < _window_doc_ids(documents, words, starts)
        ]
        columns = _remove_windows(
            documents["text"], words, duplicate_starts, window_size
        )
        return pa.table(
            [documents["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "text"]
        )

    blocks, routing = partition_into_blocks(docs)
    responses = routing.aggregated(
        build_window_signatures(blocks, routing, window_size), _FIRST_HOLDERS
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        deduplicate_block, "doc_id long, n_words long, n_removed long, text string"
    )


def partition_into_blocks(docs: DataFrame) -> tuple[DataFrame, ShardRouting]:
    """Return text blocks, bucketed so later joins don't shuffle them, and a routing sized to fit."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    path = new_scratch_path(spark, "blocks")
    with scratch_scope(spark):
        blocks = materialize(build_text_blocks(texts, BLOCK_BYTES), "blocks")
        n_blocks, total_bytes = blocks.select(
            F.count("*"), F.zeroifnull(F.sum("bytes"))
        ).first()
        min_buckets = min(max(n_blocks, 1), spark.sparkContext.defaultParallelism)
        n_buckets = max(total_bytes // (BLOCKS_PER_BUCKET * BLOCK_BYTES), min_buckets)
        with bucketed_table(spark, path, "block", n_buckets) as table:
            table.append(
                blocks.select("block", "documents").repartition(table.buckets, "block")
            )
            return table.read(), ShardRouting.to(
                math.ceil(total_bytes / (BLOCKS_PER_SHARD * BLOCK_BYTES))
            )


def build_window_signatures(
    blocks: DataFrame, routing: ShardRouting, window_size: int
) -> DataFrame:
    """Build cells with each candidate window's signature and its minimum doc id in the block."""

    def emit_signatures(block: pa.Table, candidates: pa.Table) -> pa.Table:
        documents = deserialize_block(block["documents"][0])
        words = find_words(documents["text"])
        spans = to_byte_buffer(candidates["stretches"].combine_chunks())[0].view(
            np.int32
        )
        starts = np.sort(ranges(*spans.reshape(-1, 2).T))
        entries = [
            signatures(words.names(), starts, window_size),
            _window_doc_ids(documents, words, starts),
        ]
        cells = _encode_signature_cells(
            routing, _FIRST_HOLDERS, block["block"][0].as_py(), entries, [starts]
        )
        return pa.table(cells, [*CELL_COLUMNS, "notes"])

    candidates = materialize(
        _find_candidate_spans(blocks, routing, window_size), "shared-stretches"
    )
    cogrouped = blocks.groupBy("block").cogroup(candidates.groupBy("sender"))
    return cogrouped.applyInArrow(emit_signatures, _WINDOW_CELLS_SCHEMA)


def _find_candidate_spans(
    blocks: DataFrame, routing: ShardRouting, window_size: int
) -> DataFrame:
    """Return each block's spans with a repeated anchor, as (start, window count) in `stretches`."""

    def emit_anchors(block: pa.StructScalar) -> Iterator[Columns]:
        documents = deserialize_block(block["documents"])
        words = find_words(documents["text"])
        has_id = np.asarray(documents["doc_id"].is_valid())
        n_windows = np.maximum(np.diff(words.offsets) - window_size + 1, 0) * has_id
        starts = ranges(words.offsets[:-1], n_windows)
        anchors = compute_anchors(words.names(), starts, window_size)
        span_offsets = np.flatnonzero(
            (anchors != np.roll(anchors, 1)) | (np.diff(starts, prepend=-2) > 1)
        )
        entries = [anchors.take(span_offsets), np.ones(len(span_offsets), np.uint64)]
        metadata = [
            starts.take(span_offsets),
            np.diff(span_offsets, append=len(starts)),
        ]
        yield _encode_signature_cells(
            routing, _ANCHOR_COUNTS, block["block"].as_py(), entries, metadata
        )

    def filter_repeated_spans(responses: pa.Table) -> pa.Table:
        counts, *span_columns = _outcomes(responses, n_notes=2)
        repeated_spans = np.column_stack(span_columns)[counts > 1]
        return pa.table(
            {"sender": responses["sender"][:1], "stretches": [repeated_spans.tobytes()]}
        )

    responses = routing.aggregated(
        map_rows(blocks, emit_anchors, _WINDOW_CELLS_SCHEMA), _ANCHOR_COUNTS
    )
    return responses.groupBy("sender").applyInArrow(
        filter_repeated_spans, "sender long, stretches binary"
    )


def _encode_signature_cells(
    routing: ShardRouting,
    layout: EntryLayout,
    block_id: int,
    entries: Columns,
    metadata: Columns,
) -> list[pa.Array]:
    """Pre-aggregate a block's entries by key and encode them as cells.

    Every entry's `metadata` is passed through in the `notes` column, split evenly across the cells
    regardless of key.
    """
    combined, groups = layout.combined(np.column_stack(entries))
    metadata_rows = np.column_stack(
        [groups.is_first, *(column.take(groups.order) for column in metadata)]
    )
    cells = routing.cells(block_id, combined)
    cell_offsets = np.linspace(0, metadata_rows.size, len(cells[0]) + 1).round()
    return [
        *cells,
        to_binary_array(metadata_rows.astype(np.int32).ravel(), cell_offsets),
    ]


def _outcomes(responses: pa.Table, n_notes: int) -> list[np.ndarray]:
    """Return the global aggregate for each block entry's key, then `n_notes` metadata columns."""
    is_first, *metadata = (
        concat_in_shard_order(responses, "notes", np.int32).reshape(-1, n_notes + 1).T
    )
    return [
        concat_in_shard_order(responses, "answers", np.uint64).take(
            np.cumsum(is_first) - 1
        ),
        *metadata,
    ]


def _window_doc_ids(
    documents: pa.RecordBatch, words: Words, starts: np.ndarray
) -> np.ndarray:
    """Return each window's document id, encoded as an order-preserving unsigned integer."""
    ids = documents["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ np.uint64(2**63)
    return np.repeat(ids, np.diff(words.offsets)).take(starts)


def _remove_windows(
    texts: pa.Array, words: Words, starts: np.ndarray, window_size: int
) -> Columns:
    """Remove the windows and return each text's word count, removed count and remaining text."""
    data, byte_offsets = to_byte_buffer(texts)
    n_words = np.diff(words.offsets)
    is_removed = np.zeros(len(words.starts), bool)
    for step in range(window_size):
        is_removed[starts + step] = True
    ends = np.minimum(
        np.append(words.starts, len(data))[1:], np.repeat(byte_offsets[1:], n_words)
    )
    removed_bytes = (ends - words.starts) * is_removed
    keep_mask = np.ones(len(data), bool)
    keep_mask[ranges(words.starts[is_removed], removed_bytes[is_removed])] = False
    remaining = to_binary_array(
        data[keep_mask], byte_offsets - lengths_to_offsets(removed_bytes)[words.offsets]
    )
    return (
        n_words,
        np.diff(lengths_to_offsets(is_removed)[words.offsets]),
        remaining.cast(pa.string()),
    )
