"""Ranked lexical search with integer BM25 scores, using K2-treaps over the term-document matrix.

The index is a table of segments. Each stores a few megabytes of documents as a sparse matrix with
terms as rows, documents as columns and impacts (BM25 term-frequency scores) as values. The index is
partitioned by document, so common terms cause no skew, and neither indexing nor searching shuffles
any postings. Queries are broadcast to the segments in blocks of bounded size.
"""

import functools
import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    Columns,
    to_binary_array,
    iter_large_rows,
    list_offsets,
    map_batches,
    map_texts,
    lengths_to_offsets,
    to_byte_buffer,
    split_words,
)
from lakegauge.llm.blocks import pack_columns, unpack_columns
from lakegauge.llm.corpus import materialize, text_or_empty
from lakegauge.llm.k2_treap import COLUMN_BITS, MAX_COLUMNS, TopKSearch, Treap
from lakegauge.llm.word_names import find_words
from lakegauge.toolkit.joins import join_lookup, join_sparse
from lakegauge.toolkit.ordering import top_n_per_group, with_running_total

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP_K = 20
# BM25 parameters: b in percent and k1 in tenths.
LENGTH_PERCENT, SATURATION_TENTHS = 25, 12
SEGMENT_BYTES = 6 * 1024**2
# Bytes of query text per broadcast. A block can exceed this by at most one query.
QUERY_BLOCK_BYTES = 4 * 1024**2

_QUERIES_AT_ONCE, _TERMS_AT_ONCE = 64, 4096
_RANKING_SLICES = 64
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, terms array<string>, dfs array<int>, height int, treap binary"
)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build index segments covering every term of every row. Materialize them before searching.

    A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Null and empty texts have no terms and do not count as documents. Every other row is a document,
    regardless of its id. A very long text is indexed whole by one task, using about ten times its
    size in memory. Empty input produces no segments.
    """

    def count_docs_and_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = np.diff(find_words(_normalize_term_text(batch["text"])).offsets)
            yield [np.count_nonzero(lengths)], [lengths.sum()]

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), MAX_COLUMNS):
                yield from _segment(
                    batch[start : start + MAX_COLUMNS], n_documents, n_terms
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    batch_counts = map_texts(
        texts.select("text"), count_docs_and_terms, "documents long, terms long"
    )
    n_documents, n_terms = batch_counts.groupBy().sum().first()
    return map_texts(texts, build_segments, _SEGMENT_SCHEMA, segment_bytes)


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top `k` positive-scoring documents per `item_id`.

    The score is the sum of weight times impact over the terms in the item's `text`, including
    repeats. Ties are broken by ascending id, nulls last. An item with no terms, or none that occur
    in any document, produces no rows. Rows of `items` are deduplicated, and different texts with
    the same id, including a null id, form a single query.
    """
    if k < 1:
        raise ValueError("At least one result must be asked for")
    item_key = F.struct("item_id").alias("item")
    texts = items.select(item_key, text_or_empty().alias("text")).distinct()
    sizes = texts.groupBy("item").agg(
        (F.sum(F.octet_length("text")) + 1).alias("bytes")
    )
    queries = with_running_total(sizes, [], ["item"], F.col("bytes"), "query")
    queries = materialize(
        queries.withColumn("block", F.floor(F.col("query") / block_bytes)), "items"
    )
    query_terms = texts.join(queries, "item").select(
        "block", "query", F.explode(_extract_terms()).alias("term")
    )
    weighted_terms = materialize(_weight_query_terms(query_terms, index), "query-terms")

    candidates = [
        items.sparkSession.createDataFrame(
            [], "query long, doc_id long, score long"
        ).limit(0)
    ]
    for (block,) in weighted_terms.select("block").distinct().collect():
        query_block = (
            weighted_terms.filter(F.col("block") == block)
            .toArrow()
            .sort_by("query")
            .combine_chunks()
        )
        candidates.append(_find_top_k_candidates(index, query_block, k))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salted = functools.reduce(DataFrame.union, candidates)
    salted = salted.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(_RANKING_SLICES))
    )
    partial_top_k = top_n_per_group(salted, ["query", "slice"], order, k, "rank")
    ranked = top_n_per_group(partial_top_k, ["query"], order, k, "rank").join(
        queries, "query"
    )
    return ranked.select("item.item_id", "rank", "doc_id", "score")


def document_frequencies(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the document frequency `df` of each `term` in `terms` that occurs in the index."""
    indexed_terms = index.select("dfs", F.posexplode("terms").alias("at", "term"))
    indexed_terms = indexed_terms.select(
        "term", "at", F.col("dfs")[F.col("at")].alias("df")
    )
    distinct_terms = terms.select("term").distinct()
    matched = join_sparse(indexed_terms, distinct_terms, ["term"], ["at", "df"])
    return matched.groupBy("term").agg(F.sum("df").alias("df"))


def _extract_terms() -> Column:
    lowercased = F.translate(
        F.make_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


def _normalize_term_text(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    return to_binary_array(normalized, offsets).view(pa.string())


def _weight_query_terms(query_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Return each query's distinct terms with a `weight` of IDF times query term frequency."""
    n_documents = index.select(F.zeroifnull(F.sum(F.size("doc_ids")))).first()[0]
    term_counts = materialize(
        query_terms.groupBy("block", "query", "term").count(), "asked-terms"
    )
    doc_freqs = materialize(
        document_frequencies(index, term_counts), "document-frequencies"
    )
    idf = F.floor(1000 * F.log(F.lit(2 * n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = join_lookup(term_counts, doc_freqs, ["term"], ["query"]).filter(idf > 0)
    return weighted.select(
        "block", "query", "term", (idf * F.col("count")).alias("weight")
    )


def _segment(
    batch: pa.RecordBatch, n_documents: int, n_terms: int
) -> Iterator[Columns]:
    """Build a batch's segment, laid out for tight score bounds. Yield nothing if it has no terms.

    Documents are sorted by length, which clusters likely top results. Terms are sorted by document
    frequency, and each is padded with one empty row per additional document, so that a frequent
    term shares few treap cells with other terms.
    """
    doc_terms = split_words(_normalize_term_text(batch["text"]))
    lengths = np.diff(list_offsets(doc_terms))
    encoded = doc_terms.flatten().dictionary_encode()
    if not len(encoded):
        return
    doc_order = np.argsort(-lengths, kind="stable")
    postings = encoded.indices.to_numpy().astype(np.int64) << COLUMN_BITS
    postings, tf = np.unique(
        postings | np.repeat(np.argsort(doc_order), lengths), return_counts=True
    )
    term_ids = postings >> COLUMN_BITS
    columns = postings & MAX_COLUMNS - 1
    doc_order = doc_order[: np.count_nonzero(lengths)]

    relative_lengths = [
        LENGTH_PERCENT * n * n_documents // n_terms for n in lengths[doc_order].tolist()
    ]
    length_norms = SATURATION_TENTHS * (
        100 - LENGTH_PERCENT + np.array(relative_lengths)
    )
    impacts = 10**9 * tf // (1000 * tf + length_norms[columns])
    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(-doc_freqs.astype(np.int16), kind="stable")
    rows = np.empty_like(doc_freqs)
    rows[term_order] = lengths_to_offsets(doc_freqs[term_order])[:-1]

    treap = Treap.of_points(rows[term_ids], columns, impacts)
    packed_treap = pack_columns(
        {"quadrants": treap.quadrants, "places": treap.places, "drops": treap.drops}
    )
    metadata = (
        batch["doc_id"].take(doc_order),
        encoded.dictionary.take(term_order),
        doc_freqs[term_order].astype(np.int32),
    )
    list_columns = (
        pa.ListArray.from_arrays([0, len(values)], values) for values in metadata
    )
    yield *list_columns, [treap.height], [packed_treap]


def _find_top_k_candidates(
    index: DataFrame, query_block: pa.Table, k: int
) -> DataFrame:
    """Find the top `k` documents per query and segment, pruned by the task's earlier results."""
    broadcast_block = index.sparkSession.sparkContext.broadcast(query_block)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_terms = broadcast_block.value
        query_ids, query_indices = np.unique(
            query_terms["query"].to_numpy(), return_inverse=True
        )
        weights = query_terms["weight"].to_numpy()
        top_scores = np.zeros((len(query_ids), k), np.int64)
        encoded_terms = (
            query_terms["term"].cast(pa.string()).combine_chunks().dictionary_encode()
        )
        for segment in iter_large_rows(batches):
            treap = Treap(segment["height"].as_py(), *unpack_columns(segment["treap"]))
            doc_ids = segment["doc_ids"].values
            doc_id_ranks = np.argsort(pc.sort_indices(doc_ids).to_numpy())
            rows = _find_term_rows(encoded_terms.dictionary, segment)[
                encoded_terms.indices.to_numpy()
            ]
            for term_indices in _batch_by_query(
                query_indices, np.flatnonzero(rows >= 0)
            ):
                batch_queries, local_indices = np.unique(
                    query_indices[term_indices], return_inverse=True
                )
                searcher = TopKSearch(treap, len(doc_ids), top_scores[batch_queries])
                query, column, score = searcher.run(
                    local_indices, rows[term_indices], weights[term_indices]
                )
                top_scores[batch_queries] = searcher.best_sums()
                ranked = np.lexsort([doc_id_ranks[column], -score, query])
                top_k = ranked[
                    np.arange(len(query)) - np.searchsorted(query, query) < k
                ]
                yield query_ids[batch_queries[query[top_k]]], doc_ids.take(
                    column[top_k]
                ), score[top_k]

    schema = "query long, doc_id long, score long"
    candidates = materialize(map_batches(index, search_segments, schema), "candidates")
    broadcast_block.destroy()
    return candidates


def _find_term_rows(terms: pa.Array, segment: pa.StructScalar) -> np.ndarray:
    """Return each term's row in the segment's matrix, or -1 if the term is absent."""
    positions = (
        pc.index_in(segment["terms"].values, terms).fill_null(len(terms)).to_numpy()
    )
    rows = np.full(len(terms) + 1, -1)
    rows[positions] = lengths_to_offsets(segment["dfs"].values.to_numpy())[:-1]
    return rows[:-1]


def _batch_by_query(
    query_indices: np.ndarray, term_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Split the terms into batches of whole queries to bound the memory of each treap search."""
    term_queries = query_indices[term_indices]
    batch_ids = (
        term_queries // _QUERIES_AT_ONCE
        + np.searchsorted(term_queries, term_queries) // _TERMS_AT_ONCE
    )
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (
        term_indices[start:stop]
        for start, stop in itertools.pairwise([*batch_starts, len(term_indices)])
    )
