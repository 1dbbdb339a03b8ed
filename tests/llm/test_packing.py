"""Test that packed sequences equal the concatenated token IDs of the documents."""

import zlib

import numpy as np
import pytest

from lakegauge.llm import queries
from lakegauge.llm.packing import assemble_sequences, pack_documents
from tests.llm.helpers import EDGE_CASE_ROWS, create_corpus


def reference_token_ids(library_tokenizer, text):
    return [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_sequences_contain_every_token_once_in_order(
    spark, tokenizer, library_tokenizer
):
    chunks_df = pack_documents(
        create_corpus(spark, EDGE_CASE_ROWS), tokenizer, sequence_length=100
    )
    sequences = sorted(assemble_sequences(chunks_df, 100, pad_id=-1).collect())
    expected_ids = [
        token
        for _, text in EDGE_CASE_ROWS
        for token in reference_token_ids(library_tokenizer, text)
    ]
    assert [
        token for row in sequences for token in row.input_ids if token >= 0
    ] == expected_ids
    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(expected_ids) // 100))
    )
    assert all(row.n_tokens == 100 for row in sequences[:-1])
    assert [tuple(boundary) for boundary in sequences[0].boundaries] == [
        (0, 1, 901, 0),
        (1, 1, 902, 0),
        (2, 1, 903, 0),
        (3, 97, 904, 0),
    ]


@pytest.mark.parametrize(("text", "length"), [("a a", 8), ("a a a", 4)])
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, tokenizer, text, length
):
    chunks_df = pack_documents(
        create_corpus(spark, [(1, text)]), tokenizer, sequence_length=8
    )
    assert len(assemble_sequences(chunks_df, 8).first().input_ids) == length


def test_empty_corpus(spark, tokenizer):
    assert pack_documents(create_corpus(spark, []), tokenizer).isEmpty()


def test_report_matches_reference(spark, small_tables, small_texts, library_tokenizer):
    tokens_by_doc = {
        doc_id: reference_token_ids(library_tokenizer, text)
        for doc_id, text in small_texts.items()
    }
    chunks_df = queries.sequence_packing(spark, small_tables).orderBy(
        "sequence_id", "offset"
    )
    position = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for chunk in chunks_df.collect():
        token_ids = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 4096)
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        assert 0 < chunk.length <= 4096 - chunk.offset
        position += chunk.length
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
