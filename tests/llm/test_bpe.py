"""Test byte-pair encoding against the `tokenizers` library."""

import json
import os
import random
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from lakegauge.llm import queries
from lakegauge.llm.bpe import BytePairTokenizer, decode_documents, encode_documents
from tests.helpers import assert_same_rows
from tests.llm.helpers import EDGE_CASE_ROWS, create_corpus, sha256

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    "'s",
    "'LL",
    " ",
    "\n",
    "!",
    "12",
    "Σ",
    "́",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)


def reference_round_trip(library_tokenizer, text):
    ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, library_tokenizer.decode(ids, skip_special_tokens=False)


def assert_matches_reference(tokenizer, library_tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(library_tokenizer, text) for text in texts]


@settings(deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_arbitrary_text_matches_reference(tokenizer, library_tokenizer, texts):
    assert_matches_reference(tokenizer, library_tokenizer, texts)


def test_basic_multilingual_plane_matches_reference(tokenizer, library_tokenizer):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    assert_matches_reference(
        tokenizer, library_tokenizer, [" ".join(f"a{c}1{c}" for c in characters)]
    )


def test_very_long_words_match_reference(tokenizer, library_tokenizer):
    rng = random.Random(3)
    words = [
        "".join(rng.choices(letters, k=30_001))
        for letters in ("a", "ha", "aaaab", "etaoin")
    ]
    assert_matches_reference(tokenizer, library_tokenizer, words)


def test_lossless_vocabulary_round_trips_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    lossless_tokenizer = BytePairTokenizer(path)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert_matches_reference(lossless_tokenizer, Tokenizer.from_file(path), texts)
    assert (
        lossless_tokenizer.decode(
            lossless_tokenizer.encode(pa.array(texts))
        ).to_pylist()
        == texts
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()
    )
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(tmp_path / "other.json")


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library_tokenizer):
    encoded_df = encode_documents(create_corpus(spark, EDGE_CASE_ROWS), tokenizer)
    expected = [
        (doc_id, *reference_round_trip(library_tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(encoded_df, [row[:2] for row in expected])
    assert_same_rows(
        decode_documents(encoded_df, tokenizer), [row[::2] for row in expected]
    )
    assert encode_documents(create_corpus(spark, []), tokenizer).isEmpty()


def test_unknown_and_null_ids_are_skipped(tokenizer):
    ids = pa.array([None, [320, -1, None, 10**6]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == ["", "a</w>"]


def test_pickled_encoder_runs_without_package_installed(tokenizer):
    script = (
        "import pickle, sys; sys.modules['lakegauge'] = None;"
        "encode, texts = pickle.load(sys.stdin.buffer); print(encode(texts).to_pylist())"
    )
    payload = cloudpickle.dumps((tokenizer.encode, pa.array(["a"])))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload)
        == b"[[320]]\n"
    )


def test_report_matches_reference(spark, small_tables, small_texts, library_tokenizer):
    expected = {
        doc_id: reference_round_trip(library_tokenizer, text)
        for doc_id, text in small_texts.items()
    }
    assert_same_rows(
        queries.bpe_round_trip(spark, small_tables),
        [
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
            for doc_id, (ids, decoded) in expected.items()
        ],
    )
