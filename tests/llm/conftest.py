"""Shared fixtures for the corpus operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakegauge.llm import queries


@pytest.fixture(scope="session")
def tokenizer():
    return queries.load_word_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def small_texts(small_tables):
    """Map each document ID in the small dataset to its text."""
    table = pq.read_table(f"{small_tables}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
