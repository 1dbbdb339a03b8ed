"""Helpers for building small corpora, and edge-case rows that every operator must handle."""

import hashlib
import re

from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"w{i * i % 1009}é" for i in range(40_000))
HUGE_TEXT = "\n".join(f"line {i} holds w{i * 7919 % 100_003}é" for i in range(125_000))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, LONG_TEXT),
    (905, "x" * 50_000),
    (906, "A row that comes twice"),
    (906, "A row that comes twice"),
    (906, "Another text under the same id"),
    (None, "A text without an id"),
    (-907, "İstanbul ΟΔΟΣ 𠮷野 家 \x00 \x1c é 🙂 \x85"),
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "kept count hash content words bits block fold version start tokens score spans toxic trusted "
    "common classes candidates partition ids text_hash row piece"
).split()


def create_corpus(spark, rows, lang="en"):
    """Build a multi-partition corpus from `(doc_id, text)` rows, adding `CLASHING_COLUMNS`."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit("clash"))
    return docs.withColumns({"lang": F.lit(lang).cast("string"), **extra_columns})


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_no_python_udfs(df, capsys):
    df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
