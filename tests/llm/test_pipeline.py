"""End-to-end pipeline tests, from documents to packed sequences. The access key here is fake."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.helpers import HUGE_TEXT, EDGE_CASE_ROWS, create_corpus

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def write_tables(output_dir, source_dir, transform):
    documents = pq.read_table(f"{source_dir}/documents.parquet")
    rows = transform(documents.to_pylist())
    pq.write_table(
        pa.Table.from_pylist(rows, documents.schema), output_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{source_dir}/labels.parquet"), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_applies_every_stage(
    spark, small_tables, small_texts, tmp_path, library_tokenizer
):
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pylist()
    good_texts = sorted(
        {small_texts[row["doc_id"]] for row in labels if row["quality"] == 1}, key=len
    )
    base_text = "\n".join(good_texts[-8:])
    other_text = "\n".join(good_texts[30:33])
    injected_texts = {
        1001: base_text,
        1002: base_text.replace("\n", " "),
        1003: f"{base_text} the",
        1004: "BUY!! NOW!! " * 200,
        1005: f"{other_text} {FAKE_ACCESS_KEY}",
        1006: None,
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    data_dir = write_tables(tmp_path, small_tables, lambda rows: rows + injected_rows)
    chunks_df = corpus_pipeline.run(spark, data_dir)

    tokens_by_doc = {}
    for chunk in chunks_df.orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4")
        )
    assert injected_texts.keys() & tokens_by_doc.keys() == {1001, 1005}
    assert tokens_by_doc[1005] == [
        *library_tokenizer.encode(f"{other_text} [SECRET]").ids,
        2,
    ]
    assert len(tokens_by_doc) > 0.7 * len(small_texts)


def test_recomputes_n_chars_after_redaction(spark):
    rows = [(1, f"é {FAKE_ACCESS_KEY}", 22), (2, None, None)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars"])
    redacted_df = corpus_pipeline.remove_secrets(spark, docs, "")
    assert_same_rows(redacted_df, [(1, "é [SECRET]", 10), (2, None, None)])


@pytest.mark.parametrize("name", ["exact_dedup", "simhash_dedup"])
def test_deduplicates_rows_with_same_id_independently(spark, name):
    text_a = "one two three four"
    text_b = "five six seven eight"
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (2, text_b),
        (None, text_a),
        (3, None),
        (4, ""),
    ]
    docs = create_corpus(spark, [*rows, (6, HUGE_TEXT), (5, HUGE_TEXT)], lang=None)
    deduped_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert deduped_df.columns == docs.columns
    expected = [(1, text_a), (2, text_b), (3, None), (5, HUGE_TEXT)]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_quality_filter_handles_edge_cases(spark, small_tables, small_texts):
    good = small_texts[0]
    huge = "\n".join([good] * (3_000_000 // len(good)))
    injected = [
        (1001, good),
        (1001, good),
        (1001, "BUY!! NOW!! " * 99),
        (None, good),
        (1002, huge),
    ]
    docs = create_corpus(
        spark, [*small_texts.items(), *injected, (1003, None), (1004, "")], lang=None
    )
    filtered_df = corpus_pipeline.drop_low_quality(spark, docs, small_tables)
    assert filtered_df.columns == docs.columns
    edge_cases_df = filtered_df.filter("doc_id IS NULL OR doc_id > 1000").select(
        "doc_id", "text"
    )
    assert_same_rows(edge_cases_df, [(1001, good), (None, good), (1002, huge)])


def test_redacts_and_packs_edge_cases_without_truncation(spark, library_tokenizer):
    docs = create_corpus(
        spark, [*EDGE_CASE_ROWS, (1, f"{HUGE_TEXT} {FAKE_ACCESS_KEY}")], lang=None
    )
    redacted_df = corpus_pipeline.remove_secrets(spark, docs, "")
    expected = [*EDGE_CASE_ROWS, (1, f"{HUGE_TEXT} [SECRET]")]
    assert redacted_df.columns == docs.columns
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)

    chunks_df = corpus_pipeline.pack_sequences(
        spark, create_corpus(spark, expected), ""
    )
    token_counts = [
        (i, len(library_tokenizer.encode(text or "").ids) + 1) for i, text in expected
    ]
    assert_same_rows(
        chunks_df.filter("start = 0").select("doc_id", "doc_tokens"), token_counts
    )
    assert chunks_df.groupBy().sum("length").first()[0] == sum(
        count for _, count in token_counts
    )


def test_failed_run_resumes_from_checkpoint(spark, small_tables, output, monkeypatch):
    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id < 5")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(f"assert_true(doc_id < {len(calls) * 2}) IS NULL")

    calls = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, small_tables, output)
    assert corpus_pipeline.run(spark, small_tables, output).count() == 5
    assert calls == ["first", "second", "second"]


def test_empty_corpus(spark, small_tables, tmp_path):
    data_dir = write_tables(tmp_path, small_tables, lambda rows: [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
