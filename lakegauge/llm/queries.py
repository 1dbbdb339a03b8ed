"""Predefined reports that each apply one operator to a full table in a folder, usually `documents`.

Large outputs, such as token ids and cleaned texts, are returned as digests so that runs are cheap
to compare. Call the operators directly to get the full results.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.llm.bpe import BytePairTokenizer, round_trip
from lakegauge.llm.corpus import read_documents, materialize, words
from lakegauge.llm.exact_dedup import find_exact_duplicates
from lakegauge.llm.filter_audit import audit_filters
from lakegauge.llm.lexical_search import build_index, search
from lakegauge.llm.packing import pack_documents
from lakegauge.llm.page_archive import archive_pages, summarize_archived_pages
from lakegauge.llm.perplexity import classify_quality
from lakegauge.llm.pii import find_personal_data
from lakegauge.llm.pii_labelers import PII_KINDS
from lakegauge.llm.quality_rules import apply_quality_rules
from lakegauge.llm.secret_scan import PATTERNS, find_secrets, train_tagger
from lakegauge.llm.simhash import find_near_duplicates
from lakegauge.llm.spans import format_spans
from lakegauge.llm.substring_dedup import remove_duplicate_substrings
from lakegauge.llm.toxicity import score_toxicity, train_toxicity_model
from lakegauge.llm.warc import read_archives, splits_from_index
from lakegauge.sources.tables import read_table
from lakegauge.toolkit.scratch import resolve_output_folder
from lakegauge.toolkit.sizing import spread

TOKENIZER_FILE = "word_bpe_49k.json"
HOLDOUT_MODULUS = 5


def load_word_tokenizer(folder: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer used by these reports from `folder`, defaulting to $TOKENIZER_DIR."""
    return BytePairTokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of the documents marked as high quality in the `labels` table."""
    return (
        read_table(spark, sf_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted ones, and whether it is kept."""
    docs = read_documents(spark, sf_dir)
    trusted_df = trusted_ids(spark, sf_dir)
    return classify_quality(docs, trusted_df, require_trusted=False).drop("text_hash")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return text statistics, distances from the language's reference, and pass/fail flags."""
    return apply_quality_rules(read_documents(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(read_documents(spark, sf_dir), load_word_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which document is kept among duplicates whose texts differ only in whitespace."""
    return find_exact_duplicates(read_documents(spark, sf_dir)).drop("text_hash")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    docs = read_documents(spark, sf_dir)
    return _build_span_report(
        find_secrets(docs, train_tagger(docs), whole_matches=True), list(PATTERNS)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fixed 20% of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    docs = read_documents(spark, sf_dir)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "toxic_windows",
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_documents(spark, sf_dir)).drop("text_hash")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""
    spans_df = find_personal_data(read_documents(spark, sf_dir))
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        spans_df, [kind.name for kind in PII_KINDS if kind.certain], certain_spans
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate substrings, and hash the rest."""
    digest = F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256")
    deduplicated_df = remove_duplicate_substrings(read_documents(spark, sf_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    chunks_df = pack_documents(read_documents(spark, sf_dir), load_word_tokenizer())
    return with_checksums(chunks_df).drop("ids")


def lexical_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each `benchmark` item, to trace contamination."""
    index = materialize(build_index(read_documents(spark, sf_dir)), "lexical-index")
    return search(index, read_table(spark, sf_dir, "benchmark"))


def warc_round_trip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write `pages` to WARC archives in `output`, then read them back and summarise each page."""
    folder = resolve_output_folder(spark, output)
    index = archive_pages(spread(read_table(spark, sf_dir, "pages"), "page_id"), folder)
    pages_df = summarize_archived_pages(read_archives(splits_from_index(index), folder))
    error_message = F.format_string("The record %s is %s", "record_id", "problem")
    is_valid = F.isnull(F.assert_true(F.isnull("problem"), error_message))
    return pages_df.filter(is_valid).drop("url", "record_id", "problem")


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what each of the five filters removes per language, for every filter ordering."""
    return audit_filters(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )


def with_checksums(chunks_df: DataFrame) -> DataFrame:
    """Return the packed chunks with a CRC32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, *position_cols, "ids"
    )


def _build_span_report(
    spans_df: DataFrame, kinds: Sequence[str], base_spans: Column | str = "spans"
) -> DataFrame:
    """Format all spans, and add counts and a digest of the `base_spans` of the given `kinds`."""

    def count_spans(kind: str) -> Column:
        spans = F.filter("base", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    return spans_df.withColumn(
        "base", F.filter(base_spans, lambda span: span["kind"].isin(kinds))
    ).select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
