"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every stage
except the last preserves its input columns, regardless of their names. In all stages, long texts
are never truncated, nulls in columns other than `text` are treated as ordinary values, and empty
input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.llm.corpus import filter_kept_documents, read_documents, materialize_at
from lakegauge.llm.exact_dedup import find_exact_duplicates
from lakegauge.llm.packing import pack_documents
from lakegauge.llm.perplexity import classify_quality
from lakegauge.llm.queries import trusted_ids, with_checksums, load_word_tokenizer
from lakegauge.llm.secret_scan import redact_secrets, train_tagger
from lakegauge.llm.simhash import find_near_duplicates
from lakegauge.toolkit import storage
from lakegauge.toolkit.scratch import resolve_output_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds what is typical of trusted text in their language.

    Null and empty texts are dropped. Rows that share an ID are scored independently, and duplicate
    rows are returned once. If `labels` provides too little trusted text to train on, the stage
    warns and keeps the remaining documents.
    """
    quality_df = classify_quality(
        docs, trusted_ids(spark, sf_dir), require_trusted=False
    )
    return filter_kept_documents(docs, quality_df)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows whose texts differ only in whitespace, even if they share an ID.

    Keeps the longest text, breaking ties by lowest ID. Null and empty texts count as duplicates of
    each other.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster. Rows that share an ID are clustered by their own texts,
    and duplicate rows are returned once.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute `n_chars` if that column exists.

    All rows are preserved, including duplicates. Null and empty texts are unchanged, and
    overlapping secrets share one placeholder.
    """
    redacted_df = redact_secrets(docs, train_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning the sequence segments with their IDs.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-text
    token, and a long text spans multiple sequences.
    """
    return with_checksums(pack_documents(docs, load_word_tokenizer()))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet for the next stage.

    Reusing the `output` of an interrupted run resumes after its last completed stage.
    """
    output = resolve_output_folder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        attempts = (
            f"{stage_dir}/{attempt}"
            for attempt in storage.list_child_names(spark, stage_dir)
        )
        completed = [
            path for path in attempts if storage.exists(spark, f"{path}/_SUCCESS")
        ]
        if completed:
            docs = spark.read.parquet(completed[0])
            continue
        with scratch_scope(spark):
            docs = materialize_at(
                stage(spark, docs, sf_dir), f"{stage_dir}/{uuid.uuid4().hex}"
            )
    return docs
