"""Exact deduplication: group documents by a 128-bit hash, then compare bytes within each group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.corpus import (
    materialize,
    text_hash,
    text_or_empty,
    remove_white_space,
)
from lakegauge.toolkit.joins import join_lookup, prefilter_by_bloom

HASH_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame, ignore_whitespace: bool = True, hash_bytes: int = HASH_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for each row.

    Rows are compared by content: the text, with whitespace removed by default. `text_sha256` is the
    digest of that content. Each duplicate group keeps the row with the longest original text, with
    ties broken by smallest id (nulls last). Null and empty texts are duplicates of each other.
    Identical rows each count toward `group_size` and get the same `kept` value. The result does not
    depend on `hash_bytes`, because hash collisions are resolved by comparing bytes. Very long texts
    are compared in full, which takes a few times their size in task memory.

    A Bloom filter keeps most unique texts out of the shuffle, and partial aggregation means each
    task shuffles a given content only once, no matter how many duplicates it reads.
    """
    text = text_or_empty()
    neg_length = (-F.length(text)).alias("shortness")
    is_null_id = F.isnull("doc_id").alias("unnamed")
    precedence = F.struct(neg_length, is_null_id, "doc_id", text_hash())
    content = remove_white_space(text) if ignore_whitespace else text
    contents = (
        docs.select("doc_id", precedence.alias("precedence"), content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("hash", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes)))
    )
    hashed = materialize(contents.drop("content"), "hashes")
    candidates = prefilter_by_bloom(contents, _find_duplicate_hashes(hashed), ["hash"])
    groups = materialize(_group_by_content(candidates).drop("content"), "copy-groups")

    colliding_hashes = _find_duplicate_hashes(groups)
    if colliding_hashes.isEmpty():
        return _build_dedup_results(hashed, groups, ["hash"])
    collisions = materialize(
        candidates.join(colliding_hashes, "hash", "left_semi"), "collisions"
    )
    by_hash = _build_dedup_results(
        hashed.join(colliding_hashes, "hash", "left_anti"), groups, ["hash"]
    )
    return by_hash.union(
        _build_dedup_results(
            collisions, _group_by_content(collisions), ["hash", "content"]
        )
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    return df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")


def _group_by_content(df: DataFrame) -> DataFrame:
    """Compute `count` and `keeper` per content. Bytes are compared only when hashes match."""
    return df.groupBy("hash", "content").agg(
        F.count("*").alias("count"), F.min("precedence").alias("keeper")
    )


def _build_dedup_results(
    df: DataFrame, groups: DataFrame, join_keys: list[str]
) -> DataFrame:
    duplicates = groups.filter(F.col("count") > 1)
    joined = join_lookup(
        df, duplicates, join_keys, salt_by=["doc_id"], how="left", key_counts=duplicates
    )
    canonical = F.coalesce("keeper", "precedence")
    return joined.select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (canonical == F.col("precedence")).alias("kept"),
        "text_sha256",
        "precedence.text_hash",
    )
