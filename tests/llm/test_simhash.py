"""Tests for SimHash clustering against a brute-force comparison of all fingerprint pairs."""

import random
from itertools import combinations

import pytest
import xxhash

from lakegauge.llm import queries
from lakegauge.llm.simhash import close_pairs, find_near_duplicates
from tests.helpers import assert_same_rows
from tests.llm.helpers import LONG_TEXT, EDGE_CASE_ROWS, create_corpus


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}"
        for i in starts
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("".join(majority_bits) or "0", 2)


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in set(rows)]
    clusters = {bits: {bits} for _, bits in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= 2:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, bits in fingerprints:
        members = [
            member
            for member, member_bits in fingerprints
            if member_bits in clusters[bits]
        ]
        canonical_id = min(
            (member for member in members if member is not None), default=None
        )
        yield doc_id, f"{bits:016x}", canonical_id, canonical_id == doc_id


def test_matches_brute_force_on_edit_chains_and_edge_cases(spark):
    rng = random.Random(1)
    words = [f"W{i}" for i in range(900)]
    rows = []
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        *EDGE_CASE_ROWS,
        (910, LONG_TEXT.replace("w", "W")),
        (911, "É b"),
        (912, "é b"),
        (None, ""),
    ]
    expected = list(brute_force(rows))
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert_same_rows(
        find_near_duplicates(create_corpus(spark, rows)).drop("text_hash"), expected
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_size"), [(2, None, 40), (3, 6, 1000)]
)
def test_finds_all_pairs_in_skewed_buckets(spark, distance, segments, bucket_size):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    variants = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), n % 4)) for n in range(600)
    }
    signed = sorted(bits - (bits >> 63 << 64) for bits in variants)
    expected = [
        (left, right)
        for left, right in combinations(signed, 2)
        if ((left ^ right) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame([(bits,) for bits in signed], "bits long")
    assert_same_rows(
        close_pairs(fingerprints_df, distance, segments, bucket_size), expected
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(create_corpus(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, small_tables, small_texts):
    assert_same_rows(
        queries.simhash_dedup(spark, small_tables), brute_force(small_texts.items())
    )
