"""Audit filter interactions: what each filter removes, and at what cost, in every filter order.

A filter's result does not depend on the other filters, so each text is evaluated once. Failures
are stored as a bitmask, and the document counts per bitmask are enough to simulate every order.
Only built-in Spark functions are used.
"""

import itertools
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.llm.corpus import materialize, text_or_empty, words
from lakegauge.toolkit.joins import join_lookup, prefilter_by_bloom, salt_join_sides

Rule = Callable[[Column, Column], Column]

DUPLICATE_FILTER = "E"


def is_short(text: Column, words: Column) -> Column:
    """Check whether the text has fewer than 100 words."""
    return F.size(words) < 100


def is_repetitive(text: Column, words: Column) -> Column:
    """Check whether fewer than 80% of the words are distinct."""
    return 100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast(
        "long"
    )


def is_shouting(text: Column, words: Column) -> Column:
    """Check whether more than 10% of the characters are uppercase ASCII letters."""
    n_uppercase = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[A-Z]+", "")
    )
    return 100 * n_uppercase.cast("long") > 10 * F.length(text).cast("long")


def has_symbols(text: Column, words: Column) -> Column:
    """Check whether the text contains a character typical of markup or spam."""
    return text.rlike("[#$%&*|]")


RULES = {"A": is_short, "B": is_repetitive, "C": is_shouting, "D": has_symbols}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    part: str = "lang",
) -> DataFrame:
    """Return one row of metrics per `part`, `filter_order` and 1-based `step`, including zeros.

    The filters are `rules`, each named by a letter, plus `DUPLICATE_FILTER`. Metrics count rows:

    - `kept`, `removed`: rows remaining after the step, and rows removed by it;
    - `redundant`: rows that fail the step's filter but were removed by an earlier step;
    - `unique_fails`: rows that fail only this filter;
    - `good_lost`, `toxic_lost`: rows removed by the step with `quality` or `toxic` = 1 in `labels`;
    - `shapley`: the filter's `removed` summed over all orders (Shapley value * number of orders).

    A null `part` becomes the empty string. An id is good or toxic if any of its labels is; null
    labels are ignored. See `find_filter_failures` for how rows are evaluated. Empty input produces
    an empty result.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    failures = materialize(find_filter_failures(docs, rules, part), "failures")
    labelled = join_lookup(
        failures, materialize(doc_labels, "marks"), ["doc_id"], ["hash"], "left"
    )
    bitmask_counts = labelled.groupBy("part", "bits").agg(
        F.sum("rows").alias("rows"),
        *(_sum_if("rows", F.col(label)).alias(label) for label in ("good", "toxic")),
    )
    return _simulate_filter_orders(bitmask_counts, "".join([*rules, DUPLICATE_FILTER]))


def find_filter_failures(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    part: str = "lang",
    text_hash: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Return the row count (`rows`) and failure bitmask (`bits`) per `doc_id`, `part` and `hash`.

    The low bits correspond to `rules`, in order. The next bit flags a text identical to that of a
    smaller id in any part; a hash collision alone does not set it. Null text is treated as empty.
    A null id is neither smaller nor larger than any other, and rows with the same id are not
    duplicates of each other. Texts of any length are evaluated in full, which takes a few times
    their size in task memory.
    """
    if any(len(letter) != 1 or letter == DUPLICATE_FILTER for letter in rules):
        raise ValueError(
            f"Rules are named by single letters other than {DUPLICATE_FILTER}"
        )
    part_name = F.coalesce(F.col(part).cast("string"), F.lit(""))
    texts = docs.select(
        "doc_id", part_name.alias("part"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("hash", text_hash("text"))
    key_cols = ["doc_id", "part", "hash"]
    conditions = (rule(F.col("text"), F.col("words")) for rule in rules.values())
    bits = sum(
        (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(conditions)),
        F.lit(0),
    )
    evaluated = texts.withColumn("words", words(F.col("text"))).select(
        *key_cols, bits.alias("bits")
    )
    evaluated = materialize(evaluated, "rule-failures")
    duplicates = _find_later_duplicates(texts, evaluated).select(
        *key_cols, F.lit(1 << len(rules)), F.lit(0)
    )
    return (
        evaluated.withColumn("rows", F.lit(1))
        .union(duplicates)
        .groupBy(*key_cols)
        .agg(F.sum("rows").alias("rows"), F.bit_or("bits").alias("bits"))
    )


def _find_later_duplicates(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the rows that have the same hash and text as a row with a smaller id.

    Rows are compared only with the smallest id for their text, which avoids a quadratic self-join.
    Skewed keys are salted, and a Bloom filter keeps most unique texts out of the shuffle.
    """
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter(F.col("count") > 1), "repeated-hashes"
    )
    candidates = prefilter_by_bloom(texts, duplicate_hashes, ["hash"])
    min_ids = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id"))
    salted, min_ids = salt_join_sides(
        candidates, min_ids, ["hash"], ["doc_id"], key_counts=duplicate_hashes
    )
    min_ids = min_ids.toDF(*(f"first_{name}" for name in min_ids.columns))
    keys_match = [
        F.col(name) == F.col(f"first_{name}") for name in ("hash", "_salt", "text")
    ]
    return salted.join(
        min_ids, [*keys_match, F.col("first_doc_id") < F.col("doc_id")], "left_semi"
    )


def _simulate_filter_orders(bitmask_counts: DataFrame, letters: str) -> DataFrame:
    """Compute per-step metrics for every filter order from the row counts per `bits` value."""

    def to_bitmask(filters: Column) -> Column:
        return sum(
            filters.contains(name).cast("int") * (1 << i)
            for i, name in enumerate(letters)
        )

    orders = ["".join(order) for order in itertools.permutations(letters)]
    steps = (
        bitmask_counts.withColumn(
            "filter_order", F.explode(F.split(F.lit(" ".join(orders)), " "))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("own", to_bitmask(F.substr("filter_order", "step", F.lit(1))))
        .withColumn("earlier", to_bitmask(F.left("filter_order", F.col("step") - 1)))
    )
    fails, already_removed = (
        F.col("bits").bitwiseAND(F.col(mask)) != 0 for mask in ("own", "earlier")
    )
    counts = steps.groupBy("part", "filter_order", "step", "own").agg(
        _sum_if("rows", ~fails & ~already_removed).alias("kept"),
        _sum_if("rows", fails & ~already_removed).alias("removed"),
        _sum_if("rows", fails & already_removed).alias("redundant"),
        _sum_if("rows", F.col("bits") == F.col("own")).alias("unique_fails"),
        _sum_if("good", fails & ~already_removed).alias("good_lost"),
        _sum_if("toxic", fails & ~already_removed).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return counts.withColumn("shapley", shapley).drop("own")


def _sum_if(count_col: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))
