"""Detect PII columns using rules on column values and names."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.names import normalize_name_words
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, Lake

NO_LABEL = "None"

# Regexes matched anywhere in a value, in order of precedence. Matching a single character before
# the @ is sufficient and keeps the search linear on long strings.
VALUE_RULES = {
    "EMAIL": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "IP_ADDRESS": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
    "PHONE": r"[0-9]{3}\)?[-. ][0-9]{3}[-. ][0-9]{4}",
}

# Phrases matched against column names, in order of precedence.
NAME_RULES = {
    "PERSON_NAME": ("first name", "last name"),
    "BIRTH_DATE": ("birth date",),
    "GENDER": ("gender",),
    "PHONE": ("phone", "fax"),
    "EMAIL": ("email",),
}


def label_columns(
    lake: Lake,
    value_rules: Mapping[str, str] = VALUE_RULES,
    name_rules: Mapping[str, Sequence[str]] = NAME_RULES,
    min_share: float = 0.5,
) -> DataFrame:
    """Return one row per column with its `pii_label` and `rule_kind` (value, name or none).

    The label comes from the first value rule that matches at least `min_share` of the non-null
    rows, with the match rate reported as `hit_share`. Falls back to the first matching name rule.
    """
    match_counts = (
        F.count_if(F.col("value").rlike(pattern)) for pattern in value_rules.values()
    )
    match_rates = F.array(*(count / F.count("*") for count in match_counts)).cast(
        "array<double>"
    )
    match_stats = (
        lake.values().groupBy(*COLUMN_HASH_KEY).agg(match_rates.alias("shares"))
    )

    labels = F.lit(list(value_rules)).cast("array<string>")
    rule_results = F.arrays_zip(labels.alias("label"), F.col("shares").alias("share"))
    matched_rule = F.get(
        F.filter(
            rule_results, lambda rule: (rule.share > 0) & (rule.share >= min_share)
        ),
        0,
    )
    name_label = label_by_name(F.col("column_name"), name_rules)
    rule_kind = (
        F.when(matched_rule.isNotNull(), "value")
        .when(name_label.isNotNull(), "name")
        .otherwise("none")
    )
    return (
        lake.table_columns()
        .join(match_stats, COLUMN_HASH_KEY, "left")
        .select(
            *COLUMN_KEY,
            "column_no",
            F.coalesce(matched_rule["label"], name_label, F.lit(NO_LABEL)).alias(
                "pii_label"
            ),
            rule_kind.alias("rule_kind"),
            matched_rule["share"].alias("hit_share"),
        )
    )


def label_by_name(name: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a phrase matching consecutive words in `name`, or null."""

    def build_pattern(phrases: Sequence[str]) -> str:
        return "|".join(
            f" {' '.join(re.findall('[a-z]+', phrase.lower()))} " for phrase in phrases
        )

    words = normalize_name_words(name)
    labels = (
        F.when(words.rlike(build_pattern(rules[label])), label)
        for label in rules
        if rules[label]
    )
    return F.coalesce(*labels, F.lit(None).cast("string"))
