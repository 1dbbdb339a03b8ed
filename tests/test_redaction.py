"""Tests for redacting tagged names with placeholders. All names are synthetic."""

import re

from lakegauge.operators.redaction import evaluate_redaction, redact_names
from tests.helpers import assert_same_rows

NAMES_SCHEMA = "array<struct<start_pos: int, name_text: string, name_kind: string>>"
KNOWN_NAMES_PATTERN = re.compile(
    "(?P<PERSON>ann lee|bo|李明)|(?P<PLACE>port ume)", re.IGNORECASE
)


def test_redaction_numbers_names_per_cell_and_type_and_preserves_other_text(spark):
    cases = {
        "Bo met Ann Lee in Port Ume; ANN LEE": "[PERSON 1] met [PERSON 2] in [PLACE 1]; [PERSON 2]",
        "🙂 100%s\n李明Bo.": "🙂 100%s\n[PERSON 1][PERSON 2].",
        "Bo, " * 2000: "[PERSON 1], " * 2000,
        "no name": "no name",
        "": "",
        None: None,
    }
    tags = [
        [
            (m.start(), m[0], m.lastgroup)
            for m in KNOWN_NAMES_PATTERN.finditer(text or "")
        ]
        for text in cases
    ]
    rows = [(i, text, "clash") for i, text in enumerate(cases)]
    cells = spark.createDataFrame(rows, "no int, value string, tags string")
    tagged = spark.createDataFrame(
        enumerate(tags), f"no int, tags {NAMES_SCHEMA}"
    ).filter("size(tags) > 0")
    assert_same_rows(
        redact_names(cells, tagged, ["no"]),
        [(i, text, "clash", len(tags[i])) for i, text in enumerate(cases.values())],
    )


def test_name_counts_as_redacted_only_if_fully_covered(spark):
    annotations = [(i, [(5, "Ann Lee", "PERSON")]) for i in range(5)] + [(5, [])]
    tags = [(5, "Ann Lee"), (0, "Port Ann Lee"), (9, "Lee"), (13, "Bo")]
    reviewed = spark.createDataFrame(annotations, f"no int, marks {NAMES_SCHEMA}")
    rows = [(i, [(*tag, "PLACE")]) for i, tag in enumerate(tags)]
    tagged = spark.createDataFrame(rows, f"no int, tags {NAMES_SCHEMA}")
    assert_same_rows(
        evaluate_redaction(tagged, reviewed, ["no"]), [("PERSON", 2, 1, 2, 0.4)]
    )
