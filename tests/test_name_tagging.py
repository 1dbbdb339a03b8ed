"""Tests for token-level named entity tagging. All text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakegauge.models import entities, name_paths
from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, settings

NUM_FEATURES = 2**16
CELLS_SCHEMA = "schema_name string, table_name string, column_name string, row_no int, value string"


@pytest.fixture(scope="module")
def tagger(spark):
    """Return a tagger that labels the token "ann" as a person and tags nothing else."""
    (feature_hash,) = (
        spark.range(1).select(F.hash(F.hash(F.lit(0), F.lit("ann")))).first()
    )
    weights = np.zeros((NUM_FEATURES + 7, 7), np.float32)
    weights[NUM_FEATURES:, name_paths.OUTSIDE_TAG] = 10
    weights[feature_hash % NUM_FEATURES, 1] = 20
    lexicon = spark.createDataFrame([], "word string, kind string, uses long")
    return entities.EntityTagger(["met", "'", "\\"], lexicon, weights)


def test_rebatching_never_splits_a_cell_across_batches():
    cells = ["a", None, "b", *[None] * 9, "c", "d", None, None, "e"]
    tokens = pa.table({"cell": cells})
    for batch_size in (1, 3, 100):
        batches = list(name_paths.rebatch_by_cell(tokens.to_batches(4), batch_size))
        assert all(batch["cell"][0].is_valid for batch in batches)
        assert pa.Table.from_batches(batches) == tokens
    assert not list(name_paths.rebatch_by_cell([]))


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST_CONF])
def test_tags_every_occurrence_of_duplicate_values(spark, tagger, changed):
    values = ["🙂  met Ann", "met " * 20 + "ann", "🙂  met Ann", "met", "12", None]
    rows = [("s", None, "c", i, value) for i, value in enumerate(values)]
    cells = spark.createDataFrame([*rows, rows[0]], CELLS_SCHEMA)
    with settings(
        spark, {**changed, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(
            tagger.tag(cells).select("row_no", F.inline("tags")).drop("name_kind"),
            [(0, 7, "Ann"), (0, 7, "Ann"), (1, 80, "ann"), (2, 7, "Ann")],
        )


def test_columns_are_labelled_from_preaggregated_cell_counts(spark):
    counts = spark.createDataFrame(
        [("a", 2), ("a", 3), ("b", 6), ("c", None)], "c string, n long"
    )
    tagged = spark.createDataFrame(
        [(name, [("PLACE",)]) for name in "ab"],
        "c string, tags array<struct<name_kind: string>>",
    )
    assert_same_rows(
        entities.label_from_tags(counts, tagged, ["c"], counted="n"),
        [
            ("a", 5, 0, 1, 0, "PLACE"),
            ("b", 6, 0, 1, 0, "None"),
            ("c", 0, 0, 0, 0, "None"),
        ],
    )
