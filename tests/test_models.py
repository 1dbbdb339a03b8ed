"""Tests for model quality on held-out examples.

All person, place and organization names are synthetic test data.
"""

import random

import pytest
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY
from lakegauge.models import anomalies, entities, link_model, pii_model
from lakegauge.queries.registry import QUERIES
from lakegauge.sources.tables import read_landed_lake, read_table
from lakegauge.toolkit.scratch import materialize
from tests.helpers import (
    assert_query_correct,
    assert_same_rows,
    read_documents,
    create_test_lake,
)


def test_pii_classifier_detects_pii_in_held_out_columns(spark, medium_tables, output):
    predictions = QUERIES["pii_classifier"](spark, medium_tables, output)
    non_pii_hits, pii_hits = assert_query_correct(
        "pii_classifier", predictions, medium_tables
    )
    assert (
        sum(non_pii_hits) >= 0.9 * len(non_pii_hits)
        and sum(pii_hits) >= 0.7 * len(pii_hits) > 0
    )
    report = {row["label"]: row for row in read_documents(f"{output}/quality")}
    assert report["None"]["recall"] == sum(non_pii_hits) / len(non_pii_hits)


def test_link_classifier_meets_auc_threshold_on_held_out_links(
    spark, medium_tables, output
):
    scores = QUERIES["link_classifier"](spark, medium_tables, output)
    auc = assert_query_correct("link_classifier", scores, medium_tables)
    (report,) = read_documents(f"{output}/quality")
    assert report["auc"] == pytest.approx(auc) and auc >= 0.85


@pytest.mark.parametrize(
    ("model", "table", "label", "other"),
    [
        (pii_model, "column_reviews", "reviewed_label", "X"),
        (link_model, "link_reviews", "reviewed_link", True),
    ],
)
def test_predictions_are_independent_of_test_labels_and_partitioning(
    spark, medium_tables, model, table, label, other
):
    lake = read_landed_lake(spark, medium_tables)
    reviews = read_table(spark, medium_tables, table)
    examples = materialize(model.examples(lake, reviews), "examples")
    altered_label = F.when(F.col("split_name") == "test", other).otherwise(F.col(label))
    baseline_predictions, altered_predictions = (
        sorted(model.predict(model.train(df), df).drop(label).collect())
        for df in (examples, examples.withColumn(label, altered_label).repartition(5))
    )
    assert baseline_predictions == altered_predictions


def test_clusters_are_compact_and_centroids_are_written(spark, medium_tables, output):
    clustered = QUERIES["column_clusters"](spark, medium_tables, output)
    assert_query_correct("column_clusters", clustered, medium_tables)
    centroids = read_documents(f"{output}/clusters")
    assert (
        len(centroids) == 8
        and sum(c["cluster_size"] for c in centroids) == clustered.count()
    )


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(5)

    def make_file(max_rows=200, null_rate=0.05, date_template="2024-01-{:02}", scale=1):
        rows = [
            [
                date_template.format(rng.randint(1, 28)),
                rng.randint(10, 99) * scale,
                None if rng.random() < null_rate else "paid",
            ]
            for _ in range(rng.randint(max_rows * 4 // 5, max_rows))
        ]
        return [["day", "amount", "state"], *rows]

    files = {f"s/t/usual {i}": make_file() for i in range(10)} | {
        "s/t/empty": make_file(max_rows=0),
        "s/t/gappy": make_file(null_rate=0.8),
        "s/t/reformatted": make_file(date_template="{:02}/01/2024"),
        "s/t/rescaled": make_file(scale=1000),
        "s/t/narrowed": [row[:2] for row in make_file()],
        "s/t/foreign": [["x", "y", "z"], *make_file()[1:]],
        "s/alone/f": make_file(null_rate=1),
        "s/single/f": make_file(),
        "s/bare/f": [[]],
    }
    lake = create_test_lake(spark, files)
    metrics = materialize(anomalies.compute_file_metrics(lake), "measures")
    scores = materialize(
        anomalies.score_files(lake, metrics, anomalies.fit_baselines(metrics)), "scores"
    )
    assert scores.count() == len(files)
    assert_same_rows(
        scores.filter("is_anomaly").select(
            "file_name", "worst_column", "worst_measure"
        ),
        [
            ("empty", None, "log_records"),
            ("gappy", "state", "null_share"),
            ("reformatted", "day", "iso_date_share"),
            ("rescaled", "amount", "log_typical"),
            ("narrowed", "state", "null_share"),
            ("foreign", None, "unknown_share"),
        ],
    )
    single_file_scores = {
        row.table_name: row for row in scores.filter("table_name != 't'").collect()
    }
    assert all(
        row.anomaly_score > 0 and row.worst_measure
        for row in single_file_scores.values()
    )
    assert single_file_scores["alone"].worst_column == "state"
    assert (
        single_file_scores["alone"].nulls_score
        > 4 * single_file_scores["single"].nulls_score
    )


@pytest.fixture(scope="module")
def names_run(spark, medium_tables, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("names"))
    return output, materialize(
        QUERIES["pii_named_entities"](spark, medium_tables, output), "run"
    )


@pytest.fixture(scope="module")
def tagger(spark, names_run):
    return entities.EntityTagger.load(spark, f"{names_run[0]}/model")


def test_tagger_detects_unseen_entities_in_held_out_cells(
    spark, medium_tables, names_run
):
    output, result = names_run
    quality = read_documents(f"{output}/quality")
    assert {row["name_kind"] for row in quality} == set(entities.ENTITY_TYPES)
    assert all(min(row["precision"], row["recall"]) >= 0.85 for row in quality), quality

    cells = read_table(spark, medium_tables, "text_cells").withColumnRenamed(
        "cell_text", "value"
    )
    reviewed = entities.get_reviewed_cells(
        cells, read_table(spark, medium_tables, "name_reviews")
    )
    rows = reviewed.join(result.filter("grain = 'cell'"), "cell_id").collect()
    seen = {
        span.name_text.lower() for row in rows if row.cell_id % 5 for span in row.marks
    }
    hits = [
        span in r.tags
        for r in rows
        for span in r.marks
        if span.name_text.lower() not in seen
    ]
    assert sum(hits) >= 0.9 * len(hits) > 100


def test_person_name_columns_are_labelled_from_cell_tags(
    spark, medium_tables, names_run
):
    output, result = names_run
    rule_labels = QUERIES["pii_labels"](spark, medium_tables)
    columns = rule_labels.join(
        result.filter("grain = 'landed'"), COLUMN_KEY, "full"
    ).collect()
    names = [
        row for row in columns if row.pii_label == "PERSON_NAME" and row.present_cells
    ]
    assert sum(row.entity_label == "PERSON" for row in names) >= 0.9 * len(names) > 0
    assert sum(row.person_cells for row in names) >= 0.9 * sum(
        row.present_cells for row in names
    )
    other_pii_columns = [
        row for row in columns if row.pii_label not in ("PERSON_NAME", "None")
    ]
    assert {row.entity_label for row in other_pii_columns} == {"None"}
    tags = spark.read.parquet(f"{output}/tags").filter(
        "array_contains(tags.name_kind, 'PERSON')"
    )
    cells = tags.select("file_id", "row_no", "column_name").distinct()
    assert cells.count() == sum(row.person_cells for row in columns)


def test_redaction_removes_held_out_names_and_preserves_other_cells(
    spark, medium_tables, names_run, output
):
    result = QUERIES["redact_text_cells"](
        spark, medium_tables, output, f"{names_run[0]}/model"
    )
    published = {row.cell_id: row.cell_text for row in result.collect()}
    cells = read_table(spark, medium_tables, "text_cells").withColumnRenamed(
        "cell_text", "value"
    )
    assert len(published) == result.count() == cells.count()

    reviewed = entities.get_reviewed_cells(
        cells, read_table(spark, medium_tables, "name_reviews")
    )
    rows = reviewed.filter("cell_id % 5 = 0").collect()
    redacted = [
        span.name_text not in published[row.cell_id]
        for row in rows
        for span in row.marks
    ]
    intact = [row.value == published[row.cell_id] for row in rows if not row.marks]
    assert (
        sum(redacted) >= 0.95 * len(redacted) > 100
        and sum(intact) >= 0.9 * len(intact) > 0
    )
    report = read_documents(f"{output}/exposure")
    assert len(report) == len(entities.ENTITY_TYPES) and all(
        row["hidden_share"] >= 0.9 for row in report
    )


def test_tagger_finds_full_spans_in_any_casing_and_ignores_calendar_words(
    spark, tagger
):
    texts = {
        "calendar": [
            "the invoice is due on Monday",
            "payment came in January",
            "DUE ON FRIDAY",
        ],
        "products": [
            "switched from Steel Kettle to Garden Chair",
            "Duvil belsa tindol bude",
        ],
        "states": ["True", "open", "on hold", "KUR-00012", "ann.lee@example.com"],
        "mostly codes": [
            "Quoval Prindor asked for a new badge",
            "QUOVAL PRINDOR ASKED FOR A NEW BADGE",
            "the parcel is stuck in port yevlo",
            "word " * 5000 + ". Contract with Wuxel Ltd ends in May",
            *map(str, range(6)),
        ],
        "blank": [None],
        "unfamiliar": ["moved to New York last week", "Tunde Okafor", "Kevin Walsh"],
    }
    rows = [
        ("s", "t", name, i, text)
        for name in texts
        for i, text in enumerate(texts[name])
    ]
    cells = spark.createDataFrame(rows, [*COLUMN_KEY, "row_no", "value"])
    tags = materialize(tagger.tag(cells), "tags")
    assert_same_rows(
        tags.select("row_no", F.inline("tags")),
        [
            (0, 0, "Quoval Prindor", "PERSON"),
            (1, 0, "QUOVAL PRINDOR", "PERSON"),
            (2, 23, "port yevlo", "PLACE"),
            (3, 25_016, "Wuxel Ltd", "ORGANIZATION"),
            (0, 9, "New York", "PLACE"),
            (1, 0, "Tunde Okafor", "PERSON"),
            (2, 0, "Kevin Walsh", "PERSON"),
        ],
    )
    assert_same_rows(
        entities.label_from_tags(cells, tags).select("column_name", "entity_label"),
        [
            (name, "PERSON" if name in ("mostly codes", "unfamiliar") else "None")
            for name in texts
        ],
    )


def test_uses_latest_valid_review_per_cell(spark, awkward_tables):
    cells = read_table(spark, awkward_tables, "text_cells").withColumnRenamed(
        "cell_text", "value"
    )
    reviewed = entities.get_reviewed_cells(
        cells, read_table(spark, awkward_tables, "name_reviews")
    )
    expected = [(0, ["Zoë Quill"]), (2, ["Port Ume"]), (4, [])]
    assert_same_rows(reviewed.select("cell_id", "marks.name_text"), expected)
    assert entities.EntityTagger.train(reviewed.limit(0), cells).tag(cells).isEmpty()


@pytest.mark.parametrize(
    "name, key_width",
    [("file_anomaly_scores", 3), ("pii_named_entities", 5), ("redact_text_cells", 4)],
)
def test_open_ended_queries_handle_edge_case_tables(
    spark, awkward_tables, name, key_width
):
    rows = QUERIES[name](spark, awkward_tables).collect()
    assert len({row[:key_width] for row in rows}) == len(rows)
    assert all(
        abs(cell) < float("inf")
        for row in rows
        for cell in row
        if isinstance(cell, float)
    )
