"""Queries that detect, mask and erase personal data (PII)."""

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.functions.values import is_present, null_if_missing
from lakegauge.lake import COLUMN_KEY, FILE_COLUMN_KEY
from lakegauge.models import entities, pii_model
from lakegauge.operators import relationships
from lakegauge.operators.foreign_keys import infer_foreign_keys
from lakegauge.operators.pii import label_columns
from lakegauge.operators.redaction import evaluate_redaction, redact_names
from lakegauge.plans.masked_lake import MaskedLake
from lakegauge.plans.subject_erasure import erase_subjects
from lakegauge.plans.subject_search import find_subject_records
from lakegauge.sinks.documents import write_json_rows
from lakegauge.sinks.reports import write_labels
from lakegauge.sources.tables import read_landed_lake, read_table
from lakegauge.toolkit.scratch import materialize, resolve_output_folder, store
from lakegauge.toolkit.sizing import spread


def pii_labels(
    spark: SparkSession, folder: str, output: str | None = None, **rules
) -> DataFrame:
    """Label every column with its PII type and write the labels as CSV to `<output>/labels`.

    `rules` are forwarded to `label_columns`: `value_rules`, `name_rules` and `min_share`.
    """
    output = resolve_output_folder(spark, output)
    labels = store(
        label_columns(read_landed_lake(spark, folder), **rules), f"{output}/columns"
    )
    write_labels(labels, f"{output}/labels")
    return labels.drop("column_no")


def pii_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose foreign keys lead to PII, to scope access and erasure requests."""
    lake = read_landed_lake(spark, folder).gathered()
    return relationships.trace_pii_sources(
        label_columns(lake), infer_foreign_keys(lake)
    )


def subject_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find all records of former employees and write the full records to `<output>/records`."""
    subjects = _get_former_employee_codes(spark, folder)
    path = f"{resolve_output_folder(spark, output)}/records"
    matches = find_subject_records(read_landed_lake(spark, folder), subjects, path)
    return matches.withColumnRenamed("subject", "employee_code").drop(
        "column_names", "field_values"
    )


def erase_subject_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    retention_days: int = 30,
) -> DataFrame:
    """Copy the lake to `<output>/erased` with former employees erased; return per-table counts.

    Files that landed less than `retention_days` before the latest file are under a retention hold.
    """
    lake = read_landed_lake(spark, folder)
    path = f"{resolve_output_folder(spark, output)}/erased"
    max_landed_at = lake.files.select(F.max("landed_at")).scalar()
    held_files = lake.files.filter(
        F.col("landed_at") > max_landed_at - F.make_dt_interval(F.lit(retention_days))
    )
    return erase_subjects(
        lake, _get_former_employee_codes(spark, folder), path, held_files
    )


def publish_masked_lake(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    secret: str = "demo-secret",
) -> DataFrame:
    """Publish the lake to `<output>/masked` with PII pseudonymized, and return its records.

    The default `secret` is public and only suitable for demos.
    """
    masked_lake = MaskedLake(spark, f"{resolve_output_folder(spark, output)}/masked")
    masked_lake.publish(read_landed_lake(spark, folder), secret)
    return masked_lake.records().drop("file_name", "column_names")


def pii_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on `column_reviews` and label PII. See `<output>/model` and `<output>/quality`."""
    output = resolve_output_folder(spark, output)
    reviews = read_table(spark, folder, "column_reviews")
    examples = materialize(
        pii_model.examples(read_landed_lake(spark, folder), reviews), "examples"
    )
    pii_model.train(examples).save(f"{output}/model")
    predictions = pii_model.predict(PipelineModel.load(f"{output}/model"), examples)
    write_json_rows(pii_model.evaluate(predictions), f"{output}/quality")
    return predictions


def pii_named_entities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tag named entities, then label `text_cells` by cell and column, and the lake by column.

    The tagger is trained on `name_reviews` and saved to `<output>/model`. Every fifth cell is held
    out to measure precision and recall, which are written to `<output>/quality`. The lake's entity
    tags are written to `<output>/tags`.
    """
    output = resolve_output_folder(spark, output)
    text_cells, train_cells, test_cells = _load_review_splits(spark, folder)
    entities.EntityTagger.train(train_cells, text_cells).save(f"{output}/model")
    tagger = entities.EntityTagger.load(spark, f"{output}/model")
    tagged = materialize(tagger.tag(text_cells), "tagged")
    write_json_rows(entities.evaluate(tagged, test_cells), f"{output}/quality")

    lake = read_landed_lake(spark, folder)
    values = lake.values().select(*COLUMN_KEY, "file_id", "row_no", "value")
    landed_tags = store(tagger.tag(values), f"{output}/tags")
    non_null_counts = lake.file_values().groupBy(*FILE_COLUMN_KEY).count()
    non_null_counts = lake.file_columns().join(non_null_counts, FILE_COLUMN_KEY, "left")
    cell_key = [*COLUMN_KEY, "cell_id"]
    labels_by_grain = {
        "cell": entities.label_from_tags(text_cells, tagged, cell_key).join(
            tagged, cell_key, "left"
        ),
        "text": entities.label_from_tags(text_cells, tagged),
        "landed": entities.label_from_tags(
            non_null_counts, landed_tags, counted="count"
        ),
    }
    label_dfs = (
        labels.withColumn("grain", F.lit(grain))
        for grain, labels in labels_by_grain.items()
    )
    tags = F.when(F.col("grain") == "cell", F.coalesce("tags", F.array())).alias("tags")
    count_columns = ["present_cells", *entities.ENTITY_COUNT_COLUMNS]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), label_dfs
    ).select(
        "grain",
        *COLUMN_KEY,
        F.zeroifnull("cell_id").alias("cell_id"),
        tags,
        *count_columns,
        "entity_label",
    )


def redact_text_cells(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Replace names in `text_cells` with placeholders and write the result to `<output>/cells`.

    `model` is the path of a tagger saved by `pii_named_entities`. If omitted, a tagger is trained
    the same way. `<output>/exposure` reports how many names remain unredacted in held-out cells.
    """
    output = resolve_output_folder(spark, output)
    text_cells, train_cells, test_cells = _load_review_splits(spark, folder)
    if model:
        tagger = entities.EntityTagger.load(spark, model)
    else:
        tagger = entities.EntityTagger.train(train_cells, text_cells)
    tagged = materialize(tagger.tag(text_cells), "tagged")
    write_json_rows(
        evaluate_redaction(tagged, test_cells, ["cell_id"]), f"{output}/exposure"
    )
    redacted = redact_names(text_cells, tagged, ["cell_id"]).withColumnRenamed(
        "value", "cell_text"
    )
    return store(redacted, f"{output}/cells")


def _load_review_splits(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all `text_cells`, followed by the train and test splits of the reviewed cells."""
    text_cells = spread(read_table(spark, folder, "text_cells"), "cell_id").select(
        *COLUMN_KEY, "cell_id", null_if_missing(F.col("cell_text")).alias("value")
    )
    reviewed = entities.get_reviewed_cells(
        text_cells, read_table(spark, folder, "name_reviews")
    )
    reviewed = materialize(reviewed, "reviews")
    is_test = F.col("cell_id") % 5 == 0
    return text_cells, reviewed.filter(~is_test), reviewed.filter(is_test)


def _get_former_employee_codes(spark: SparkSession, folder: str) -> DataFrame:
    employees = read_table(spark, folder, "employees")
    return employees.filter(is_present(F.col("termination_date"))).select(
        "employee_code"
    )
