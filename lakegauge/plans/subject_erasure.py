"""Handle data subject erasure requests by writing a copy of the lake without their records.

Records under a retention hold, such as those of an open accounting period, cannot be erased yet.
They are retained along with the records they reference, which preserves referential integrity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY, Lake
from lakegauge.operators.foreign_keys import infer_foreign_keys
from lakegauge.operators.references import RECORD_KEY, references
from lakegauge.plans.subject_search import locate_subject_records
from lakegauge.sources.tables import read_landed_lake, write_table
from lakegauge.toolkit.graphs import shortest_distances_to_goals
from lakegauge.toolkit.joins import join_lookup, join_sparse, anti_join_sparse
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.scratch import materialize, scratch_scope, store

ERASED, HELD, REFERENCED = OUTCOMES = ("erased", "held", "referenced")


def erase_subjects(
    lake: Lake,
    subjects: DataFrame,
    output: str,
    held_files: DataFrame | None = None,
    links: DataFrame | None = None,
) -> DataFrame:
    """Write a copy of a landed lake to `output`, excluding the records of the `subjects`.

    Records are matched as in `find_subject_records`. A match is `held` if its `file_id` is in
    `held_files`, `referenced` if it is reachable from a held record through `links`, and otherwise
    `erased`. `<output>/outcomes` stores the `outcome` per subject and record, without field values.

    All other records are copied unchanged. Fields beyond the header and records of unknown files
    are not searched, so they are dropped. The source lake is not modified.

    Returns `<output>/receipt`: each table's `record_count`, its record count per outcome, and
    `kept_records`, which is counted from the written copy.
    """
    spark = subjects.sparkSession
    with scratch_scope(spark):
        lake = lake.gathered()
        links = materialize(
            infer_foreign_keys(lake) if links is None else links, "links"
        )
        matches = materialize(locate_subject_records(lake, subjects, links), "found")
        held_files = lake.files.limit(0) if held_files is None else held_files
        outcomes = materialize(_outcomes(lake, links, matches, held_files), "outcomes")
        store(
            join_lookup(matches, outcomes, RECORD_KEY, ["subject"]),
            f"{output}/outcomes",
        )

        widths = lake.files.select("file_id", F.size("column_names").alias("width"))
        searched_fields = F.slice("field_values", 1, F.col("width")).alias(
            "field_values"
        )
        records = lake.records_with(widths).select(*RECORD_KEY, searched_fields)
        erased_keys = outcomes.filter(F.col("outcome") == ERASED).select(*RECORD_KEY)
        write_table(
            anti_join_sparse(records, erased_keys, RECORD_KEY), output, "landed_rows"
        )
        write_table(lake.files, output, "landed_files")
        return store(
            _build_erasure_report(lake, read_landed_lake(spark, output), outcomes),
            f"{output}/receipt",
        )


def _outcomes(
    lake: Lake, links: DataFrame, matches: DataFrame, held_files: DataFrame
) -> DataFrame:
    """Return the `outcome` of each distinct matched record.

    Any record that references a match is itself a match, so holds propagate only among matches.
    """
    matches = materialize_lookup(
        matches.select(*RECORD_KEY).distinct(), "found-records"
    )
    held_file_ids = held_files.select("file_id").distinct()
    held_keys = join_lookup(
        matches, held_file_ids, ["file_id"], ["row_no"], "left_semi"
    )
    if held_keys.isEmpty():
        return matches.withColumn("outcome", F.lit(ERASED))
    subject_lake = lake.with_records(
        materialize(join_sparse(lake.records, matches, RECORD_KEY, RECORD_KEY), "own")
    )
    reverse_edges = (
        references(subject_lake, links)
        .select("target", "record")
        .toDF("source", "target")
    )
    goals = held_keys.select(
        F.struct(*RECORD_KEY).alias("node"), F.lit(0).alias("goal")
    )
    retained = shortest_distances_to_goals(reverse_edges, goals).select(
        "node.*", "hops"
    )
    outcome = (
        F.when(F.col("hops") == 0, HELD)
        .when(F.col("hops") > 0, REFERENCED)
        .otherwise(ERASED)
    )
    return matches.join(retained, RECORD_KEY, "left").select(
        *RECORD_KEY, outcome.alias("outcome")
    )


def _build_erasure_report(
    lake: Lake, output_lake: Lake, outcomes: DataFrame
) -> DataFrame:
    counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    totals = (
        F.zeroifnull(F.sum(outcome)).alias(f"{outcome}_records") for outcome in OUTCOMES
    )
    return (
        lake.sized_files()
        .join(outcomes.groupBy("file_id").agg(*counts), "file_id", "left")
        .groupBy(*TABLE_KEY)
        .agg(F.sum("record_count").alias("record_count"), *totals)
        .join(
            output_lake.tables().withColumnRenamed("record_count", "kept_records"),
            TABLE_KEY,
        )
    )
