"""Find all records that belong to given data subjects, for access or erasure requests.

A breadth-first search starts at the subjects and expands only the records found by the previous
hop. Once the lake is gathered, other records are scanned but not shuffled, so the cost of a hop
scales with its number of matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY, Lake, field_at
from lakegauge.operators.foreign_keys import CHILD, PARENT, infer_foreign_keys
from lakegauge.operators.references import RECORD_KEY, extract_link_cells, references
from lakegauge.toolkit.graphs import shortest_distances_to_goals
from lakegauge.toolkit.joins import join_lookup, join_sparse
from lakegauge.toolkit.scratch import materialize, scratch_scope, store

# Records beyond this depth usually form a chain through cyclic table references.
SINGLE_HOPS = 6


def find_subject_records(
    lake: Lake, subjects: DataFrame, output: str, links: DataFrame | None = None
) -> DataFrame:
    """Write each `subject`'s records to `output`, with their `column_names` and `field_values`.

    `subjects` has a single column of identifiers. A record matches a subject at 0 `hops` if one of
    its fields equals the identifier exactly. A record that references a match through `links` (by
    default the inferred foreign keys) matches at one more hop. A record that matches several
    subjects has one row per subject.
    """
    with scratch_scope(subjects.sparkSession):
        lake = lake.gathered()
        links = materialize(
            infer_foreign_keys(lake) if links is None else links, "links"
        )
        matches = locate_subject_records(lake, subjects, links)

        records = lake.records_with(
            lake.files.select("file_id", *TABLE_KEY, "column_names")
        )
        values = F.transform("column_names", lambda _, index: field_at(index)).alias(
            "field_values"
        )
        result = join_sparse(records, matches, RECORD_KEY, RECORD_KEY)
        result = result.select(
            "subject", *RECORD_KEY, *TABLE_KEY, "hops", "column_names", values
        )
        return store(result, output)


def locate_subject_records(
    lake: Lake, subjects: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the `file_id`, `row_no` and `hops` of every record that belongs to each `subject`."""
    string_ids = subjects.toDF("value").select(F.col("value").cast("string"))
    subject_ids = materialize(string_ids.distinct(), "subjects")
    cells = lake.values().select(F.struct(*RECORD_KEY).alias("record"), "value")
    direct_matches = join_sparse(cells, subject_ids, ["value"], ["record"])
    seeds = direct_matches.select(F.col("value").alias("subject"), "record").distinct()
    return find_linked_records(lake, links, seeds).select("subject", "record.*", "hops")


def find_linked_records(lake: Lake, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each `subject`'s `seeds` and records transitively referencing them, with `hops`."""
    parents, children = (
        extract_link_cells(lake, links, side) for side in (PARENT, CHILD)
    )
    frontier = materialize(seeds, "frontier")
    visited = frontier.withColumn("hops", F.lit(0))
    for hops in range(1, SINGLE_HOPS + 1):
        keys = join_sparse(parents, frontier, ["record"], ["key"]).select(
            "subject", "key", "value"
        )
        child_matches = join_sparse(
            children, materialize(keys, "keys"), ["key", "value"], ["record"]
        )
        candidates = child_matches.select(*seeds.columns).distinct()
        frontier = materialize(
            candidates.join(visited, seeds.columns, "left_anti"), "frontier"
        )
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier.withColumn("hops", F.lit(hops)))
    deep_matches = _traverse_with_shortcuts(lake, links, frontier).withColumn(
        "hops", F.col("hops") + SINGLE_HOPS
    )
    return visited.union(deep_matches.join(visited, seeds.columns, "left_anti"))


def _traverse_with_shortcuts(
    lake: Lake, links: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Finish a deep traversal with shortcut edges, using only tables that can reach `frontier`."""
    child, parent, table_node = (
        F.struct(F.col(schema).alias("schema"), F.col(table).alias("table"))
        for schema, table, *_ in (CHILD, PARENT, TABLE_KEY)
    )
    files = frontier.select("record.file_id").distinct().join(lake.files, "file_id")
    tables = files.select(table_node.alias("node"), F.lit(0).alias("goal")).distinct()
    upstream = shortest_distances_to_goals(
        links.select(child.alias("source"), parent.alias("target")), tables
    )
    upstream_links = join_lookup(
        links.withColumn("node", parent), upstream, ["node"], CHILD, "left_semi"
    )
    edges = references(lake, upstream_links).select(
        F.col("record").alias("source"), "target"
    )
    goals = frontier.select(
        F.col("record").alias("node"), F.col("subject").alias("goal")
    )
    return (
        shortest_distances_to_goals(edges, goals)
        .select("goal", "node", "hops")
        .toDF(*frontier.columns, "hops")
    )
