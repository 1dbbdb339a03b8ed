"""Find routes: foreign key paths from a table to its ancestors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import TABLE_KEY, Lake
from lakegauge.operators.foreign_keys import CHILD, LINK
from lakegauge.operators.references import references
from lakegauge.toolkit.ordering import top_n_per_group
from lakegauge.toolkit.placement import Partitioning


def select_best_links(links: DataFrame) -> DataFrame:
    """Select one link per child column, by highest `coverage` if available, then by parent name."""
    coverage_order = [F.desc("coverage")] if "coverage" in links.columns else []
    order_by = [*coverage_order, "parent_table", "parent_column"]
    return top_n_per_group(links, CHILD, order_by, 1, "choice").select(*LINK)


def find_table_routes(links: DataFrame) -> DataFrame:
    """Return each table's routes as `route_columns` (child columns traversed) and `reached_table`."""
    source, target = (
        F.array("schema_name", table) for table in ("child_table", "parent_table")
    )
    edges = links.select(source, "child_table", "child_column", target, "parent_table")
    paths = _find_acyclic_paths(edges, Partitioning())
    output_cols = [
        F.col("start")[0],
        F.col("start")[1],
        "route_columns",
        F.col("end")[1],
    ]
    return paths.select(*output_cols).toDF(*TABLE_KEY, "route_columns", "reached_table")


def resolve_record_routes(lake: Lake, links: DataFrame) -> DataFrame:
    """Follow each `record`'s non-null foreign keys, returning `route_columns` and their `target`."""
    edge_cols = ["record", "table_name", "column_name", "target", "key.parent_table"]
    partition_cols = lake.placement.columns
    paths = _find_acyclic_paths(
        references(lake, links).select(*partition_cols, *edge_cols), lake.placement
    )
    paths = paths.withColumnsRenamed({"start": "record", "end": "target"})
    return paths.select(*partition_cols, "record", "route_columns", "target")


def _find_acyclic_paths(edges: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Return all paths that visit each table at most once.

    `edges` must contain, in order: the partition columns, source node, source table, foreign key
    column, target node and target table.
    """
    partition_cols = partitioning.columns
    edges = edges.toDF(*partition_cols, "end", "table", "column", "next", "next_table")
    edges = partitioning.store(edges, "steps")
    path_cols = [*partition_cols, "start", "end", "route_columns", "tables"]
    initial_paths = edges.select(
        *partition_cols,
        "end",
        "next",
        F.array("column"),
        F.array("table", "next_table"),
    )
    paths = frontier = initial_paths.filter("table != next_table").toDF(*path_cols)
    while not frontier.isEmpty():
        candidates = partitioning.join(frontier, edges, ["end"], ["start"])
        extended_paths = candidates.filter(
            ~F.array_contains("tables", F.col("next_table"))
        ).select(
            *partition_cols,
            "start",
            "next",
            F.array_append("route_columns", F.col("column")),
            F.array_append("tables", F.col("next_table")),
        )
        frontier = partitioning.store(extended_paths.toDF(*path_cols), "walks")
        paths = paths.union(frontier)
    return paths
