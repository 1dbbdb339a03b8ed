"""Derive transitive relationships from shared values and foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, TABLE_KEY, Lake
from lakegauge.operators.overlap import jaccard
from lakegauge.operators.pii import NO_LABEL
from lakegauge.operators.value_classes import (
    CLASS_KEY,
    FIRST_SIDE_KEY,
    SECOND_SIDE_KEY,
    ValueClasses,
)
from lakegauge.toolkit import graphs
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.measured import materialize_lookup
from lakegauge.toolkit.scratch import materialize


def find_column_domains(
    lake: Lake, min_values: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Cluster each schema's columns into domains by direct or transitive value overlap.

    Columns with at least `min_values` distinct values are linked if their Jaccard similarity is at
    least `min_jaccard`. Each domain is named after the member that sorts first, and `domain_values`
    counts the distinct values across all members.
    """
    classes = ValueClasses.of(lake)
    eligible_columns = materialize(
        classes.totals().filter(F.col("distinct_values") >= min_values), "columns"
    )
    # Link columns with identical value sets to one representative, and compare only representatives.
    representatives = eligible_columns.groupBy("value_set").agg(
        F.min(F.struct(*COLUMN_KEY)).alias("target")
    )
    duplicate_edges = eligible_columns.join(representatives, "value_set").select(
        F.struct(*COLUMN_KEY).alias("source"), "target"
    )
    overlaps = classes.restricted_to(representatives.select("target.*")).mostly_shared(
        min_jaccard, "array(first_table, column1) < array(second_table, column2)"
    )
    similar_pairs = classes.with_totals(overlaps).filter(jaccard() >= min_jaccard)
    components = graphs.connected_components(
        duplicate_edges.union(
            similar_pairs.select(
                _node(FIRST_SIDE_KEY, COLUMN_KEY), _node(SECOND_SIDE_KEY, COLUMN_KEY)
            )
        )
    )
    columns = materialize(components, "components")
    domains = columns.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("domain_size")
    )
    # Value classes are disjoint, so summing a domain's distinct classes counts each value once.
    distinct_counts = (
        classes.members_with(columns.select("node.*", "component"))
        .select("component", *CLASS_KEY, "value_count")
        .distinct()
        .groupBy("component")
        .agg(F.sum("value_count").alias("domain_values"))
    )
    return columns.join(domains.join(distinct_counts, "component"), "component").select(
        "node.*",
        F.col("least.table_name").alias("domain_table"),
        F.col("least.column_name").alias("domain_column"),
        "domain_size",
        "domain_values",
    )


def find_join_paths(foreign_keys: DataFrame) -> DataFrame:
    """Return the shortest undirected foreign key path between each pair of connected tables."""
    return graphs.shortest_paths(
        graphs.to_undirected(_child_to_parent_edges(foreign_keys))
    ).select(
        "origin.schema_name",
        F.col("origin.table_name").alias("from_table"),
        F.col("node.table_name").alias("to_table"),
        "hops",
        F.col("path.table_name").alias("table_path"),
    )


def compute_load_order(lake: Lake, foreign_keys: DataFrame) -> DataFrame:
    """Assign each table a `load_level` greater than those of its parents.

    Tables in a dependency cycle cannot be ordered, so they form a group and share a level.
    """
    edges = materialize(_child_to_parent_edges(foreign_keys).distinct(), "dependencies")
    tables = lake.files.select(F.struct(*TABLE_KEY).alias("node")).distinct()
    table_components = tables.join(
        graphs.strongly_connected_components(edges), "node", "left"
    )
    groups = materialize_lookup(
        table_components.select("node", F.coalesce("component", "node").alias("group")),
        "groups",
    )
    group_edges = (
        graphs.with_endpoint_labels(edges, groups, "child", "parent")
        .filter("child != parent")
        .select(F.col("child").alias("source"), F.col("parent").alias("target"))
    )
    levels = graphs.longest_path_lengths(group_edges).toDF("group", "load_level")
    group_sizes = groups.groupBy("group").agg(
        F.count("*").cast("int").alias("group_size")
    )
    return groups.join(group_sizes.join(levels, "group", "left"), "group").select(
        "node.*",
        F.col("group.table_name").alias("group_name"),
        "group_size",
        F.zeroifnull("load_level").alias("load_level"),
    )


def trace_pii_sources(labels: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return every PII `source_table` reachable from each table through its foreign keys."""
    pii_sources = (
        labels.filter(F.col("pii_label") != NO_LABEL)
        .groupBy(*TABLE_KEY)
        .agg(F.sort_array(F.collect_set("pii_label")).alias("source_labels"))
        .select(F.struct(*TABLE_KEY).alias("goal"), "source_labels")
    )
    pii_sources = materialize(pii_sources, "sources")
    goals = pii_sources.withColumn("node", F.col("goal"))
    distances = graphs.shortest_distances_to_goals(
        _child_to_parent_edges(foreign_keys), goals
    )
    return join_lookup(distances, pii_sources, ["goal"], ["node"]).select(
        "node.*",
        F.col("goal.table_name").alias("source_table"),
        "hops",
        "source_labels",
    )


def _child_to_parent_edges(foreign_keys: DataFrame) -> DataFrame:
    return foreign_keys.select(
        _node(["schema_name", "child_table"], TABLE_KEY).alias("source"),
        _node(["schema_name", "parent_table"], TABLE_KEY).alias("target"),
    )


def _node(columns: list[str], fields: list[str]) -> Column:
    return F.struct(
        *(F.col(name).alias(field) for name, field in zip(columns, fields, strict=True))
    )
