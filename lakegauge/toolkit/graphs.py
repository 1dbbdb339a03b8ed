"""Graph algorithms implemented as iterative joins.

A graph is an edge DataFrame with `source` and `target` columns of any orderable type. Each
iteration is materialized to the shared folder, which keeps query plans short and limits the cost of
a lost executor to one iteration. Loops run until convergence, with no depth limit.

Path searches use path doubling while the frontier is no larger than the graph, so long chains need
few iterations. Around high-degree nodes, where doubling would be cubic, they advance one edge at a
time. Only `shortest_paths` materializes the transitive closure, because that is its result.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.measured import (
    ROW_BYTES_COLUMN,
    materialize_lookup,
    materialize_with_metrics,
)
from lakegauge.toolkit.scratch import materialize
from lakegauge.toolkit.sizing import mark_as_subset, with_known_size

STEPS_PER_UNION = 8
STEPS_BEFORE_SHORTCUTS = 3
REACH_HASHES = 16


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, scanning `edges` only once."""
    reversed_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    return edges.select(F.inline(F.array(F.struct("source", "target"), reversed_edge)))


def with_endpoint_labels(
    edges: DataFrame, labels: DataFrame, source_label_col: str, target_label_col: str
) -> DataFrame:
    """Add each edge's source and target labels. `labels` has two columns: node, then label."""
    for endpoint, other_endpoint, label_col in (
        ("source", "target", source_label_col),
        ("target", "source", target_label_col),
    ):
        edges = join_lookup(
            edges,
            mark_as_subset(labels, labels.toDF(endpoint, label_col)),
            [endpoint],
            [other_endpoint],
        )
    return edges


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `path` and its `hops` from each `origin` to every other reachable `node`.

    The path includes both endpoints. Ties resolve to the lexicographically smallest path.
    """
    simple_edges = (
        edges.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    one_hop_paths = simple_edges.select("*", F.lit(1), F.array("source", "target"))
    one_hop_paths = materialize(
        one_hop_paths.toDF("origin", "node", "hops", "path"), "edges"
    )
    paths = one_hop_paths
    frontier = one_hop_paths
    depth = 1
    edge_count = frontier_count = one_hop_paths.count()
    for step in itertools.count(1):
        if frontier_count == 0:
            return paths
        use_doubling = frontier_count <= edge_count
        extensions = (paths if use_doubling else one_hop_paths).toDF(
            "node", "end", "more_hops", "more_path"
        )
        extended_path = F.struct(
            (F.col("hops") + F.col("more_hops")).alias("hops"),
            F.concat(F.slice("path", 1, depth), "more_path").alias("path"),
        )
        new_paths = (
            join_lookup(frontier, extensions, ["node"], salt_by=["origin"])
            .filter(F.col("end") != F.col("origin"))
            .groupBy("origin", F.col("end").alias("node"))
            .agg(F.min(extended_path).alias("best"))
            .join(paths, ["origin", "node"], "left_anti")
        )
        new_paths = materialize(new_paths.select("origin", "node", "best.*"), "paths")
        depth += depth if use_doubling else 1
        frontier = new_paths.filter(F.col("hops") == depth)
        frontier_count = frontier.count()
        paths = paths.union(new_paths)
        if step % STEPS_PER_UNION == 0:
            paths = materialize(paths, "paths")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node of its `component`.

    Each iteration contracts every node into the neighbour with the smallest hash. Rehashing each
    time shrinks any graph by a constant factor on average, so even long chains converge quickly
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    remaining_edges = materialize(to_undirected(edges), "edges")
    labels = None
    for step in itertools.count():
        source, target = (
            F.struct(
                F.xxhash64(F.lit(step), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        leaders = materialize(
            remaining_edges.groupBy(F.col("source").alias("node")).agg(
                F.min(F.least(source, target))["node"].alias("leader")
            ),
            "leaders",
        )
        if labels is None:
            labels = leaders.withColumnRenamed("leader", "component")
        else:
            labels = materialize(
                _replace_with_leaders(labels, "component", leaders), "labels"
            )
        contracted_edges = _replace_with_leaders(
            _replace_with_leaders(remaining_edges, "source", leaders).distinct(),
            "target",
            leaders,
        )
        remaining_edges = materialize(
            contracted_edges.filter("source != target").distinct(), "edges"
        )
        if remaining_edges.isEmpty():
            return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle with the smallest node of its strongly connected `component`.

    Nodes in one component share the same forward and backward reachable sets. The minimum node ID
    and a few minimum hashes of both sets form a node's signature, and edges between different
    signatures are dropped. A node is resolved when both sets have the same minimum node. Only edges
    between unresolved nodes are searched again, and the hashes rarely leave any.
    """
    remaining_edges, metrics = materialize_with_metrics(
        edges.filter("source != target").distinct(), "edges"
    )
    edge_count, resolved_dfs = metrics.rows, []
    for phase in itertools.count():
        backward_edges = _tag_with_direction(
            reverse_edges(remaining_edges), backward=True
        )
        tagged_edges = _tag_with_direction(remaining_edges, backward=False).union(
            backward_edges
        )
        hash_cols = {
            f"lot{k}": F.xxhash64(F.lit(phase), F.lit(k), "node")
            for k in range(REACH_HASHES)
        }
        initial_labels = _get_nodes(tagged_edges).withColumns(
            {"component": F.col("node.name"), **hash_cols}
        )
        signatures = (
            _propagate_min_labels(
                tagged_edges, 2 * edge_count, initial_labels, ["node"]
            )
            .groupBy(F.col("node.name").alias("node"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("node.backward", "component", *hash_cols))
                )
            )
        )
        signatures = materialize_lookup(signatures.toDF("node", "mark"), "marks")
        min_nodes = F.col("before.component")
        internal_edges = (
            with_endpoint_labels(remaining_edges, signatures, "before", "after")
            .filter("before = after")
            .select(
                "source",
                "target",
                F.when(min_nodes[0] == min_nodes[1], min_nodes[0]).alias("component"),
            )
        )
        is_unresolved = F.isnull("component")
        internal_edges, metrics = materialize_with_metrics(
            internal_edges, "edges", open=F.count_if(is_unresolved)
        )
        resolved_dfs.append(
            internal_edges.filter(~is_unresolved).select(
                F.col("source").alias("node"), "component"
            )
        )
        remaining_edges = internal_edges.filter(is_unresolved).drop("component")
        edge_count = metrics.open
        if edge_count == 0:
            return reduce(DataFrame.union, resolved_dfs).distinct()


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path `length` from each `node` of a DAG that has an outgoing edge."""
    edges, metrics = materialize_with_metrics(edges.distinct(), "edges")
    cycle_sentinel = -metrics.rows - 1
    next_depth = F.greatest(F.col("depth") - F.col("steps"), F.lit(cycle_sentinel))
    initial_depths = _get_nodes(edges).withColumn("depth", F.lit(0))
    depths = _propagate_min_labels(
        edges, metrics.rows, initial_depths, ["node"], {"depth": next_depth}
    )
    if not depths.filter(F.col("depth") == cycle_sentinel).isEmpty():
        raise ValueError("The graph has a cycle")
    return depths.filter("depth < 0").select("node", (-F.col("depth")).alias("length"))


def shortest_distances_to_goals(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `node` to every reachable `goal`, including its own.

    `goals` maps `node` to `goal`. The search runs backwards from those nodes, so it never
    materializes a (node, goal) pair that is not in the result.
    """
    initial_distances = goals.select("node", "goal", F.lit(0).alias("hops"))
    edges, metrics = materialize_with_metrics(edges.distinct(), "edges")
    update_exprs = {"hops": F.col("hops") + F.col("steps")}
    return _propagate_min_labels(
        edges, metrics.rows, initial_distances, ["node", "goal"], update_exprs
    )


def _propagate_min_labels(
    edges: DataFrame,
    edge_count: int,
    labels: DataFrame,
    keys: list[str],
    update_exprs: dict[str, Column] | None = None,
) -> DataFrame:
    """Propagate minimum labels from targets to sources until convergence.

    `labels` contains `keys`, starting with `node`, and value columns that are minimized
    independently. `update_exprs` defines how a value changes when propagated back over `steps`
    edges. Only labels updated in the previous iteration are propagated. For deep graphs, shortcut
    edges of doubling length are added as long as their number stays small.
    """
    value_cols = [name for name in labels.columns if name not in keys]
    min_values, previous_values = (
        [F.min(F.when(condition, F.col(name))).alias(name) for name in value_cols]
        for condition in (F.lit(True), F.col("is_own"))
    )
    has_changed = ~F.struct(*min_values).eqNullSafe(F.struct(*previous_values))
    one_hop_edges = edges.select(
        "source", F.col("target").alias("node"), F.lit(1).alias("steps")
    )
    active_edges = one_hop_edges
    shortcuts = one_hop_edges
    labels = updated_labels = materialize_lookup(labels, "labels")
    for step in itertools.count(1):
        candidate_labels = join_lookup(
            active_edges, updated_labels, ["node"], ["source"]
        ).withColumns(
            {"node": F.col("source"), "is_own": F.lit(False), **(update_exprs or {})}
        )
        current_labels = labels.withColumn("is_own", F.lit(True))
        merged = current_labels.union(
            candidate_labels.select(*current_labels.columns)
        ).groupBy(*keys)
        merged, metrics = materialize_with_metrics(
            merged.agg(*min_values, has_changed.alias("changed")),
            "labels",
            fresh_bytes=F.sum(F.when(F.col("changed"), F.col(ROW_BYTES_COLUMN))),
        )
        labels = merged.drop("changed")
        if metrics.fresh_bytes == 0:
            return labels
        updated_labels = with_known_size(
            merged.filter("changed").drop("changed"), metrics.fresh_bytes
        )
        if step >= STEPS_BEFORE_SHORTCUTS and shortcuts is not None:
            shortcuts = _double_walks(shortcuts, most=2 * edge_count)
            active_edges = (
                active_edges if shortcuts is None else one_hop_edges.union(shortcuts)
            )


def _double_walks(walks: DataFrame, most: int) -> DataFrame | None:
    """Self-join `walks` end to start to double their length.

    Return None if the join would produce no walks or more than `most`, or if the walks already
    have at least `most` steps.
    """
    incoming = walks.filter(F.col("steps") < most).select(
        "node", F.lit(True).alias("arrives")
    )
    endpoints = incoming.union(walks.select("source", F.lit(False))).groupBy("node")
    walk_counts = endpoints.agg(
        (F.count_if("arrives") * F.count_if(~F.col("arrives"))).alias("walks")
    )
    if not 0 < (walk_counts.select(F.sum("walks")).first()[0] or 0) <= most:
        return None
    extensions = mark_as_subset(walks, walks.toDF("node", "end", "more"))
    joined_df = join_lookup(walks, extensions, ["node"], ["source"])
    doubled_walks = joined_df.select(
        "source", "end", F.col("steps") + F.col("more")
    ).distinct()
    return materialize_lookup(doubled_walks.toDF(*walks.columns), "walks")


def _get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _tag_with_direction(edges: DataFrame, backward: bool) -> DataFrame:
    """Tag each node with a direction flag so that both directions can be searched at once."""
    direction_flag = F.lit(backward).alias("backward")
    endpoints = ("source", "target")
    return edges.select(
        *(
            F.struct(direction_flag, F.col(endpoint).alias("name")).alias(endpoint)
            for endpoint in endpoints
        )
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if any. High-degree nodes are salted."""
    (other_col,) = set(df.columns) - {node_col}
    pairs = df.select(node_col, other_col).toDF("node", "other")
    joined_df = join_lookup(pairs, leaders, ["node"], salt_by=["other"], how="left")
    replaced_df = joined_df.select(F.coalesce("leader", "node"), "other").toDF(
        node_col, other_col
    )
    return replaced_df.select(*df.columns)
