"""Tests that skew-safe utilities match their standard equivalents and keep partitions balanced."""

import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakegauge.toolkit import graphs, ordering
from lakegauge.toolkit.joins import join_lookup, tiled_join
from lakegauge.toolkit.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    store,
)
from lakegauge.toolkit.sizing import fits_broadcast
from tests.brute_force.structure import search
from tests.helpers import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    assert_same_rows,
    largest_partition_fraction,
    settings,
)

LARGE_CLUSTER_CONF = (
    NO_COALESCE_CONF | NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "24"}
)


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame with broadcasts disabled.

    Two thirds of the rows share one hot key, and some rows have a null key.
    """
    key = F.expr("CASE WHEN id % 3 > 0 THEN 0 WHEN id % 99 > 0 THEN id % 50 END")
    with settings(spark, LARGE_CLUSTER_CONF):
        yield spark.range(30_000).withColumn("key", key)


def assert_dataframes_equal(actual, expected):
    assert_same_rows(actual.select(*expected.columns), expected.collect())


def create_edges(spark, pairs):
    return spark.createDataFrame(pairs, "source int, target int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, how):
    lookup = spark.range(-2, 40).select(
        F.abs("id").alias("key"), F.col("id").alias("detail")
    )
    joined = join_lookup(skewed, lookup, ["key"], ["id"], how)
    assert_dataframes_equal(joined, skewed.join(lookup, "key", how))
    assert largest_partition_fraction(joined) < 0.2


def test_tiled_join_spreads_hot_key_across_partitions(skewed):
    left = skewed.filter("id < 1500")
    right = left.toDF("other", "key")
    joined = tiled_join(left, right, ["key"], ["id"], ["other"])
    expected = left.join(right, "key")
    checksum = F.count("*"), F.bit_xor(F.xxhash64("id", "other"))
    assert joined.select(*checksum).first() == expected.select(*checksum).first()
    assert largest_partition_fraction(joined) < 0.2


def test_window_operations_are_correct_across_segment_boundaries(skewed):
    df = skewed.fillna(-1).withColumn("weight", F.col("id") % 7)
    window = Window.partitionBy("key").orderBy("id")
    totals = ordering.with_running_total(df, ["key"], ["id"], F.col("weight"), "before")
    assert_dataframes_equal(
        totals, df.withColumn("before", F.sum("weight").over(window) - df.weight)
    )
    assert largest_partition_fraction(totals) < 0.25
    assert_dataframes_equal(
        ordering.with_previous_row(df, ["key"], ["id"], ["id"]),
        df.withColumn("previous", F.lag(F.struct("id")).over(window)),
    )
    assert (
        ordering.with_row_number(df, ["id"], "place")
        .filter("place != id + 1")
        .isEmpty()
    )


def test_top_n_per_group_is_exact_for_large_n(skewed):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    top_n = ordering.top_n_per_group(skewed, ["key"], [F.desc("id")], 1200, "rank")
    assert_dataframes_equal(
        top_n, skewed.withColumn("rank", rank).filter("rank <= 1200")
    )


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = materialize(
        spark.range(2000).select(F.repeat(F.lit("x"), 1000)).toDF("x"), "test"
    )
    for threshold, expected in [("3MB", True), ("1m", False), ("-1", False)]:
        with settings(
            spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": threshold}
        ):
            assert fits_broadcast(compressible_df) == expected


@pytest.mark.parametrize("strides", [range(-30, 30), (-1, 1, 1, 2)])
def test_shortest_paths_and_sccs_on_wide_and_deep_graphs(spark, strides):
    rng = random.Random(4)
    pairs = [(node, abs(node + rng.choice(strides))) for node in [*range(60)] * 2]
    neighbours = defaultdict(set)
    for source, target in pairs:
        neighbours[source].add(target)
    paths = {node: search(neighbours, node) for node in range(90)}
    assert_same_rows(
        graphs.shortest_paths(create_edges(spark, pairs)),
        [
            (p[0], p[-1], len(p) - 1, p)
            for node_paths in paths.values()
            for p in node_paths.values()
            if p[1:]
        ],
    )
    components = {
        node: [other for other in paths[node] if node in paths[other]] for node in paths
    }
    assert_same_rows(
        graphs.strongly_connected_components(create_edges(spark, pairs)),
        [
            (node, min(members))
            for node, members in components.items()
            if len(members) > 1
        ],
    )


def test_connected_components_of_long_chains(spark):
    chains = create_edges(spark, [(node, node + 3) for node in range(600)])
    components = graphs.connected_components(chains).groupBy("component")
    assert_same_rows(
        components.agg(F.collect_set(F.col("node") % 3), F.count("*")).drop(
            "component"
        ),
        [([residue], 201) for residue in range(3)],
    )


def test_long_chain_traversal_does_not_materialize_transitive_closure(
    spark, monkeypatch
):
    def store_and_count(df, path):
        stored_df = store(df, path)
        file_metadata = (
            pq.read_metadata(urlparse(part).path) for part in stored_df.inputFiles()
        )
        row_counts.append(sum(part.num_rows for part in file_metadata))
        return stored_df

    length, row_counts = 100, []
    monkeypatch.setattr("lakegauge.toolkit.scratch.store", store_and_count)
    chain = create_edges(spark, [(node + 1, node) for node in range(length)])
    chain_with_cycle = chain.union(create_edges(spark, [(40, 42)]))
    assert_same_rows(
        graphs.strongly_connected_components(chain_with_cycle),
        [(40, 40), (41, 40), (42, 40)],
    )
    assert_same_rows(
        graphs.longest_path_lengths(chain), [(n, n) for n in range(1, length + 1)]
    )
    goals = create_edges(spark, [(0, 0)]).toDF("node", "goal")
    assert_same_rows(
        graphs.shortest_distances_to_goals(chain_with_cycle, goals),
        [(n, 0, n) for n in range(length + 1)],
    )
    assert max(row_counts) < 5 * length and len(row_counts) < length


def test_longest_paths_require_acyclic_graph(spark):
    diamond = create_edges(spark, [(1, 2), (2, 3), (3, 4), (1, 4), (5, 4)])
    assert_same_rows(
        graphs.longest_path_lengths(diamond), [(1, 3), (2, 2), (3, 1), (5, 1)]
    )
    for strides in ([1], [1, 2, 5]):
        pairs = [
            (node, node - stride)
            for node in range(12)
            for stride in strides
            if stride <= node
        ]
        lengths = graphs.longest_path_lengths(create_edges(spark, pairs))
        assert_same_rows(lengths, [(node, node) for node in range(1, 12)])
    with pytest.raises(ValueError, match="cycle"):
        graphs.longest_path_lengths(create_edges(spark, [(1, 2), (2, 1), (2, 3)]))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(outer_df, "passing"))
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_dir.exists() and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
