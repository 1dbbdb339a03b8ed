"""Tests for packed aggregations: correctness, row count scaling and skew from hot keys."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegauge.llm import shards
from lakegauge.llm.shards import (
    KeyGroups,
    EntryLayout,
    ShardRouting,
    concat_in_shard_order,
)
from lakegauge.llm.word_names import find_words, mix64
from tests.llm.helpers import split_words

COUNTS_LAYOUT = EntryLayout(reducers=(np.add,))
NUMBERS = st.sampled_from([0, 1, 2, 3, 2**40, 2**63, 2**64 - 2, 2**64 - 1])


def route_test_blocks(spark, routing, blocks):
    """Return routed cells and keys by block, with 100 shared and 200 unique keys per block."""
    tables, keys_by_block = [], {}
    for block in range(blocks):
        keys = np.r_[1:101, 1000 * block + 500 : 1000 * block + 700].astype(np.uint64)
        entries, _ = COUNTS_LAYOUT.combined(np.column_stack([mix64(keys), keys**0]))
        keys_by_block[block] = keys[np.argsort(mix64(keys))]
        tables.append(pa.table(routing.cells(block, entries), shards.CELL_COLUMNS))
    return (
        spark.createDataFrame(pa.concat_tables(tables).combine_chunks()),
        keys_by_block,
    )


@given(st.lists(st.tuples(NUMBERS, NUMBERS)))
def test_grouping_distinguishes_keys_differing_only_in_low_bits(keys):
    group_ids = KeyGroups(np.array(keys, np.uint64).reshape(-1, 2)).places()
    assert group_ids.tolist() == [sorted(set(keys)).index(key) for key in keys]


@given(
    st.lists(st.lists(st.sampled_from([*"a\0é \t\x0b\r\x1c", "a" * 15])).map("".join))
)
def test_word_ids_map_one_to_one_to_words(texts):
    tokenized = find_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in split_words(text)]
    ids = tokenized.names().tolist()
    assert np.diff(tokenized.offsets).tolist() == [
        len(split_words(text)) for text in texts
    ]
    assert len(set(words)) == len(set(ids)) == len(set(zip(words, ids, strict=True)))


def test_every_block_receives_global_totals_over_three_hops(spark):
    routing = ShardRouting(fan_out=3, hops=3)
    cells, keys_by_block = route_test_blocks(spark, routing, blocks=20)
    replies = routing.aggregated(cells, COUNTS_LAYOUT).toArrow()
    for block, keys in keys_by_block.items():
        totals = concat_in_shard_order(
            replies.filter(np.equal(replies["sender"], block)), "answers", "u8"
        )
        assert totals.tolist() == [20 if key <= 100 else 1 for key in keys]


def test_each_shard_maps_to_its_own_partition(spark):
    routing = ShardRouting(fan_out=7, hops=1)
    cells, _ = route_test_blocks(spark, routing, blocks=3)
    partitions_df = (
        routing.by_shard(cells).count().select("shard", F.spark_partition_id())
    )
    assert sorted(partitions_df.collect()) == [(shard, shard) for shard in range(7)]


@pytest.mark.parametrize("blocks", [16, 64])
def test_cell_count_scales_linearly_and_hot_keys_cause_no_skew(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    routing = ShardRouting.to(blocks)
    cells, _ = route_test_blocks(spark, routing, blocks)
    by_shard = routing.delivered(cells, COUNTS_LAYOUT).groupBy("shard")
    n_cells, sizes = np.array(
        by_shard.agg(F.count("*"), F.sum(F.length("entries"))).collect()
    ).T[1:]
    assert cells.count() == 4 * blocks and len(n_cells) == blocks and n_cells.max() <= 4
    assert sizes.max() < 1.5 * sizes.mean()
