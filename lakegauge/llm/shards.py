"""Sharded aggregations and joins for keys that are too small and numerous for one row each.

An entry is a few 64-bit integers starting with a uniformly distributed key, and a shard is a key
range. A block packs all its entries for a shard, deduplicated by key, into one binary cell.

If every block sent to every shard, the cell count would grow quadratically with the data. Above
`FAN_OUT` shards, cells are therefore shuffled in multiple hops, each splitting the ranges further.
Every group then receives about `FAN_OUT` cells and merges equal keys, as in a tree aggregation: the
row count grows linearly with the data, and a hot key present in every block overloads no group.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer

FAN_OUT = 1024
MAX_TASKS = 100_000
CELL_SCHEMA = "sender long, shard int, entries binary"
CELL_COLUMNS = ["sender", "shard", "entries"]


class KeyGroups:
    """The sort `order` of key rows, with `is_first` flagging the first sorted row of each key."""

    def __init__(self, keys: np.ndarray):
        # Packing the row index into the key's low bits and sorting is much faster than `argsort`.
        index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
        packed = keys[:, 0] & ~index_mask
        packed |= np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        self._arrange(keys, packed.view(np.int64))

    def _arrange(self, keys: np.ndarray, order: np.ndarray) -> None:
        first_column, *other_columns = keys.take(order, axis=0).T
        if (first_column[1:] < first_column[:-1]).any():
            return self._arrange(keys, order[np.argsort(first_column, kind="stable")])
        key_changed = first_column[1:] != first_column[:-1]
        for column in other_columns:
            if (~key_changed & (column[1:] < column[:-1])).any():
                return self._arrange(keys, np.lexsort(keys.T[::-1]))
            key_changed |= column[1:] != column[:-1]
        self.order, self.is_first = order, np.append(True, key_changed)[: len(order)]

    def places(self) -> np.ndarray:
        """Return the zero-based dense rank of each row's key, in ascending key order."""
        ranks = np.empty(len(self.order), np.int32)
        ranks[self.order] = np.cumsum(self.is_first, dtype=np.int32) - 1
        return ranks


@dataclass(frozen=True)
class EntryLayout:
    """The layout of an entry: `key_width` key fields, then one value for each of the `reducers`."""

    key_width: int = 1
    reducers: tuple[np.ufunc, ...] = ()

    def entries_of(self, cells: pa.Table) -> np.ndarray:
        """Decode the entries of all cells into one array, in cell order."""
        data, _ = to_byte_buffer(cells["entries"].combine_chunks())
        return data.view(np.uint64).reshape(-1, self.key_width + len(self.reducers))

    def combined(self, entries: np.ndarray) -> tuple[np.ndarray, KeyGroups]:
        """Reduce entries by key. Return one entry per key, sorted ascending, and the key groups."""
        groups = KeyGroups(entries[:, : self.key_width])
        sorted_entries = entries.take(groups.order, axis=0)
        group_starts = np.flatnonzero(groups.is_first)
        reduced = sorted_entries.take(group_starts, axis=0)
        for column, reducer in enumerate(self.reducers, self.key_width):
            reduced[:, column] = reducer.reduceat(
                sorted_entries[:, column], group_starts
            )
        return reduced, groups


@dataclass(frozen=True)
class ShardRouting:
    """A multi-hop shuffle plan that routes cells to `fan_out` ** `hops` shards."""

    fan_out: int
    hops: int

    @classmethod
    def to(cls, shards: int) -> ShardRouting:
        """Plan for at least `shards` shards, minimizing the hop count and then the fan-out."""
        hops = next(hops for hops in itertools.count(1) if FAN_OUT**hops >= shards)
        return cls(
            next(fan_out for fan_out in itertools.count(1) if fan_out**hops >= shards),
            hops,
        )

    @property
    def shards(self) -> int:
        """The number of shards after the final hop."""
        return self.fan_out**self.hops

    def range_of(self, keys: np.ndarray, hop: int) -> np.ndarray:
        """Return each key's range index after `hop` hops. After the last hop, this is its shard."""
        return ((keys >> 32) * self.fan_out**hop >> 32).astype(np.int32)

    def shard_of(self, key: Column) -> Column:
        """Return the shard of a key that Spark stores as a signed long."""
        return F.shiftright(F.shiftrightunsigned(key, 32) * self.shards, 32).cast("int")

    def cells(self, sender: int, entries: np.ndarray, hop: int = 1) -> list[pa.Array]:
        """Pack entries, sorted by ascending key, into the `CELL_SCHEMA` columns for one hop."""
        sizes = np.bincount(self.range_of(entries[:, 0], hop) % self.fan_out)
        offsets = lengths_to_offsets(sizes[sizes > 0])
        shard = self.range_of(entries[offsets[:-1], 0], hop)
        cells = to_binary_array(entries.ravel(), offsets * entries.shape[1])
        return [pa.array(np.full(len(shard), sender, np.int64)), pa.array(shard), cells]

    def delivered(self, cells: DataFrame, layout: EntryLayout) -> DataFrame:
        """Route first-hop cells through the remaining hops, so `shard` holds their final shard."""
        for hop in range(1, self.hops):
            cells = self._passed_on(self._in_lanes(cells, hop), layout, hop)
        return cells

    def by_shard(self, cells: DataFrame) -> GroupedData:
        """Group delivered cells by shard, assigning shards round-robin to avoid hash skew."""
        return cells.repartitionById(min(self.shards, MAX_TASKS), "shard").groupBy(
            "shard"
        )

    def answered(
        self,
        cells: DataFrame,
        layout: EntryLayout,
        handler: Callable[[DataFrame], DataFrame],
        hop=1,
    ) -> DataFrame:
        """Route cells to `handler` and return its `with_responses` output along the same path."""
        if hop == self.hops:
            return handler(cells)

        def route_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            key_ranks = KeyGroups(
                layout.entries_of(requests)[:, : layout.key_width]
            ).places()
            found, values = decode_responses(responses, np.uint8)
            value_indices = (np.cumsum(found) - 1)[key_ranks[found[key_ranks]]]
            values = values.reshape(
                max(found.sum(), 1), len(values) // max(found.sum(), 1)
            )
            return with_responses(
                requests.drop_columns("lane"), found[key_ranks], values[value_indices]
            )

        salted_cells = self._in_lanes(cells, hop)
        responses = self.answered(
            self._passed_on(salted_cells, layout, hop), layout, handler, hop + 1
        )
        responses = responses.withColumn(
            "whole", (F.col("shard") / self.fan_out).cast("int")
        )
        cogrouped = salted_cells.groupBy("shard", "lane").cogroup(
            responses.groupBy("whole", "sender")
        )
        return cogrouped.applyInArrow(route_responses, response_schema(cells))

    def aggregated(self, cells: DataFrame, layout: EntryLayout) -> DataFrame:
        """Respond to each entry with the aggregates over all entries that share its key."""

        def reduce_shard(requests: pa.Table) -> pa.Table:
            reduced, groups = layout.combined(layout.entries_of(requests))
            values = reduced[:, layout.key_width :].take(groups.places(), axis=0)
            return with_responses(requests, np.ones(len(values), bool), values)

        def handle_requests(requests: DataFrame) -> DataFrame:
            return self.by_shard(requests).applyInArrow(
                reduce_shard, response_schema(requests)
            )

        return self.answered(cells, layout, handle_requests)

    def _in_lanes(self, cells: DataFrame, hop: int) -> DataFrame:
        """Salt each range's cells with a `lane`, so that there are as many groups as shards."""
        num_lanes = self.fan_out ** (self.hops - hop)
        return cells.withColumn("lane", F.pmod(F.xxhash64("sender"), F.lit(num_lanes)))

    def _passed_on(
        self, salted_cells: DataFrame, layout: EntryLayout, hop: int
    ) -> DataFrame:
        def combine_and_split(cells: pa.Table) -> pa.Table:
            entries, _ = layout.combined(layout.entries_of(cells))
            next_hop_columns = self.cells(cells["lane"][0].as_py(), entries, hop + 1)
            return pa.table(next_hop_columns, CELL_COLUMNS)

        return salted_cells.groupBy("shard", "lane").applyInArrow(
            combine_and_split, CELL_SCHEMA
        )


def response_schema(cells: DataFrame) -> StructType:
    """Return the schema that `with_responses` produces for these cells."""
    passthrough_schema = StructType(list(cells.drop("entries").schema))
    return passthrough_schema.add("found", "binary").add("answers", "binary")


def with_responses(cells: pa.Table, found: np.ndarray, values: np.ndarray) -> pa.Table:
    """Replace `entries` with per-entry `found` flags and the found entries' values in `answers`.

    All other columns pass through unchanged.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(cells["entries"]).to_numpy())
    entry_offsets = byte_offsets // max(byte_offsets[-1] // max(len(found), 1), 1)
    width = values.size // max(len(values), 1)
    packed_values = to_binary_array(
        values.ravel(), lengths_to_offsets(found)[entry_offsets] * width
    )
    flagged = cells.drop_columns("entries").append_column(
        "found", to_binary_array(found, entry_offsets)
    )
    return flagged.append_column("answers", packed_values)


def decode_responses(responses: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode one sender's responses into per-entry found flags and the found entries' values."""
    return concat_in_shard_order(responses, "found", np.bool_), concat_in_shard_order(
        responses, "answers", dtype
    )


def concat_in_shard_order(cells: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Concatenate a binary column of one sender's cells into a `dtype` array, in shard order."""
    sorted_column = cells[column].take(np.argsort(cells["shard"].to_numpy()))
    return to_byte_buffer(sorted_column.combine_chunks())[0].view(dtype)
