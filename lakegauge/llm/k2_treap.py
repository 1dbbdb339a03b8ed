"""K2-treap: a compressed quadtree over a sparse grid in which each cell stores its maximum point.

See Brisaboa, de Bernardo, Konow and Navarro, "K2-treaps: range top-k queries in compact space",
2014. Each cell stores its highest-valued point and passes the rest to its four quadrants. Nodes are
stored in level order without pointers: a 4-bit mask records which quadrants exist, positions are
relative to the cell, and values are delta-encoded against the parent.

Points are indexed by Morton (Z-order) code, so a cell corresponds to a code prefix. A cell at level
l spans 2**l rows and columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lakegauge.llm.batches import lengths_to_offsets

COLUMN_BITS, VALUE_BITS = 13, 20
MAX_COLUMNS = 2**COLUMN_BITS
MAX_VALUE = 2**VALUE_BITS - 1
# Maximum number of top-ranked ranges that each query splits per step.
RANGES_PER_STEP = 24

_CODE_BITS = 63 - VALUE_BITS
_CODE_MASK = 2**_CODE_BITS - 1
# Lookup table that spreads an integer's bits to the even positions, the column bits of a code.
_MORTON_TABLE = sum(
    (np.arange(MAX_COLUMNS) >> bit & 1) << 2 * bit for bit in range(COLUMN_BITS)
)


@dataclass(frozen=True)
class Treap:
    """Level-order node arrays: child masks (`quadrants`), offsets (`places`), deltas (`drops`)."""

    height: int
    quadrants: np.ndarray
    places: np.ndarray
    drops: np.ndarray

    @classmethod
    def of_points(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> Treap:
        """Build a treap from one or more distinct points within `MAX_COLUMNS` and `MAX_VALUE`."""
        height = int(max(rows.max(), columns.max())).bit_length()
        points = np.sort(_morton_codes(rows, columns) << VALUE_BITS | values)
        points = (points & MAX_VALUE) << _CODE_BITS | points >> VALUE_BITS
        quadrants, offsets, deltas = [], [], []
        parent_cells = np.zeros(1, np.int64)
        parent_values = np.full(1, MAX_VALUE)
        for level in range(height, -1, -1):
            if not len(points):
                break
            cells = points & (_CODE_MASK >> _cell_bits(level) << _cell_bits(level))
            cell_starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
            maxima = np.maximum.reduceat(points, cell_starts)
            points = points[
                points != np.repeat(maxima, np.diff(cell_starts, append=len(points)))
            ]

            codes = maxima & _CODE_MASK
            values = maxima >> _CODE_BITS
            cells = codes >> _cell_bits(level)
            parents = np.searchsorted(parent_cells, codes >> _cell_bits(level + 1))
            quadrant = cells & 3 if level < COLUMN_BITS else (cells & 1) << 1
            quadrants.append(np.bincount(parents, 1 << quadrant, len(parent_cells)))
            offsets.append(codes - (cells << _cell_bits(level)))
            deltas.append(parent_values[parents] - values)
            parent_cells, parent_values = cells, values
        quadrants = np.concatenate(
            [*quadrants[1:], np.zeros(len(parent_cells))]
        ).astype(np.uint8)
        return cls(
            height,
            quadrants,
            np.concatenate(offsets),
            np.hstack(deltas).astype(np.int32),
        )

    def children(
        self, nodes: np.ndarray, quadrant: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `nodes` that have a child in `quadrant`, and those children."""
        child_masks = self.quadrants.take(nodes)
        quadrant_bit = np.uint8(1) << quadrant
        parent_idx = np.flatnonzero(child_masks & quadrant_bit != 0)
        sibling_rank = np.bitwise_count(child_masks & quadrant_bit - np.uint8(1)).take(
            parent_idx
        )
        return (
            parent_idx,
            self._first_children.take(nodes.take(parent_idx)) + sibling_rank,
        )

    @cached_property
    def _first_children(self) -> np.ndarray:
        return (lengths_to_offsets(np.bitwise_count(self.quadrants)) + 1).astype(
            np.int32
        )


class _Frontier(NamedTuple):
    """The search frontier: three integer arrays, each with four rows and one column per entry.

    Attributes:
        ranges: Query, first column, level and upper bound.
        paths: Range index, term, node and value of the last visited node.
        points: Range index, term, and the column and value of a visited point.
    """

    ranges: np.ndarray
    paths: np.ndarray
    points: np.ndarray

    def only(self, indices: np.ndarray) -> _Frontier:
        """Select the ranges at `indices`, with their paths and points, and reindex them."""
        index_map = np.full(self.ranges.shape[1], -1, np.int32)
        index_map[indices] = np.arange(len(indices))
        tables = []
        for table in self[1:]:
            range_idx = index_map.take(table[0])
            selected = np.flatnonzero(range_idx >= 0)
            tables.append(table.take(selected, axis=1))
            tables[-1][0] = range_idx.take(selected)
        return _Frontier(self.ranges.take(indices, axis=1), *tables)

    def followed_by(self, other: _Frontier) -> _Frontier:
        """Concatenate this frontier with `other`, offsetting the range indices of `other`."""
        combined = _Frontier(*map(np.hstack, zip(self, other, strict=True)))
        for table, original in zip(combined[1:], self[1:], strict=True):
            table[0, original.shape[1] :] += self.ranges.shape[1]
        return combined


class TopKSearch:
    """Find the top-k columns by weighted sum over selected rows, for a batch of queries.

    This is a best-first branch-and-bound search that traverses all rows of a query together. Within
    a column range, each row has a path: the node covering that row, whose value is an upper bound
    on the points the path has not yet visited. These give an upper bound for the range. Ranges with
    the highest bounds are split first, and those that cannot reach the query's current k-th best
    sum are pruned.
    """

    def __init__(self, treap: Treap, n_columns: int, prior_top_k: np.ndarray):
        """`prior_top_k` holds each query's k best sums from other searches, or zeros."""
        self._treap = treap
        self._n_columns = n_columns
        self._k = prior_top_k.shape[1]
        self._sums = np.hstack(
            [np.zeros((len(prior_top_k), n_columns), np.int64), prior_top_k]
        )

    def run(
        self, queries: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the query, column and sum of each positive top-k result, including ties.

        The arguments are parallel arrays, sorted by query, with each term's query, row and weight.
        """
        n_queries, n_terms = len(self._sums), len(rows)
        self._rows, self._row_codes, self._weights = (
            rows,
            _morton_codes(rows, 0),
            weights,
        )
        self._first_terms = np.searchsorted(queries, np.arange(n_queries + 1))
        ranges = np.zeros((4, n_queries), np.int64)
        paths = np.zeros((4, n_terms), np.int32)
        ranges[0], ranges[2] = np.arange(n_queries), self._treap.height
        paths[0], paths[1], paths[3] = queries, np.arange(n_terms), MAX_VALUE
        active = _Frontier(ranges, paths, paths[:, :0])
        pending = active.only(np.arange(0))
        while active.ranges.size:
            frontier = pending.followed_by(self._bounded(self._visited(active)))
            best, deferred = self._by_promise(frontier.ranges)
            active = self._halved(frontier.only(best))
            pending = frontier.only(deferred)
        sums = self._sums[:, : self._n_columns]
        queries, columns = np.nonzero(sums >= self._floors()[:, None])
        return [queries, columns, sums[queries, columns]]

    def best_sums(self) -> np.ndarray:
        """Return each query's current k best sums, including prior ones, with the minimum first."""
        return np.partition(self._sums, -self._k, axis=1)[:, -self._k :]

    def _floors(self) -> np.ndarray:
        return np.maximum(self.best_sums()[:, 0], 1)

    def _visited(self, frontier: _Frontier) -> _Frontier:
        """Add points that lie in their path's row to the sums, and drop paths that end here."""
        (query, first_col, level, _), (range_idx, term, node, value), points = frontier
        value -= self._treap.drops.take(node)
        row_code = self._row_codes.take(term) & ((1 << _cell_bits(level)) - 1).take(
            range_idx
        )
        code_diff = self._treap.places.take(node) ^ row_code
        in_row = np.flatnonzero(code_diff & ~_MORTON_TABLE[-1] == 0)
        hits = frontier.paths.take(in_row, axis=1)
        hits[2] = first_col.take(hits[0]) + np.searchsorted(
            _MORTON_TABLE, code_diff.take(in_row)
        )
        np.add.at(self._sums.ravel(), self._places(query, hits), self._worth(hits))

        child_bits = self._treap.quadrants.take(node) >> self._left_quadrants(frontier)
        remaining_paths = frontier.paths.take(
            np.flatnonzero(child_bits & 3 != 0), axis=1
        )
        return _Frontier(frontier.ranges, remaining_paths, np.hstack([points, hits]))

    def _bounded(self, frontier: _Frontier) -> _Frontier:
        """Compute each range's upper bound in place.

        The bound is the sum of the range's path scores, plus the largest excess of any column's
        visited points over those scores. A range with no paths is exhausted and keeps a zero bound.
        """
        (query, first_col, level, bound), paths, points = frontier
        path_scores = self._worth(paths)
        np.add.at(bound, paths[0], path_scores)
        offsets = lengths_to_offsets(np.diff(self._first_terms)[query])
        term_scores = np.zeros(offsets[-1], np.int64)
        base_idx = offsets[:-1] - self._first_terms[query]
        term_scores[base_idx.take(paths[0]) + paths[1]] = path_scores
        point_excess = self._worth(points) - term_scores.take(
            base_idx.take(points[0]) + points[1]
        )
        excess = np.zeros(self._sums.size, np.int64)
        np.add.at(excess, self._places(query, points), point_excess)

        active = np.flatnonzero(bound)
        starts = query[active] * self._sums.shape[1] + first_col[active]
        stops = starts + np.minimum(
            1 << level[active], self._n_columns - first_col[active]
        )
        bound[active] += np.maximum.reduceat(
            excess, np.column_stack([starts, stops]).ravel()
        )[::2]
        return frontier

    def _by_promise(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of each query's best ranges in column order, and of other unpruned ones."""
        query, first_col, _, bound = ranges
        candidates = np.flatnonzero(bound >= self._floors()[query])
        candidates = candidates[np.lexsort([-bound[candidates], query[candidates]])]
        rank = np.arange(len(candidates)) - np.searchsorted(
            query[candidates], query[candidates]
        )
        best = candidates[rank < RANGES_PER_STEP]
        return (
            best[np.lexsort([first_col[best], query[best]])],
            candidates[rank >= RANGES_PER_STEP],
        )

    def _halved(self, frontier: _Frontier) -> _Frontier:
        """Split each range in half and assign its paths and points to the halves."""
        ranges, paths, points = frontier
        halves = np.repeat(ranges, 2, axis=1)
        left = self._left_quadrants(frontier)
        child_paths = []
        halves[2], halves[3] = halves[2] - 1, 0
        halves[1, 1::2] += 1 << halves[2, 1::2]
        for side in (0, 1):
            parent_idx, children = self._treap.children(paths[2], left + np.uint8(side))
            side_paths = paths.take(parent_idx, axis=1)
            side_paths[0], side_paths[2] = 2 * side_paths[0] + side, children
            child_paths.append(side_paths)
        points[0] = 2 * points[0] + (points[2] >= halves[1, 1::2].take(points[0]))
        return _Frontier(halves, np.hstack(child_paths), points)

    def _left_quadrants(self, frontier: _Frontier) -> np.ndarray:
        """Return the left of the two quadrants that each path's row intersects."""
        half_size = (1 << frontier.ranges[2] >> 1).take(frontier.paths[0])
        return (self._rows.take(frontier.paths[1]) & half_size != 0).view(
            np.uint8
        ) * np.uint8(2)

    def _worth(self, entries: np.ndarray) -> np.ndarray:
        return self._weights.take(entries[1]) * entries[3]

    def _places(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (queries * self._sums.shape[1]).take(points[0]) + points[2]


def _morton_codes(rows: np.ndarray, columns: np.ndarray | int) -> np.ndarray:
    """Interleave row and column bits. Row bits beyond `COLUMN_BITS` stay contiguous at the top."""
    high_bits = rows >> COLUMN_BITS << 2 * COLUMN_BITS
    return (
        high_bits | _MORTON_TABLE[rows & MAX_COLUMNS - 1] << 1 | _MORTON_TABLE[columns]
    )


def _cell_bits(level: np.ndarray | int) -> np.ndarray:
    return level + np.minimum(level, COLUMN_BITS)
