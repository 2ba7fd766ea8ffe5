"""A K2-treap (Brisaboa et al., 2016) over a grid of weighted points, with top-k search.

The root stores the maximum-weight point of the grid. The remaining points are partitioned
recursively into quadrants, each storing its own maximum, so a cell's weight is an upper bound for
its subtree. A level is encoded as four bits per parent cell, each point's offset within its cell,
and the delta between its weight rank and its parent's.

A query assigns a factor to each of a set of rows; a column's score is the weighted sum of its
points in those rows. The search is a best-first branch and bound over column ranges. For each range
it tracks the cell that each query row intersects, and those cells bound the range's best score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Number of top-bound ranges split per query in each step, batched so NumPy can vectorize the work.
RANGES_PER_STEP = 128
_EMPTY, _ROOT = 0, 1


class Level(NamedTuple):
    shape: bytes
    places: bytes
    drops: bytes


def build_levels(
    rows: np.ndarray, columns: np.ndarray, ranks: np.ndarray
) -> list[Level]:
    """Build the levels for distinct points, from root to leaves. Weights are given as ranks."""
    depth = int(max(rows.max(), columns.max())).bit_length()
    morton_codes = _interleave_zeros(rows) << 1 | _interleave_zeros(columns)
    order = np.argsort(morton_codes)
    morton_codes = morton_codes[order]
    entries = ranks[order].astype(np.int64) << 32 | order
    levels = []
    parents = np.zeros(1, np.int64)
    parent_ranks = np.full(1, ranks.max())
    for height in reversed(range(depth + 1)):
        cells = morton_codes >> 2 * height
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        cells = cells[starts]
        maxima = np.maximum.reduceat(entries, starts)
        points = maxima & 0xFFFFFFFF
        parent_idx = np.searchsorted(parents, cells >> 2)
        bitmap = np.zeros(4 * len(parents), bool)
        bitmap[4 * parent_idx + (cells & 3)] = True
        offset_mask = (1 << height) - 1
        offsets = (rows[points] & offset_mask) << height | columns[points] & offset_mask
        rank_deltas = parent_ranks[parent_idx] - (maxima >> 32)
        levels.append(
            Level(
                np.packbits(bitmap).tobytes(),
                _pack_uints(offsets),
                _pack_uints(rank_deltas),
            )
        )

        remaining = entries != np.repeat(maxima, np.diff(starts, append=len(entries)))
        morton_codes = morton_codes[remaining]
        entries = entries[remaining]
        parents = cells
        parent_ranks = maxima >> 32
    return levels


class Treap:
    """A K2-treap decoded for searching. ``weights`` holds one weight per rank, in ascending order.

    Cells are numbered in level order, so a quadrant's id is the count of set bits up to its own.
    """

    def __init__(self, levels: Sequence[Level], weights: np.ndarray):
        self.depth = len(levels) - 1
        bitmaps = []
        cells = [([-1], [0], [0])]
        ranks = np.full(1, len(weights) - 1)
        for height, level in zip(reversed(range(len(levels))), levels):
            bitmaps.append(
                np.unpackbits(
                    np.frombuffer(level.shape, np.uint8), count=4 * len(ranks)
                )
            )
            parent_idx = np.flatnonzero(bitmaps[-1]) >> 2
            ranks = ranks[parent_idx] - _unpack_uints(level.drops, len(parent_idx))
            offsets = _unpack_uints(level.places, len(parent_idx))
            cells.append(
                (offsets >> height, offsets & (1 << height) - 1, weights[ranks])
            )
        self.rows, self.columns, self.weights = (
            np.concatenate(parts, dtype=np.int32) for parts in zip(*cells)
        )
        bits = np.concatenate(bitmaps)
        self.quarters = np.cumsum(bits, dtype=np.int64) * bits
        self.quarters[4 * _EMPTY] = _EMPTY


class _Ranges(NamedTuple):
    """Ranges of ``2**height`` columns beginning at ``start``, with one cell per query row."""

    query: np.ndarray
    height: np.ndarray
    start: np.ndarray
    cells: np.ndarray
    bound: np.ndarray

    def where(self, selector: np.ndarray) -> "_Ranges":
        return _Ranges(*(field[selector] for field in self))


class TopKSearch:
    """Batched top-k search of one treap. Each query is one row of ``rows`` and ``factors``.

    A factor of 0 is padding. ``prior_scores`` holds each query's top k scores found elsewhere.
    """

    def __init__(
        self,
        treap: Treap,
        n_columns: int,
        rows: np.ndarray,
        factors: np.ndarray,
        prior_scores: np.ndarray,
    ):
        self._treap = treap
        self._n_columns = n_columns
        self._k = prior_scores.shape[1]
        self._rows = rows.astype(np.int32)
        self._factors = factors
        self._scores = np.hstack(
            [np.zeros((len(rows), n_columns), np.int64), prior_scores]
        )
        # Partial scores from points on a query's rows that were found in ancestor cells. A segment
        # tree in heap layout holds the sum for each column and the maximum sum for each range.
        self._heap_height = (n_columns - 1).bit_length()
        self._met = np.zeros((len(rows), 2 << self._heap_height), np.int64)
        self.n_splits = 0

    def scores(self) -> np.ndarray:
        """Return each query's exact score per column, or 0 for columns pruned from the top k."""
        queries = np.arange(len(self._rows))
        roots = np.where(self._factors > 0, _ROOT, _EMPTY)
        frontier = [
            self._ranges(queries, queries * 0 + self._treap.depth, queries * 0, roots)
        ]
        while True:
            ranges = _Ranges(*map(np.concatenate, zip(*frontier)))
            is_column = ranges.height == 0
            self._scores[ranges.query[is_column], ranges.start[is_column]] = (
                ranges.bound[is_column]
            )
            thresholds = np.maximum(
                np.partition(self._scores, -self._k)[:, -self._k], 1
            )
            candidates = np.flatnonzero(
                ~is_column & (ranges.bound >= thresholds[ranges.query])
            )
            if not len(candidates):
                return self._scores[:, : self._n_columns]
            order = candidates[
                np.lexsort((-ranges.bound[candidates], ranges.query[candidates]))
            ]
            ranks = np.arange(len(order)) - np.searchsorted(*[ranges.query[order]] * 2)
            is_best = ranks < RANGES_PER_STEP
            frontier = [
                ranges.where(order[~is_best]),
                *self._split(ranges.where(order[is_best])),
            ]

    def _split(self, ranges: _Ranges) -> list[_Ranges]:
        self.n_splits += len(ranges.query)
        rows = self._rows[ranges.query]
        height = ranges.height - 1
        self._meet_points(ranges, rows)
        slots = 4 * ranges.cells + (rows >> height[:, None].astype(np.int32) & 1) * 2
        middle = ranges.start + (1 << height)
        has_right = middle < self._n_columns
        left = _take_unchecked(self._treap.quarters, slots)
        right = _take_unchecked(self._treap.quarters, slots[has_right] + 1)
        return [
            self._ranges(ranges.query, height, ranges.start, left),
            self._ranges(
                ranges.query[has_right], height[has_right], middle[has_right], right
            ),
        ]

    def _meet_points(self, ranges: _Ranges, rows: np.ndarray) -> None:
        """Add each cell's point to its column's partial score if it lies on the query row."""
        treap = self._treap
        offset_mask = ((1 << ranges.height) - 1).astype(np.int32)
        hits, terms = np.nonzero(
            _take_unchecked(treap.rows, ranges.cells) == rows & offset_mask[:, None]
        )
        cells = ranges.cells[hits, terms]
        query = ranges.query[hits]
        height = ranges.height[hits]
        columns = ranges.start[hits] + treap.columns[cells]
        partial_scores = self._met.ravel()
        leaf_idx = self._heap_places(query, 0, columns)
        np.add.at(
            partial_scores, leaf_idx, self._factors[query, terms] * treap.weights[cells]
        )
        for level in range(1, min(height.max(initial=0), self._heap_height + 1)):
            active = np.flatnonzero(height > level)
            np.maximum.at(
                partial_scores,
                self._heap_places(query[active], level, columns[active]),
                partial_scores[leaf_idx[active]],
            )

    def _ranges(self, query, height, start, cells) -> _Ranges:
        subtree_bound = (
            self._factors[query] * _take_unchecked(self._treap.weights, cells)
        ).sum(axis=1)
        max_partial_score = self._met.ravel()[self._heap_places(query, height, start)]
        return _Ranges(query, height, start, cells, subtree_bound + max_partial_score)

    def _heap_places(self, query, height, start) -> np.ndarray:
        node_idx = ((1 << self._heap_height) + start) >> np.minimum(
            height, self._heap_height
        )
        return query * self._met.shape[1] + node_idx


def _take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``. Indices are always in range, and wrap mode is by far the fastest."""
    return table.take(indices, mode="wrap")


def _interleave_zeros(values: np.ndarray) -> np.ndarray:
    """Insert a zero before each bit of the given 31-bit integers, for Morton encoding."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread = (spread | spread << shift) & (2**64 - 1) // (2**shift + 1)
    return spread


def _pack_uints(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_uints(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // count if count else 1}").astype(
        np.int64
    )
