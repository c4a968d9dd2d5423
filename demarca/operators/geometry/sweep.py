"""Vectorised helpers for comparing segments within tiles, a batch of tiles at a time.

Each tile is divided into horizontal bands and each band is sorted by x, so only nearby items become
candidate pairs. Bands are defined over coordinate ranks, which makes them narrow in dense regions
and wide in sparse ones.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from demarca.functions.points import SCALE

# Size limits for the arrays held in memory at once.
MAX_POINTS_PER_BATCH = 100_000
MAX_PAIRS_PER_BATCH = 500_000
# This many tiles of maximum extent can be ranked together without overflowing 64 bits.
MAX_TILES_PER_BATCH = 2_000


class PairLimitExceededError(Exception):
    """Raised when a tile exceeds the per-task pair limit. ``n_pairs`` holds the count per tile."""

    def __init__(self, n_pairs: np.ndarray):
        self.n_pairs = n_pairs


class Segments:
    """The segments of a batch of tiles. ``start`` and ``end`` index the point arrays.

    A search rejects any tile with more than ``max_pairs`` candidate pairs. The tile can then be
    replicated across tasks, each processing shard number ``share`` out of ``n_shares``.
    """

    def __init__(
        self,
        tiles: pa.RecordBatch,
        max_pairs: float = math.inf,
        share: int = 0,
        n_shares: int = 1,
    ):
        self.tiles = tiles
        self.max_pairs = max_pairs
        self.share = share
        self.n_shares = n_shares
        self.runs = tiles["runs"].flatten()
        self.tile_of_run = tiles["runs"].value_parent_indices().to_numpy()
        points = self.runs.field("points")
        run = points.value_parent_indices().to_numpy()
        self.x, self.y = (
            np.floor(points.flatten().field(axis).to_numpy() * SCALE + 0.5).astype(
                np.int64
            )
            for axis in "xy"
        )
        is_segment_start = (np.diff(run) == 0) & (
            (np.diff(self.x) != 0) | (np.diff(self.y) != 0)
        )
        self.start = np.flatnonzero(is_segment_start)
        self.end = self.start + 1
        self.run = run[self.start]
        self.tile_of_point = self.tile_of_run[run]
        self.tile = self.tile_of_point[self.start]

    def check_load(self, segment: np.ndarray, n_pairs: np.ndarray) -> None:
        """Raise ``PairLimitExceededError`` if any tile's pair count exceeds ``max_pairs``."""
        pairs_per_tile = np.bincount(self.tile[segment], n_pairs, len(self.tiles))
        if pairs_per_tile.max() > self.max_pairs:
            raise PairLimitExceededError(pairs_per_tile)

    def is_own_share(self, n_items: int) -> np.ndarray:
        return np.arange(n_items) % self.n_shares == self.share

    def numbers(self) -> np.ndarray:
        """Return the index of each segment within its ring."""
        offset_in_run = np.arange(len(self.run)) - np.searchsorted(self.run, self.run)
        return self.of_runs("first")[self.run] + offset_in_run

    def of_runs(self, field: str) -> np.ndarray:
        return self.runs.field(field).to_numpy(zero_copy_only=False)

    def leaders(self, fields: Sequence[str]) -> np.ndarray:
        """For each run, return the index of the first run in its tile with equal ``fields``."""
        return first_occurrence_indices(self.tile_of_run, *map(self.of_runs, fields))

    def points(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.x[point], self.y[point]

    def span(
        self, values: np.ndarray, segment: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max endpoint value of each selected segment (all by default)."""
        at_start = values[self.start[segment]]
        at_end = values[self.end[segment]]
        return np.minimum(at_start, at_end), np.maximum(at_start, at_end)

    def in_window(self, tile: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        west, south, east, north = (
            self.tiles[bound].to_numpy()[tile]
            for bound in ("west", "south", "east", "north")
        )
        return (west <= x) & (x <= east) & (south <= y) & (y <= north)

    def side(self, segment: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Return each point's orientation to the segment's line: 1 left, -1 right, 0 collinear.

        The result is exact even though the products overflow 64 bits. In doubles the determinant's
        error is below 1e16, so a large one has the correct sign, and a small one is unaffected by
        integer wrap-around.
        """
        start = self.start[segment]
        x, y = self.x[start], self.y[start]
        ux = self.x[start + 1] - x
        uy = self.y[start + 1] - y
        vx, vy = self.x[point] - x, self.y[point] - y
        approx_det = ux.astype(float) * vy - uy.astype(float) * vx
        return np.sign(
            np.where(np.abs(approx_det) > 1e18, approx_det, ux * vy - uy * vx)
        ).astype(np.int8)

    def holds(
        self, segment: np.ndarray, point: np.ndarray, towards: np.ndarray | None = None
    ) -> np.ndarray:
        """Check whether the point, offset infinitesimally ``towards`` another, is on the segment."""
        towards = point if towards is None else towards
        on_segment = (self.side(segment, point) == 0) & (
            self.side(segment, towards) == 0
        )
        for values in (self.x, self.y):
            low, high = self.span(values, segment)
            coord = values[point] + np.sign(values[towards] - values[point]) / 2
            on_segment &= (low <= coord) & (coord <= high)
        return on_segment


def iter_segment_batches(tiles: pa.RecordBatch, max_pairs: float) -> Iterator[Segments]:
    """Yield ``Segments`` for size-limited batches of tiles. Each sharded tile is its own batch."""
    if "share" in tiles.schema.names:
        for row_idx, shard_kwargs in enumerate(
            tiles.select(["share", "n_shares"]).to_pylist()
        ):
            yield Segments(tiles.slice(row_idx, 1), **shard_kwargs)
        return
    run_sizes = tiles["runs"].flatten().field("points").value_lengths().to_numpy()
    tile_sizes = np.bincount(
        tiles["runs"].value_parent_indices().to_numpy(), run_sizes, len(tiles)
    )
    for batch in _slice_by_weight(
        np.maximum(tile_sizes, MAX_POINTS_PER_BATCH / MAX_TILES_PER_BATCH),
        MAX_POINTS_PER_BATCH,
    ):
        if tile_sizes[batch].any():
            yield Segments(tiles[batch], max_pairs)


def first_occurrence_indices(*keys: np.ndarray) -> np.ndarray:
    """For each index, return the first index with the same composite key."""
    order = np.lexsort(keys[::-1])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = np.any(
        [key[order][1:] != key[order][:-1] for key in keys], axis=0
    )
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def dense_ranks(tile: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute dense ranks by tile and value, so rank ranges of different tiles never overlap."""
    min_value = values.min()
    return np.unique(
        tile * (values.max() - min_value + 1) + (values - min_value),
        return_inverse=True,
    )[1]


def band_heights(tile: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the band height of each segment's tile, chosen so few segments span multiple bands."""
    mean_height = np.bincount(tile, high - low) / np.maximum(np.bincount(tile), 1)
    return (2 * mean_height + 4).astype(np.int64)[tile]


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each index ``i`` with every value in ``range(start[i], stop[i])``."""
    counts = stop - start
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(counts))[range_idx]


def expand_ranges_in_batches(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in _slice_by_weight(stop - start, MAX_PAIRS_PER_BATCH):
        range_idx, values = expand_ranges(start[batch], stop[batch])
        yield range_idx + batch.start, values


def _slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices with a total weight of about ``limit`` each."""
    split_indices = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // limit)) + 1
    bounds = [0, *split_indices.tolist(), len(weights)]
    return map(slice, bounds, bounds[1:])
