"""Find pairs of intersecting segments.

A *contact* identifies two segments by ``feature_id``, ``poly_no``, ``ring_no`` and ``segment`` and
gives their endpoints ``x1``, ``y1``, ``x2``, ``y2``, all suffixed with ``_a`` and ``_b``. Side a
sorts first by the identifying columns. The remaining columns are:

``kind``
    ``cross`` if the segments share one point that is an endpoint of neither, ``overlap`` if they
    share a subsegment, otherwise ``touch``. If requested, other pairs are reported as ``near`` when
    their bounding boxes overlap and an unshared endpoint of one is within ``NEAR_DISTANCE`` of the
    other's line.
``same_ring``, ``neighbours``
    Neighbours are consecutive segments of a ring, reported only if they overlap or are near.
``starts_on_other_a``, ``starts_on_other_b``
    Whether that side's start point lies on the other segment.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demarca.operators.geometry.rings import RING_KEY
from demarca.operators.geometry.sweep import (
    Segments,
    band_heights,
    expand_ranges,
    expand_ranges_in_batches,
    dense_ranks,
)

CONTACT_KINDS = ("touch", "cross", "overlap")
CONTACT_KINDS_WITH_NEAR = (*CONTACT_KINDS, "near")
_TOUCH, _CROSS, _OVERLAP, _NEAR = range(len(CONTACT_KINDS_WITH_NEAR))
# In fixed-point units.
NEAR_DISTANCE = 5

_SIDE_SCHEMA_TEMPLATE = (
    "feature_id_{0} BIGINT, poly_no_{0} INT, ring_no_{0} INT, segment_{0} INT, x1_{0} BIGINT,"
    " y1_{0} BIGINT, x2_{0} BIGINT, y2_{0} BIGINT, starts_on_other_{0} BOOLEAN"
)
CONTACT_SCHEMA = ", ".join(
    [
        "kind STRING, same_ring BOOLEAN, neighbours BOOLEAN",
        *map(_SIDE_SCHEMA_TEMPLATE.format, "ab"),
    ]
)


def find_touch_points(contacts: DataFrame) -> DataFrame:
    """Return one row per contact and start vertex ``x``, ``y`` that lies on the other segment."""
    start_points = ", ".join(
        f"struct(x1_{s} AS x, y1_{s} AS y, starts_on_other_{s} AS on)" for s in "ab"
    )
    return (
        contacts.selectExpr("*", f"inline(array({start_points}))")
        .filter("on")
        .drop("on")
    )


def contacts_among(
    segments: Segments, kinds: Sequence[str] = CONTACT_KINDS
) -> Iterator[pa.RecordBatch]:
    """Yield batches of contacts of the given ``kinds`` between segments in the same tile."""
    ring_id, segment_no, is_last = _get_ring_positions(segments)
    position = ring_id << 32 | segment_no
    join_side = segments.of_runs("camp")[segments.run]
    (x1, y1), (x2, y2) = segments.points(segments.start), segments.points(segments.end)
    direction = 3 * np.sign(x2 - x1) + np.sign(y2 - y1)

    for left, right in _find_bbox_overlaps(segments):
        in_order = position[left] < position[right]
        a = np.where(in_order, left, right)
        b = np.where(in_order, right, left)
        offset = position[b] - position[a]
        is_adjacent = (offset == 1) | (is_last[b] & (offset == segment_no[b]))
        # Most candidates are adjacent segments, which can only overlap in opposite directions.
        is_candidate = (
            ~is_adjacent | (direction[a] == -direction[b]) | ("near" in kinds)
        )
        is_candidate &= join_side[a] == -join_side[b]
        a = a[is_candidate]
        b = b[is_candidate]
        is_adjacent = is_adjacent[is_candidate]

        kind = _classify_contacts(segments, a, b, is_adjacent, "near" in kinds)
        is_match = np.isin(kind, list(map(CONTACT_KINDS_WITH_NEAR.index, kinds)))
        a, b = a[is_match], b[is_match]
        columns = {
            "kind": pa.array(CONTACT_KINDS_WITH_NEAR).take(kind[is_match]),
            "same_ring": ring_id[a] == ring_id[b],
            "neighbours": is_adjacent[is_match],
        }
        for suffix, idx, other_idx in (("a", a, b), ("b", b, a)):
            side_columns = {
                name: segments.of_runs(name)[segments.run[idx]] for name in RING_KEY
            }
            side_columns["segment"] = segment_no[idx].astype(np.int32)
            side_columns |= {"x1": x1[idx], "y1": y1[idx], "x2": x2[idx], "y2": y2[idx]}
            side_columns["starts_on_other"] = segments.holds(
                other_idx, segments.start[idx]
            )
            columns |= {
                f"{name}_{suffix}": values for name, values in side_columns.items()
            }
        yield pa.record_batch(columns)


def _get_ring_positions(
    segments: Segments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's ring id (ordered by ``RING_KEY``), number and last-in-ring flag."""
    run = segments.run
    run_rank = np.argsort(
        np.lexsort([segments.of_runs(name) for name in reversed(RING_KEY)])
    )
    is_last = segments.of_runs("closes")[run] & np.append(np.diff(run) != 0, True)
    return run_rank[segments.leaders(RING_KEY)][run], segments.numbers(), is_last


def _find_bbox_overlaps(segments: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct pairs of segments whose bounding boxes overlap.

    Within a band, a segment is paired with those that start before it ends. A pair that shares
    several bands is emitted only in the lowest, which is the first band of one of the two.
    """
    xmin, xmax = segments.span(dense_ranks(segments.tile_of_point, segments.x))
    ymin, ymax = segments.span(dense_ranks(segments.tile_of_point, segments.y))
    band_height = band_heights(segments.tile, ymin, ymax)
    first_band = ymin // band_height
    segment, band = expand_ranges(first_band, ymax // band_height + 1)
    stride = len(segments.x)
    # Tasks that share a tile need a stable sort to get the same order.
    order = np.argsort(band * stride + xmin[segment], stable=segments.n_shares > 1)
    segment, band = segment[order], band[order]
    range_end = np.searchsorted(
        band * stride + xmin[segment], band * stride + xmax[segment], "right"
    )
    ymin = ymin[segment]
    ymax = ymax[segment]
    in_first_band = band == first_band[segment]
    range_start = np.arange(1, len(segment) + 1)
    segments.check_load(segment, range_end - range_start)
    range_end = np.where(segments.is_own_share(len(segment)), range_end, range_start)
    for left, right in expand_ranges_in_batches(range_start, range_end):
        overlaps_y = (ymin[left] <= ymax[right]) & (ymin[right] <= ymax[left])
        mask = overlaps_y & (in_first_band[left] | in_first_band[right])
        yield segment[left[mask]], segment[right[mask]]


def _classify_contacts(
    segments: Segments,
    a: np.ndarray,
    b: np.ndarray,
    is_adjacent: np.ndarray,
    include_near: bool,
) -> np.ndarray:
    """Return each candidate pair's index into ``CONTACT_KINDS_WITH_NEAR``.

    The index is -1 if no kind applies or the pair belongs to another tile.
    """
    a1 = segments.side(b, segments.start[a])
    a2 = segments.side(b, segments.end[a])
    b1 = segments.side(a, segments.start[b])
    b2 = segments.side(a, segments.end[b])
    corner, has_extent = [], False
    for values in (segments.x, segments.y):
        (low_a, high_a), (low_b, high_b) = segments.span(values, a), segments.span(
            values, b
        )
        corner.append(np.maximum(low_a, low_b))
        has_extent |= corner[-1] < np.minimum(high_a, high_b)
    is_near = False
    if include_near:
        n_endpoints = _count_near_endpoints(segments, a, b) + _count_near_endpoints(
            segments, b, a
        )
        is_near = np.where(is_adjacent, has_extent & (n_endpoints > 2), n_endpoints > 0)
    return np.select(
        [
            ~segments.in_window(segments.tile[a], *corner),
            (a1 * a2 < 0) & (b1 * b2 < 0),
            (a1 == 0) & (a2 == 0) & has_extent,
            (a1 * a2 <= 0) & (b1 * b2 <= 0) & ~is_adjacent,
            is_near,
        ],
        [-1, _CROSS, _OVERLAP, _TOUCH, _NEAR],
        default=-1,
    )


def _count_near_endpoints(
    segments: Segments, reference: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Count the endpoints of ``other`` within ``NEAR_DISTANCE`` of the ``reference`` line."""
    x, y = segments.points(segments.start[reference])
    end_x, end_y = segments.points(segments.end[reference])
    ux = (end_x - x).astype(float)
    uy = (end_y - y).astype(float)
    px, py = segments.points(np.stack([segments.start[other], segments.end[other]]))
    return np.sum(
        abs(ux * (py - y) - uy * (px - x)) <= NEAR_DISTANCE * np.hypot(ux, uy), axis=0
    )
