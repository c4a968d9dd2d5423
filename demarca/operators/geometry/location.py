"""Point-in-polygon tests for ring vertices against other rings, using eastward ray casting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from demarca.operators.geometry.sweep import (
    Segments,
    band_heights,
    expand_ranges,
    expand_ranges_in_batches,
    first_occurrence_indices,
    dense_ranks,
)

COUNT_COLUMNS = ["n_inside", "n_on", "winding"]


@dataclass(frozen=True)
class RayCastConfig:
    """Configuration of which vertices are tested against which segments.

    ``probe`` and ``target`` list the run fields that identify a probe and a target: a ring, a
    polygon or a feature. A probe is never tested against its own segments. If ``target_flag``
    names a field, runs where it is true are only targets and all others are only probes.

    With ``nudged``, each vertex is replaced by points offset infinitesimally along each adjacent
    segment, which shows on which side a ring continues after a touch.
    """

    probe: Sequence[str]
    target: Sequence[str]
    nudged: bool = False
    target_flag: str | None = None


def location_schema(tiles: DataFrame, rays: RayCastConfig) -> StructType:
    run_schema = tiles.schema["runs"].dataType.elementType
    schema = StructType()
    for fields, suffix in ((rays.probe, "_a"), (rays.target, "_b")):
        for field in fields:
            schema.add(field + suffix, run_schema[field].dataType)
    for column in COUNT_COLUMNS:
        schema.add(column, "long")
    return schema.add("ray", ArrayType(LongType()))


def locations_among(
    segments: Segments, rays: RayCastConfig
) -> Iterator[pa.RecordBatch]:
    """Count the distinct vertices of each probe that lie inside and on each target, per tile.

    A vertex is *on* a target if it lies on one of its segments, and otherwise *inside* if its ray
    crosses them an odd number of times. Output rows contain the probe fields suffixed ``_a``, the
    target fields suffixed ``_b``, ``n_inside``, ``n_on`` and ``winding``, the sum of the target's
    winding numbers around the points not on it. Pairs whose counts are all zero are omitted.

    A tile flagged ``in_pile`` contains only some of a target's segments, so it emits partial
    results per ``ray`` for ``merge_partial_rays`` to aggregate.
    """
    probe_ids = segments.leaders(rays.probe)[segments.run]
    target_ids = segments.leaders(rays.target)[segments.run]
    join_side = segments.of_runs("camp")[segments.run]
    in_partial_tile = segments.tiles["in_pile"].to_numpy(zero_copy_only=False)[
        segments.tile
    ]
    sources = edges = np.arange(len(segments.start))
    if rays.target_flag:
        is_target = segments.of_runs(rays.target_flag)[segments.run]
        sources = sources[~is_target]
        edges = edges[is_target]
    source, origin, towards = _find_ray_origins(
        segments, sources, probe_ids, in_partial_tile, rays.nudged
    )

    # Sum hits by (ray, target), then by (probe, target). Each pair is packed into one integer key.
    n_runs = len(segments.runs)
    hits = []
    for ray, edge in _find_ray_candidates(segments, origin, edges):
        mask = (probe_ids[source[ray]] != probe_ids[edge]) & (
            join_side[source[ray]] == -join_side[edge]
        )
        ray, edge = ray[mask], edge[mask]
        crossing_sign, n_on = _cast_rays(segments, origin[ray], towards[ray], edge)
        hits.append(_sum_by_key(ray * n_runs + target_ids[edge], crossing_sign, n_on))
    key, winding, n_on = _sum_by_key(*map(np.concatenate, zip(*hits)))
    ray = key // n_runs
    pair_key = probe_ids[source[ray]] * n_runs + key % n_runs

    def build_batch(
        pair_keys: np.ndarray, counts: list[np.ndarray], ray_keys: pa.Array
    ) -> pa.RecordBatch:
        columns = {}
        for fields, suffix, run in zip(
            (rays.probe, rays.target), "ab", divmod(pair_keys, n_runs)
        ):
            columns |= {
                f"{name}_{suffix}": segments.runs.field(name).take(run)
                for name in fields
            }
        batch = pa.record_batch(
            columns | dict(zip(COUNT_COLUMNS, counts)) | {"ray": ray_keys}
        )
        return batch.filter(np.any(counts, axis=0))

    is_partial = in_partial_tile[source[ray]]
    if is_partial.any():
        ray_keys = _build_ray_keys(
            segments, source[ray[is_partial]], origin[ray[is_partial]]
        )
        yield build_batch(
            pair_key[is_partial],
            [0 * n_on[is_partial], n_on[is_partial], winding[is_partial]],
            ray_keys,
        )
    winding = np.where(n_on > 0, 0, winding)[~is_partial]
    on_boundary = n_on[~is_partial] > 0
    pair_key, *totals = _sum_by_key(
        pair_key[~is_partial], winding % 2, on_boundary, winding
    )
    yield build_batch(pair_key, totals, pa.nulls(len(pair_key), pa.list_(pa.int64())))


def merge_partial_rays(locations: DataFrame, rays: RayCastConfig) -> DataFrame:
    """Aggregate each ray's partial results from ``in_pile`` tiles into regular location counts."""
    pair_columns = locations.drop(*COUNT_COLUMNS, "ray").columns
    return (
        locations.filter("ray IS NOT NULL")
        .groupBy(*pair_columns, "ray")
        .agg(F.expr("sum(n_on) > 0 AS is_on"), F.expr("sum(winding) AS turns"))
        .selectExpr(
            *pair_columns,
            "IF(is_on, 0, pmod(turns, 2)) AS n_inside",
            "bigint(is_on) AS n_on",
            "IF(is_on, 0, turns) AS winding",
            "ray" if rays.nudged else "slice(ray, 1, 2) AS ray",
        )
        .distinct()
    )


def _find_ray_origins(
    segments: Segments,
    source: np.ndarray,
    probe_ids: np.ndarray,
    in_partial_tile: np.ndarray,
    nudged: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment, vertex and offset target of each ray starting in its tile's window."""
    start = segments.start[source]
    end = segments.end[source]
    if nudged:
        source = np.tile(source, 2)
        origin = np.append(start, end)
        towards = np.append(end, start)
    else:
        is_first = first_occurrence_indices(
            probe_ids[source], *segments.points(start)
        ) == np.arange(len(start))
        # Skip deduplication in ``in_pile`` tiles: each could pick a different first occurrence.
        source = source[is_first | in_partial_tile[source]]
        origin = towards = segments.start[source]
    mask = segments.in_window(segments.tile_of_point[origin], *segments.points(origin))
    mask &= segments.is_own_share(len(mask))
    return source[mask], origin[mask], towards[mask]


def _build_ray_keys(
    segments: Segments, source: np.ndarray, origin: np.ndarray
) -> pa.Array:
    """Build ray keys that are stable across tiles, from the vertex, ring and segment number."""
    ring_key = (
        segments.of_runs(name)[segments.run[source]] for name in ("poly_no", "ring_no")
    )
    keys = np.column_stack(
        [*segments.points(origin), *ring_key, segments.numbers()[source]]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
    )


def _find_ray_candidates(
    segments: Segments, origin: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each edge with the rays starting in its y range, between it and its ring's minimum x."""
    n_points = len(segments.x)
    x_rank = dense_ranks(
        np.append(segments.tile_of_point, segments.tile_of_run),
        np.append(segments.x, segments.of_runs("ring_west")),
    )
    y_rank = dense_ranks(segments.tile_of_point, segments.y)
    west = x_rank[n_points + segments.run]
    east = segments.span(x_rank)[1]
    south, north = segments.span(y_rank)
    height = band_heights(segments.tile, south, north)
    height_by_tile = np.ones(len(segments.tiles), np.int64)
    height_by_tile[segments.tile] = height

    stride = len(x_rank)
    sort_key = (
        y_rank[origin] // height_by_tile[segments.tile_of_point[origin]] * stride
        + x_rank[origin]
    )
    ray_order = np.argsort(sort_key)
    edge_idx, band = expand_ranges(
        (south // height)[edges], (north // height)[edges] + 1
    )
    edges = edges[edge_idx]
    start = np.searchsorted(sort_key[ray_order], band * stride + west[edges], "left")
    stop = np.searchsorted(sort_key[ray_order], band * stride + east[edges], "right")
    segments.check_load(edges, stop - start)
    for edge_idx, ray_idx in expand_ranges_in_batches(start, stop):
        ray, edge = ray_order[ray_idx], edges[edge_idx]
        ray_y_rank = y_rank[origin[ray]]
        mask = (south[edge] <= ray_y_rank) & (ray_y_rank <= north[edge])
        yield ray[mask], edge[mask]


def _cast_rays(
    segments: Segments, origin: np.ndarray, towards: np.ndarray, edge: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's crossing sign (1 up, -1 down, 0 none) and origin-on-edge flag."""
    y = segments.y
    start = segments.start[edge]
    end = segments.end[edge]
    side = segments.side(edge, origin)
    collinear = np.flatnonzero(side == 0)
    side[collinear] = segments.side(edge[collinear], towards[collinear])
    on_edge = np.zeros(len(edge), bool)
    on_edge[collinear] = segments.holds(
        edge[collinear], origin[collinear], towards[collinear]
    )
    # A point offset downwards lies just below endpoints with the same y as its vertex.
    ray_y = y[origin] - (y[towards] < y[origin])
    direction = (y[end] > ray_y).astype(np.int8) - (y[start] > ray_y)
    return np.where(side == direction, direction, 0), on_edge


def _sum_by_key(key: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys, followed by the per-key sums of each value array."""
    unique_keys, group_ids = np.unique(key, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(group_ids, value).astype(np.int64) for value in values),
    ]
