"""Spatial partitioning of rings into *tiles*: bounded-size rows that are processed independently.

A tile has a window, ``west`` to ``east`` and ``south`` to ``north`` as inclusive fixed-point
bounds, and an array of the ``runs`` relevant to that window. A run is a sequence of consecutive
segments from one well-formed ring:

``feature_id``, ``poly_no``, ``ring_no``
    The ring key.
``first``, ``closes``
    The index of the run's first segment in the ring, and whether it includes the ring's last one.
``ring_west``
    The minimum x of the whole ring. No point further west can be inside the ring.
``points``
    The run's points, as stored.
``camp``
    Two runs are compared if their ``camp`` values sum to 0. The value is usually 0. In a tile that
    pairs two different blocks (see ``tile``), it is -1 or 1, so no block is compared with itself.

Windows within a scope are disjoint and each result belongs to the window that contains it, so a
run can be replicated across tiles without producing duplicate results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import skew_join
from demarca.operators.geometry.rings import (
    RING_KEY,
    RING_FIELDS,
    is_polygonal,
    well_formed_rings,
    with_computed_columns,
)
from demarca.workspace import scratch_table

TILE_POINTS = 200_000
RUN_SEGMENTS = 128
# Spatial data is skewed, so a grid gets this many times the cells that uniform data would need.
_OVERPARTITION_FACTOR = 16

WINDOW_COLUMNS = ["west", "south", "east", "north"]
TILE_COLUMNS = [*WINDOW_COLUMNS, "in_pile", "runs"]
_MAX_COORDINATE = 2**61
_UNBOUNDED_WINDOW = [
    f"-{_MAX_COORDINATE} AS west",
    f"-{_MAX_COORDINATE} AS south",
    f"{_MAX_COORDINATE} AS east",
    f"{_MAX_COORDINATE} AS north",
]
_BBOX_COLUMNS = ["xmin", "xmax", "ymin", "ymax"]
_AXES = (("x", "west", "east"), ("y", "south", "north"))


def is_oversized(capacity: int) -> Column:
    return is_polygonal() & F.expr(f"{P.count_points()} > {capacity}")


def build_feature_tiles(
    features: DataFrame,
    capacity: int,
    *passthrough_cols: Column,
    known_sound: str = "false",
) -> DataFrame:
    """Build one tile per feature, keeping ``passthrough_cols``. Oversized features get no runs."""
    run = (
        f"struct(feature_id, {RING_FIELDS}, 0 AS first, true AS closes,"
        f" {P.fixed('array_min(ring.x)')} AS ring_west, ring AS points, 0 AS camp)"
    )
    valid_runs = F.expr(
        P.transform_rings(run, where=f"{known_sound} OR {P.is_valid_ring('ring')}")
    )
    runs = F.when(is_polygonal() & ~is_oversized(capacity), valid_runs).otherwise(
        F.array()
    )
    default_cols = map(F.expr, [*_UNBOUNDED_WINDOW, "false AS in_pile"])
    return features.select(*passthrough_cols, *default_cols, runs.alias("runs"))


def split_into_tiles(features: DataFrame, for_rays: bool, capacity: int) -> DataFrame:
    """Partition each feature into multiple tiles."""
    rings = well_formed_rings(features).select(*RING_KEY, "points")
    runs = split_into_runs(rings, capacity).withColumn("scope", F.col("feature_id"))
    return tile(runs, "scope", for_rays, capacity)


def segments_per_run(capacity: int) -> int:
    return max(1, min(RUN_SEGMENTS, capacity // 8))


def split_into_runs(rings: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Split well-formed rings into short runs, with consecutive runs sharing an endpoint."""
    step = segments_per_run(capacity)
    # Consecutive duplicate points form no segment and would break segment numbering across runs.
    points = f"IF(size(points) > {step + 1}, {P.drop_consecutive_duplicates('points')}, points)"
    rings = with_computed_columns(
        rings, ring_west=P.fixed("array_min(points.x)"), points=points
    )
    run = (
        f"struct(i AS first, i + {step} >= size(points) - 1 AS closes, ring_west,"
        f" slice(points, i + 1, {step + 1}) AS points)"
    )
    return rings.selectExpr(
        *(name for name in rings.columns if name not in ("ring_west", "points")),
        f"inline(transform(sequence(0, size(points) - 2, {step}), i -> {run}))",
    )


def build_scope_tiles(runs: DataFrame, scope: str) -> DataFrame:
    """Build one tile per ``scope``. The caller must ensure that each scope is within capacity."""
    run = F.struct(*runs.drop(scope).columns, F.lit(0).alias("camp"))
    grouped = runs.groupBy(scope).agg(F.collect_list(run).alias("runs"))
    return grouped.selectExpr(*_UNBOUNDED_WINDOW, "false AS in_pile", "runs")


def tile(
    runs: DataFrame,
    scope: str,
    for_rays: bool = False,
    capacity: int = TILE_POINTS,
    target_flag: str | None = None,
) -> DataFrame:
    """Partition the runs of each ``scope`` (e.g. a file) into tiles of about ``capacity`` points.

    Each scope starts as one window. Windows over capacity are recursively split by a grid fitted to
    their contents, so dense areas end up with small windows. These iterations shuffle only the
    runs' bounding boxes, and only for oversized scopes.

    A grid cannot separate runs that all overlap. These are hashed into blocks of half the capacity,
    and each pair of blocks gets a tile flagged as ``in_pile``. If ``target_flag`` is given, flagged
    runs only need to be compared with unflagged ones, so the two groups are assigned to separate
    blocks.

    With ``for_rays``, a run is also replicated to the tiles west of it, up to its ring's western
    bound, because rays cast from there may intersect it.
    """
    materialized_runs = scratch_table(_with_bounding_boxes(runs, for_rays, target_flag))
    window_key = [scope, *WINDOW_COLUMNS]
    default_cols = ["0 AS camp", "array(0, 0) AS blocks", "false AS in_pile"]
    assigned_runs = materialized_runs.selectExpr("*", *_UNBOUNDED_WINDOW, *default_cols)
    boxes = assigned_runs.select(
        *window_key, "run_id", "n_points", "is_target", *_BBOX_COLUMNS
    )

    oversized_windows = _plan_window_splits(boxes, window_key, capacity)
    if not oversized_windows.isEmpty():
        oversized_scopes = oversized_windows.select(scope)
        boxes = skew_join(boxes, oversized_scopes, scope, "semi")
        while not (
            grids := oversized_windows.filter("x_cells > 1 OR y_cells > 1")
        ).isEmpty():
            cell_boxes = _assign_grid_cells(skew_join(boxes, grids, window_key, "left"))
            boxes = scratch_table(cell_boxes.select(boxes.columns))
            oversized_windows = _plan_window_splits(boxes, window_key, capacity)
        # Windows still over capacity cannot be split by a grid, so fall back to block pairs.
        assignments = _assign_block_pairs(
            skew_join(boxes, oversized_windows, window_key, "left"),
            two_kinds=bool(target_flag),
        )
        reassigned_runs = skew_join(
            materialized_runs, oversized_scopes, scope, "semi"
        ).join(
            assignments.select("run_id", *WINDOW_COLUMNS, "camp", "blocks", "in_pile"),
            "run_id",
        )
        assigned_runs = skew_join(
            assigned_runs, oversized_scopes, scope, "anti"
        ).unionByName(reassigned_runs)

    run = F.struct(*runs.drop(scope).columns, "camp")
    grouped = assigned_runs.groupBy(*window_key, "blocks", "in_pile").agg(
        F.collect_list(run).alias("runs")
    )
    return grouped.select(*TILE_COLUMNS)


def _with_bounding_boxes(
    runs: DataFrame, for_rays: bool, target_flag: str | None
) -> DataFrame:
    """Add the columns used for tile assignment: id, point count, target flag and bounding box."""
    return runs.selectExpr(
        "*",
        "monotonically_increasing_id() AS run_id",
        "size(points) AS n_points",
        f"{target_flag or 'false'} AS is_target",
        f"{'ring_west' if for_rays else P.fixed('array_min(points.x)')} AS xmin",
        f"{P.fixed('array_max(points.x)')} AS xmax",
        f"{P.fixed('array_min(points.y)')} AS ymin",
        f"{P.fixed('array_max(points.y)')} AS ymax",
    )


def _plan_window_splits(
    boxes: DataFrame, window_key: Sequence[str], capacity: int
) -> DataFrame:
    """Compute the split grid and fallback block counts for each window over capacity.

    Along each axis the grid spans the data from ``start`` to ``end`` in ``cells`` of size ``step``.
    ``room`` is the number of cells that fit at twice the average run size; smaller cells would only
    replicate more runs. The ``wanted`` cell count is split between the axes according to ``room``.
    """
    agg_exprs = [
        "sum(n_points) AS load",
        "sum(IF(is_target, n_points, 0)) AS target_load",
    ]
    max_cell_exprs, step_exprs = [], []
    for axis, low, high in _AXES:
        agg_exprs += [
            f"min(greatest({axis}min, {low})) AS {axis}_start",
            f"max(least({axis}max, {high})) AS {axis}_end",
            f"avg(least({axis}max - {axis}min, {high} - {low})) AS {axis}_run",
        ]
        extent = f"({axis}_end - {axis}_start)"
        max_cell_exprs.append(
            f"greatest(floor({extent} / (2 * {axis}_run + 1)), 1) AS {axis}_room"
        )
        step_exprs.append(f"{extent} DIV {axis}_cells + 1 AS {axis}_step")
    return scratch_table(
        boxes.groupBy(*window_key)
        .agg(*map(F.expr, agg_exprs))
        .filter(f"load > {capacity}")
        .selectExpr(
            "*",
            f"ceil({_OVERPARTITION_FACTOR} * load / {capacity}) AS wanted",
            *max_cell_exprs,
        )
        .selectExpr(
            "*",
            "least(ceil(sqrt(wanted / y_room * x_room)), x_room, wanted) AS x_cells",
        )
        .selectExpr("*", "least(ceil(wanted / x_cells), y_room) AS y_cells")
        .selectExpr(
            "*",
            *step_exprs,
            f"2 * (load - target_load) DIV {capacity} + 1 AS n_blocks",
            f"2 * target_load DIV {capacity} + 1 AS n_target_blocks",
        )
    )


def _assign_grid_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into the grid cells it overlaps. Boxes without a grid are unchanged."""
    for axis, low, high in _AXES:
        first_cell = (
            f"(greatest({axis}min, {axis}_start) - {axis}_start) DIV {axis}_step"
        )
        last_cell = f"(least({axis}max, {axis}_end) - {axis}_start) DIV {axis}_step"
        cell_start = f"{axis}_start + cell * {axis}_step"
        cell_end = f"least({cell_start} + {axis}_step - 1, {axis}_end)"
        boxes = (
            boxes.selectExpr(
                "*", f"explode_outer(sequence({first_cell}, {last_cell})) AS cell"
            )
            .withColumn(low, F.expr(f"coalesce({cell_start}, {low})"))
            .withColumn(high, F.expr(f"coalesce({cell_end}, {high})"))
            .drop("cell")
        )
    return boxes


def _assign_block_pairs(boxes: DataFrame, two_kinds: bool) -> DataFrame:
    """Emit one row per box and block to compare it with. Windows within capacity have one block."""
    n_own_blocks = "coalesce(IF(is_target, n_target_blocks, n_blocks), 1)"
    n_partner_blocks = (
        "coalesce(IF(is_target, n_blocks, n_target_blocks), 1)"
        if two_kinds
        else n_own_blocks
    )
    is_second_in_pair = "is_target" if two_kinds else "block > partner"
    return boxes.selectExpr(
        "*",
        f"int(pmod(hash(run_id), {n_own_blocks})) AS block",
        f"explode(sequence(0, int({n_partner_blocks}) - 1)) AS partner",
    ).selectExpr(
        "*",
        "int(sign(block - partner)) AS camp",
        "n_blocks IS NOT NULL AS in_pile",
        f"IF({is_second_in_pair}, array(partner, block), array(block, partner)) AS blocks",
    )
