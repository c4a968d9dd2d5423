"""Polygon repair by zero-width buffer: rebuild a valid boundary from the rings' winding numbers.

Shells count +1 and holes -1, and regions with a positive sum are interior. As a result, overlapping
polygons merge, spikes and holes outside their shell are removed, and a self-intersecting ring keeps
only the lobes with the same orientation as the ring as a whole.

The algorithm operates on a table of *edges*. An edge runs from ``x1, y1`` to ``x2, y2``, northwards
or due west if horizontal, and its ``weight`` is the net number of ring traversals in that
direction. A feature's edges stay distributed across the cluster until its rings are assembled.

Most segments of an invalid geometry are far from any defect. They are never split or snapped, and
the winding numbers on either side are constant along a *chain* of them. Each chain therefore stays
a single row of ``points``, which is kept or dropped as a whole and acts as one boundary edge.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import skew_join
from demarca.operators.chains import find_chain_ends
from demarca.operators.components import connected_components
from demarca.operators.geometry.cleanup import clean_polygons
from demarca.operators.geometry.contacts import CONTACT_KINDS_WITH_NEAR
from demarca.operators.geometry.examination import analyse_topology
from demarca.operators.geometry.location import RayCastConfig
from demarca.operators.geometry.rings import (
    ENDPOINT_COLUMNS,
    POLYGON_KEY,
    RING_KEY,
    explode_rings,
    extract_segments,
    orient_endpoints,
    with_computed_columns,
)
from demarca.operators.geometry.search import find_contacts, locate_points
from demarca.operators.geometry.tiles import (
    TILE_POINTS,
    split_into_runs,
    segments_per_run,
    tile,
)
from demarca.operators.geometry.topology import with_crossing_point
from demarca.workspace import scratch_table

_EDGE_KEY = ["feature_id", *ENDPOINT_COLUMNS]
# Upper bound on the rounding error of a crossing, relative to the magnitude of its coordinates.
_CROSSING_ERROR = 1e-15
# Up to this coordinate, a crossing is within half of ``NEAR_DISTANCE`` of every edge it splits.
_PRECISE_LIMIT = 1e8


def zero_buffer(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Return ``feature_id``, ``geom_type`` and ``coords`` of each polygon feature's buffer.

    Features that enclose no area get empty coordinates. Features with an invalid point have no
    buffer and are dropped.
    """
    usable = features.filter(
        f"coords IS NOT NULL AND {P.all_points_valid(P.flatten_points())}"
    )
    cleaned = scratch_table(
        clean_polygons(usable.select("feature_id", "geom_type", "coords"))
    )
    contact_segments, chains = _split_rings(cleaned, capacity)
    edges = _merge_duplicate_edges(
        contact_segments.selectExpr(*_EDGE_KEY, "1 AS weight")
    )
    snapped = _merge_duplicate_edges(
        _split_edges(
            edges, _find_split_points(edges, _find_hot_cells(edges, capacity), capacity)
        )
    )
    geometries = _assign_holes_to_shells(
        trace_rings(_extract_boundary(snapped, chains, capacity)), capacity
    )
    return (
        cleaned.select("feature_id")
        .join(geometries, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "IF(size(coords) > 1, 'MultiPolygon', 'Polygon') AS geom_type",
            "coalesce(coords, array()) AS coords",
        )
    )


def _split_rings(cleaned: DataFrame, capacity: int) -> tuple[DataFrame, DataFrame]:
    """Split rings into segments that intersect or lie near another, and the chains between them.

    Chains get negative IDs to distinguish them from edges. A feature has no chains if it extends
    beyond ``_PRECISE_LIMIT`` or spans multiple rows, which ``analyse_topology`` does not compare.
    """
    run_length = segments_per_run(capacity)
    side_columns = ", ".join(
        f"poly_no_{side}, ring_no_{side}, segment_{side}" for side in "ab"
    )
    contacts_by_run = (
        analyse_topology(
            cleaned.select("feature_id", "geom_type", "coords"),
            CONTACT_KINDS_WITH_NEAR,
            None,
            capacity,
        )
        .contacts.selectExpr(
            "feature_id", f"stack(2, {side_columns}) AS (poly_no, ring_no, segment)"
        )
        .groupBy(*RING_KEY, F.expr(f"segment - segment % {run_length} AS first"))
        .agg(F.expr(f"collect_set(segment % {run_length}) AS tangled"))
    )
    exceeds_limit = f"exists({P.flatten_points()}, p -> greatest(abs(p.x), abs(p.y)) > {_PRECISE_LIMIT}D)"
    fallback_features = (
        cleaned.groupBy("feature_id")
        .agg(F.expr(f"count(*) > 1 OR bool_or({exceeds_limit}) AS unsure"))
        .filter("unsure")
    )
    runs = split_into_runs(explode_rings(cleaned).select(*RING_KEY, "points"), capacity)
    runs = skew_join(runs, scratch_table(fallback_features), "feature_id", "left")
    runs = with_computed_columns(
        runs.join(contacts_by_run, [*RING_KEY, "first"], "left"),
        tangled="IF(unsure, sequence(0, size(points) - 2), coalesce(tangled, array()))",
    )
    split_indices = (
        "array(0, size(points) - 1) || tangled || transform(tangled, i -> i + 1)"
    )
    part_sql = (
        "struct(array_contains(tangled, stops[i]) AS is_tangled,"
        " slice(points, stops[i] + 1, stop - stops[i] + 1) AS points)"
    )
    parts = _assign_ring_ids(
        with_computed_columns(
            runs, stops=f"sort_array(array_distinct({split_indices}))"
        ).selectExpr(
            "feature_id",
            f"inline(transform(slice(stops, 2, size(stops)), (stop, i) -> {part_sql}))",
        )
    )
    chains = parts.filter("NOT is_tangled").withColumn("poly_no", F.expr("~poly_no"))
    return extract_segments(parts.filter("is_tangled")), chains.select(
        *RING_KEY, "points"
    )


def _assign_ring_ids(df: DataFrame) -> DataFrame:
    """Assign each row a unique (``poly_no``, ``ring_no``) key and materialise the result."""
    numbered = df.withColumn("serial", F.monotonically_increasing_id())
    id_exprs = [
        "int(serial DIV 2147483648) AS poly_no",
        "int(serial % 2147483648) AS ring_no",
    ]
    return scratch_table(numbered.selectExpr(*df.columns, *id_exprs))


def _merge_duplicate_edges(edges: DataFrame) -> DataFrame:
    """Sum the weights of edges with the same endpoints and give each nonzero edge a ring key."""
    is_forward = "y1 < y2 OR (y1 = y2 AND x1 > x2)"
    return _assign_ring_ids(
        edges.withColumn("weight", F.expr(f"IF({is_forward}, weight, -weight)"))
        .withColumns(orient_endpoints(is_forward))
        .groupBy(*_EDGE_KEY)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def _tile_paths(paths: DataFrame, capacity: int, for_rays: bool = False) -> DataFrame:
    """Partition paths into tiles, treating each row's ``points`` as a separate run."""
    runs = paths.selectExpr(
        "feature_id AS scope",
        *RING_KEY,
        "0 AS first",
        "false AS closes",
        "ring_west" if for_rays else "0L AS ring_west",
        "points",
    )
    return tile(runs, "scope", for_rays, capacity)


def _from_fixed_point(x: str, y: str) -> str:
    return f"struct(({x}) / {P.SCALE}D AS x, ({y}) / {P.SCALE}D AS y)"


def _build_path_sql(*grid_points: tuple[str, str]) -> str:
    """Build SQL for an array of grid points converted to stored coordinates."""
    return f"array({', '.join(_from_fixed_point(x, y) for x, y in grid_points)})"


def _build_grid_point_sql(position: int, suffix: str) -> list[str]:
    """Build SQL for the grid ``x`` and ``y`` at a 1-based position in ``points`` (-1 is last)."""
    return [
        f"{P.fixed(f'element_at(points, {position}).{axis}')} AS {axis}{suffix}"
        for axis in "xy"
    ]


def _edges_to_paths(edges: DataFrame) -> DataFrame:
    """Add each edge's ``points``, ordered according to the sign of its weight."""
    path = _build_path_sql(("x1", "y1"), ("x2", "y2"))
    return edges.withColumn(
        "points", F.expr(f"IF(weight > 0, {path}, reverse({path}))")
    )


def _find_hot_cells(edges: DataFrame, capacity: int) -> DataFrame:
    """Return the grid points ``x``, ``y`` whose cell contains an edge endpoint or a crossing.

    Once every edge is routed through the centre of each hot cell it passes, edges meet only at
    their endpoints (snap rounding; Hobby, "Practical segment intersection with finite precision
    output", 1999). Extra hot cells are harmless, so every cell a crossing may lie in is marked hot.
    """
    crossings = with_crossing_point(
        find_contacts(_tile_paths(_edges_to_paths(edges), capacity), ["cross"])
    )
    for axis in "xy":
        error = f"{_CROSSING_ERROR}D * (abs({axis}1_a) + abs({axis}2_a))"
        cells = (
            f"sequence(floor({axis} + 0.5D - {error}), floor({axis} + 0.5D + {error}))"
        )
        crossings = crossings.withColumn(axis, F.expr(f"explode({cells})"))
    endpoints = edges.selectExpr("feature_id", "stack(2, x1, y1, x2, y2) AS (x, y)")
    return _assign_ring_ids(
        endpoints.union(crossings.select("feature_id_a", "x", "y")).distinct()
    )


def _find_split_points(edges: DataFrame, cells: DataFrame, capacity: int) -> DataFrame:
    """Return the centres ``x``, ``y`` of the hot cells each edge passes, excluding its endpoints.

    An edge that passes through a cell intersects the diamond formed by the four adjacent grid
    points. Diamonds get negative IDs, so they are side a of such a contact. A cell includes its
    south and west borders.
    """
    corners = [
        ("x - 1", "y"),
        ("x", "y + 1"),
        ("x + 1", "y"),
        ("x", "y - 1"),
        ("x - 1", "y"),
    ]
    diamonds = cells.selectExpr(
        "feature_id", "~poly_no", "ring_no", _build_path_sql(*corners)
    )
    paths = _edges_to_paths(edges).select(*RING_KEY, "points").union(diamonds)
    offset = "2 * " + P.cross_product("x2 - x1", "y2 - y1", "x - x1", "y - y1")
    return (
        find_contacts(_tile_paths(paths, capacity))
        .filter("poly_no_a < 0 AND poly_no_b >= 0")
        .selectExpr(
            *(f"{name}_b AS {name}" for name in [*RING_KEY, *ENDPOINT_COLUMNS]),
            "IF(segment_a % 2 = 0, x2_a, x1_a) AS x",
            "IF(segment_a % 2 = 0, y1_a, y2_a) AS y",
        )
        .filter("x BETWEEN least(x1, x2) AND greatest(x1, x2)")
        .filter("y BETWEEN least(y1, y2) AND greatest(y1, y2)")
        .filter("NOT (x = x1 AND y = y1) AND NOT (x = x2 AND y = y2)")
        .filter(
            f"abs({offset}) < abs(x2 - x1) + abs(y2 - y1) OR {offset} = (x2 - x1) - (y2 - y1)"
        )
    )


def _split_edges(edges: DataFrame, split_points: DataFrame) -> DataFrame:
    """Split each edge into sub-edges at its split points."""
    points_by_edge = split_points.groupBy(*RING_KEY).agg(
        F.collect_set(F.struct("x", "y")).alias("cuts")
    )
    sortable_point = "struct(abs(c.x - x1) + abs(c.y - y1) AS along, c AS place)"
    inner_points = (
        f"sort_array(transform(coalesce(cuts, array()), c -> {sortable_point})).place"
    )
    all_points = f"array(struct(x1 AS x, y1 AS y)) || {inner_points} || array(struct(x2 AS x, y2 AS y))"
    point_pairs = (
        "arrays_zip(slice(stops, 1, size(stops) - 1), slice(stops, 2, size(stops)))"
    )
    return (
        with_computed_columns(
            edges.join(points_by_edge, RING_KEY, "left"), stops=all_points
        )
        .selectExpr("feature_id", "weight", f"inline({point_pairs}) AS (a, b)")
        .selectExpr(
            "feature_id", "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2", "weight"
        )
    )


def _extract_boundary(edges: DataFrame, chains: DataFrame, capacity: int) -> DataFrame:
    """Return the ``points`` of the boundary edges and chains, with the interior on their left.

    A ray from an edge gives the winding number on its right; adding its weight gives the left.
    Each edge is replicated once per unit of weight, and every copy casts a ray from both endpoints,
    so ``locate_points`` sums that many equal winding numbers. A chain is classified by its first
    segment, because rays are not tested against their own run. The rest matters only as a target.
    """
    is_forward = "IF(points[0].y = points[1].y, points[0].x > points[1].x, points[0].y < points[1].y)"
    paths = _edges_to_paths(edges).select(*RING_KEY, "points", "weight")
    paths = paths.union(chains.selectExpr("*", f"IF({is_forward}, 1L, -1L)"))
    west_bound = F.expr(f"{P.fixed('min(array_min(points.x))')} AS ring_west")
    feature_bounds = scratch_table(paths.groupBy("feature_id").agg(west_bound))
    head = "struct(poly_no, ring_no, slice(points, 1, 2) AS points)"
    tail = (
        "struct(-1 AS poly_no, -1 AS ring_no, slice(points, 2, size(points)) AS points)"
    )
    replicate_sql = f"inline(array_repeat({head}, int(abs(weight))) || array({tail}))"
    replicated = skew_join(paths, feature_bounds, "feature_id").selectExpr(
        "feature_id", "ring_west", replicate_sql
    )
    tiles = _tile_paths(replicated.filter("size(points) > 1"), capacity, for_rays=True)
    windings = locate_points(
        tiles, RayCastConfig(probe=RING_KEY, target=["feature_id"], nudged=True)
    )
    windings = windings.selectExpr(
        *(f"{name}_a AS {name}" for name in RING_KEY), "winding"
    )
    return (
        paths.join(windings, RING_KEY, "left")
        .selectExpr("*", "zeroifnull(winding) DIV (2 * abs(weight)) AS on_right")
        .filter("(on_right > 0) != (on_right + weight > 0)")
        .select("feature_id", "points")
    )


def trace_rings(boundary: DataFrame) -> DataFrame:
    """Link each feature's directed edges into rings, each a separate polygon in ``coords``.

    Edges are given by their endpoints, or as paths of ``points`` that meet only at their endpoints.

    Where several edges leave a point, the sharpest left turn follows the same interior face. If
    that walk visits a point more than once, taking the sharpest right turn among its own edges
    splits it into rings that do not self-touch. Each ring starts with its minimum edge.
    """
    if "points" not in boundary.columns:
        boundary = boundary.withColumn(
            "points", F.expr(_build_path_sql(("x1", "y1"), ("x2", "y2")))
        )
    # Consecutive node IDs within a feature allow most loops to be found in a single pass.
    paths = boundary.select("feature_id", "points").hint("rebalance", "feature_id")
    paths = paths.sortWithinPartitions("feature_id")
    paths = scratch_table(paths.withColumn("node", F.monotonically_increasing_id()))
    endpoints = [*_build_grid_point_sql(1, "1"), *_build_grid_point_sql(-1, "2")]
    adjacent_points = [
        *_build_grid_point_sql(2, "_after"),
        *_build_grid_point_sql(-2, "_before"),
    ]
    edges = paths.selectExpr("feature_id", "node", *endpoints, *adjacent_points)
    walks = _with_loop_id(_find_successors(edges, ["feature_id"], "max_by")).drop(
        "successor"
    )
    rings = _with_loop_id(
        _find_successors(edges.join(walks, "node"), ["loop"], "min_by")
    )
    rings = rings.selectExpr("node", "nullif(successor, loop) AS successor")
    sortable_path = (
        "struct(-distance AS place, slice(points, 2, size(points)) AS points)"
    )
    loops = (
        paths.join(find_chain_ends(rings), "node")
        .groupBy("feature_id", "end")
        .agg(F.expr(f"collect_list({sortable_path}) AS places"))
    )
    loops = with_computed_columns(loops, points="flatten(sort_array(places).points)")
    loops = with_computed_columns(
        loops, least="int(array_position(points, array_min(points)))"
    )
    closed_ring = "slice(points, least, size(points)) || slice(points, 1, least)"
    return scratch_table(
        loops.groupBy("feature_id")
        .agg(F.expr(f"sort_array(collect_list(array({closed_ring}))) AS coords"))
        .withColumn("geom_type", F.lit("MultiPolygon"))
    )


def _find_successors(
    edges: DataFrame, group_columns: Sequence[str], agg_func: str
) -> DataFrame:
    """Find each ``node``'s ``successor`` in its group, using ``agg_func`` on the left-turn angle."""
    join_key_exprs = [*group_columns, "x1 AS x2", "y1 AS y2"]
    outgoing = edges.selectExpr(
        *join_key_exprs, "node AS exit", "x_after - x1 AS dx", "y_after - y1 AS dy"
    )
    cross = P.cross_product("x2 - x_before", "y2 - y_before", "dx", "dy")
    dot = P.cross_product("x2 - x_before", "y2 - y_before", "-dy", "dx")
    return scratch_table(
        edges.join(outgoing, [*group_columns, "x2", "y2"])
        .groupBy("node")
        .agg(
            F.expr(
                f"{agg_func}(exit, atan2(double({cross}), double({dot}))) AS successor"
            )
        )
    )


def _with_loop_id(edges: DataFrame) -> DataFrame:
    """Add ``loop``, the connected component ID shared by all nodes in a cycle of successors."""
    loops = connected_components(edges.selectExpr("node AS a", "successor AS b"))
    return scratch_table(edges.join(loops.toDF("node", "loop"), "node"))


def _assign_holes_to_shells(features: DataFrame, capacity: int) -> DataFrame:
    """Assign each clockwise ring as a hole of the smallest anticlockwise ring containing it."""
    rings = with_computed_columns(
        explode_rings(features), area2=P.twice_signed_area("points")
    )
    shells = rings.filter("area2 > 0").selectExpr(
        "feature_id", "poly_no AS shell_no", "area2"
    )
    rays = RayCastConfig(probe=POLYGON_KEY, target=["poly_no"], nudged=True)
    enclosing_shells = (
        analyse_topology(features, kinds=(), rays=rays, capacity=capacity)
        .locations.filter("n_inside > 0")
        .selectExpr("feature_id", "poly_no_a AS poly_no", "poly_no_b AS shell_no")
        .join(shells, ["feature_id", "shell_no"])
        .groupBy(*POLYGON_KEY)
        .agg(F.min_by("shell_no", "area2").alias("shell_no"))
    )
    return (
        rings.join(enclosing_shells, POLYGON_KEY, "left")
        .groupBy("feature_id", F.expr("IF(area2 > 0, poly_no, shell_no) AS shell_no"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(area2 < 0, poly_no, points))).points AS rings"
            )
        )
        .groupBy("feature_id")
        .agg(
            F.expr("sort_array(collect_list(struct(shell_no, rings))).rings AS coords")
        )
    )
