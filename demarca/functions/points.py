"""SQL expression builders for the points and rings of a geometry.

A point is *valid* if both coordinates are numbers within ``COORDINATE_LIMIT``. Geometries are
compared in *fixed point* (integer millionths of the file's unit), so comparisons are exact and need
no tolerance. A ring is *valid* if all its points are valid and, in fixed point, it is closed and
has at least three distinct points.

The functions take and return SQL strings so that they can be nested inside array lambdas.
"""

COORDINATE_LIMIT = 1e9
SCALE = 1e6
# Coordinates below this magnitude fit in 32 bits in fixed point.
_PACKING_LIMIT = 2000

POLYGON_TYPES = ("Polygon", "MultiPolygon")
LINE_TYPES = ("LineString", "MultiLineString")
POINT_TYPES = ("Point", "MultiPoint")


def is_valid_point(point: str) -> str:
    """Check that both coordinates are within ``COORDINATE_LIMIT``. The result is never null.

    Spark orders NaN above every number, so the limit also rejects NaN.
    """
    return f"((abs({point}.x) <= {COORDINATE_LIMIT}D AND abs({point}.y) <= {COORDINATE_LIMIT}D) IS TRUE)"


def all_points_valid(points: str) -> str:
    return f"forall({points}, p -> {is_valid_point('p')})"


def filter_valid_points(points: str) -> str:
    return f"filter({points}, p -> {is_valid_point('p')})"


def fixed(coordinate: str) -> str:
    return f"floor({coordinate} * {SCALE}D + 0.5D)"


def points_equal(left: str, right: str) -> str:
    """Check whether two valid points are equal in fixed point."""
    x_equal, y_equal = (
        f"{fixed(f'{left}.{axis}')} = {fixed(f'{right}.{axis}')}" for axis in "xy"
    )
    return f"({x_equal} AND {y_equal})"


def drop_consecutive_duplicates(points: str) -> str:
    """Remove consecutive duplicates from an array of valid points."""
    return f"filter({points}, (p, i) -> i = 0 OR NOT {points_equal('p', f'get({points}, i - 1)')})"


def count_distinct(points: str) -> str:
    """Count the distinct points in an array of valid points.

    ``array_distinct`` hashes numbers and strings but compares structs pairwise. Each point is
    therefore packed into one integer if it fits (as degrees do), or else encoded as a string.
    """
    bounds = ", ".join(
        f"array_max({points}.{a}), -array_min({points}.{a})" for a in "xy"
    )
    packed = f"transform({points}, p -> shiftleft({fixed('p.x')}, 32) + {fixed('p.y')})"
    can_pack = f"greatest({bounds}) < {_PACKING_LIMIT}"
    return f"IF({can_pack}, size(array_distinct({packed})), {_count_distinct_as_strings(points)})"


def _count_distinct_as_strings(points: str) -> str:
    point_key = f"concat({fixed('p.x')}, ' ', {fixed('p.y')})"
    return f"size(array_distinct(transform({points}, p -> {point_key})))"


def has_three_distinct_points(points: str) -> str:
    """Check whether an array of valid points has at least three distinct points.

    Short-circuits when the first three are distinct, which is almost always the case.
    """
    first, second, third = (f"get({points}, {i})" for i in range(3))
    equalities = [
        points_equal(first, second),
        points_equal(first, third),
        points_equal(second, third),
    ]
    has_three_distinct = (
        f"NOT ({' OR '.join(equalities)}) OR {_count_distinct_as_strings(points)} > 2"
    )
    return f"(size({points}) > 2 AND ({has_three_distinct}))"


def is_closed(points: str) -> str:
    first = f"get({points}, 0)"
    last = f"get({points}, size({points}) - 1)"
    endpoints_match = f"{is_valid_point(first)} AND {is_valid_point(last)} AND {points_equal(first, last)}"
    return f"((size({points}) > 1 AND {endpoints_match}) IS TRUE)"


def is_valid_ring(points: str, known_valid: str = "false") -> str:
    """Check whether a ring is valid, skipping per-point validation when ``known_valid`` is true."""
    points_valid = f"({known_valid} OR {all_points_valid(points)})"
    return f"({is_closed(points)} AND {points_valid} AND {has_three_distinct_points(points)})"


def flatten_rings(coords: str = "coords") -> str:
    """Flatten a geometry into an array of rings, treating a null geometry or polygon as empty."""
    return f"coalesce(flatten(array_compact({coords})), array())"


def transform_rings(expr: str, where: str) -> str:
    """Evaluate ``expr`` for each ring in ``coords`` that satisfies ``where``, returning an array.

    Both expressions may reference ``ring``, ``ring_no``, ``polygon`` and ``poly_no``.
    """
    rings = f"transform(polygon, (ring, ring_no) -> IF({where}, {expr}, NULL))"
    return f"array_compact({flatten_rings(f'transform(coords, (polygon, poly_no) -> {rings})')})"


def flatten_points(coords: str = "coords") -> str:
    """Flatten a geometry into an array of points, skipping null rings."""
    return f"flatten(array_compact({flatten_rings(coords)}))"


def count_points(coords: str = "coords") -> str:
    return f"aggregate({flatten_rings(coords)}, 0L, (n, ring) -> n + coalesce(array_size(ring), 0))"


def cross_product(ux: str, uy: str, vx: str, vy: str) -> str:
    """Compute the exact cross product of two fixed-point vectors.

    Uses ``DECIMAL`` because the result can overflow 64 bits for coordinates in metres.
    """
    ux, uy, vx, vy = (
        f"CAST({component} AS DECIMAL(16, 0))" for component in (ux, uy, vx, vy)
    )
    return f"({ux} * {vy} - {uy} * {vx})"


def twice_signed_area(points: str) -> str:
    """Compute twice a closed ring's signed area in square millionths; positive if anticlockwise.

    Sums in ``BIGINT`` when the bounding box and point count rule out overflow, else in ``DECIMAL``.
    """
    xs, ys = (f"transform({points}.{axis}, v -> {fixed('v')})" for axis in "xy")
    ux, uy, vx, vy = (
        f"(r.{a}[{idx}] - r.{a}[0])" for idx in ("i - 1", "i") for a in ("xs", "ys")
    )
    indices = "sequence(1, size(r.xs) - 1)"
    bbox_area = "double(array_max(r.xs) - array_min(r.xs)) * (array_max(r.ys) - array_min(r.ys))"
    bigint_sum = (
        f"aggregate({indices}, 0L, (total, i) -> total + ({ux} * {vy} - {uy} * {vx}))"
    )
    zero = "CAST(0 AS DECIMAL(38, 0))"
    decimal_sum = f"aggregate({indices}, {zero}, (total, i) -> total + {cross_product(ux, uy, vx, vy)})"
    area = f"IF({bbox_area} * size(r.xs) < 4e18, CAST({bigint_sum} AS DECIMAL(38, 0)), {decimal_sum})"
    return f"transform(array(named_struct('xs', {xs}, 'ys', {ys})), r -> {area})[0]"
