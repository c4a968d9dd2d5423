"""Flatten nested geometries into DataFrames of vertices, rings and segments.

Every function passes through the columns it does not consume, and none triggers a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P

POLYGON_KEY = ["feature_id", "poly_no"]
RING_KEY = [*POLYGON_KEY, "ring_no"]
ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
# Struct fields that identify the current ring inside a ``transform_rings`` expression.
RING_FIELDS = "poly_no AS poly_no, ring_no AS ring_no"


def with_computed_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions that are evaluated exactly once per row.

    Spark pushes later filters below a projection and inlines the projected expression at every
    reference, even inside a loop over an array. It cannot push them below a generator.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    passthrough_columns = [name for name in df.columns if name not in expressions]
    return df.selectExpr(
        *passthrough_columns, f"inline(array(struct({struct_fields})))"
    )


def is_polygonal() -> Column:
    return F.col("geom_type").isin(*P.POLYGON_TYPES)


def vertices(features: DataFrame) -> DataFrame:
    """Return one row per point with ``x``, ``y`` and fixed-point ``xi``, ``yi``; null if invalid."""
    return (
        features.selectExpr("*", "posexplode(coords) AS (poly_no, polygon)")
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr("*", "posexplode(ring) AS (point_no, point)")
        .selectExpr(
            "*",
            *(
                f"IF({P.is_valid_point('point')}, point.{axis}, NULL) AS {axis}"
                for axis in "xy"
            ),
        )
        .selectExpr("*", f"{P.fixed('x')} AS xi", f"{P.fixed('y')} AS yi")
        .drop("coords", "polygon", "ring", "point")
    )


def explode_polygons(features: DataFrame) -> DataFrame:
    """Explode polygon features into one row per ``polygon``."""
    polygons = features.filter(is_polygonal())
    return polygons.selectExpr("*", "posexplode(coords) AS (poly_no, polygon)").drop(
        "coords"
    )


def explode_rings(features: DataFrame) -> DataFrame:
    """Explode polygon features into one row per ring; null rings get empty ``points``."""
    return (
        explode_polygons(features)
        .selectExpr("*", "posexplode(polygon) AS (ring_no, points)")
        .withColumn("points", F.expr("coalesce(points, array())"))
        .drop("polygon")
    )


def well_formed_rings(features: DataFrame) -> DataFrame:
    return explode_rings(features).filter(P.is_valid_ring("points"))


def is_well_formed_polygon(polygon: str, known_valid: str = "false") -> str:
    """Build a SQL predicate checking that a polygon is non-empty and all rings are well-formed."""
    is_valid = P.is_valid_ring("ring", known_valid)
    return f"((size({polygon}) > 0 AND forall({polygon}, ring -> {is_valid})) IS TRUE)"


def mask_polygons(features: DataFrame, condition: str) -> DataFrame:
    """Replace each ``polygon`` failing a SQL condition with an empty array, preserving indices."""
    masked_coords = f"transform(coords, polygon -> IF({condition}, polygon, array()))"
    return with_computed_columns(features.filter(is_polygonal()), coords=masked_coords)


def filter_multi_ring_features(features: DataFrame) -> DataFrame:
    return features.filter(f"size({P.flatten_rings()}) > 1")


def filter_features_with_holes(features: DataFrame) -> DataFrame:
    return features.filter("exists(coords, polygon -> size(polygon) > 1)")


def extract_segments(rings: DataFrame) -> DataFrame:
    """Explode well-formed rings into fixed-point segments from ``x1, y1`` to ``x2, y2``."""
    point_pairs = (
        "arrays_zip(slice(points, 1, size(points) - 1), slice(points, 2, size(points)))"
    )
    endpoints = [
        f"{P.fixed(f'p{end}.{axis}')} AS {axis}{end}" for end in "12" for axis in "xy"
    ]
    return (
        rings.selectExpr("*", f"inline({point_pairs}) AS (p1, p2)")
        .selectExpr("*", *endpoints)
        .filter("x1 != x2 OR y1 != y2")
        .drop("points", "p1", "p2")
    )


def normalized_segments(features: DataFrame) -> DataFrame:
    """Return the features' segments in a canonical direction, so shared segments compare equal."""
    is_forward = "x1 < x2 OR (x1 = x2 AND y1 < y2)"
    return extract_segments(well_formed_rings(features)).withColumns(
        orient_endpoints(is_forward)
    )


def orient_endpoints(is_forward: str) -> dict[str, Column]:
    """Return ``ENDPOINT_COLUMNS`` expressions that swap endpoints unless a SQL condition holds."""
    column_pairs = zip(ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2])
    return {
        name: F.expr(f"IF({is_forward}, {name}, {opposite})")
        for name, opposite in column_pairs
    }
