"""Apply safe ring repairs row by row, without a shuffle."""

from pyspark.sql import DataFrame

from demarca.functions import points as P
from demarca.operators.geometry.rings import (
    RING_FIELDS,
    is_polygonal,
    with_computed_columns,
)


def _unrepairable_reason(ring: str) -> str:
    """Return a SQL expression giving the reason a ring cannot be repaired, or null if it can."""
    return (
        f"CASE WHEN NOT {P.all_points_valid(ring)} THEN 'bad_point'"
        f" WHEN {P.has_three_distinct_points(ring)} IS NOT TRUE THEN 'collapsed' END"
    )


def dropped_rings(cleaned: DataFrame) -> DataFrame:
    """List rings ``clean_polygons`` removed as ``bad_point``, ``collapsed`` or ``shell_dropped``."""
    return cleaned.selectExpr("feature_id", "inline(dropped)")


def clean_polygons(features: DataFrame) -> DataFrame:
    """Return the polygon features with repaired ``coords``.

    Snaps points to six decimal places, removes consecutive duplicates, closes open rings, and
    orients shells anticlockwise and holes clockwise. Unrepairable rings and the holes of
    unrepairable shells are removed and listed in ``dropped``. ``origins[i][j]`` holds the original
    ``poly_no`` and ``ring_no`` of ``coords[i][j]``.
    """
    ring_errors = f"transform(coords, polygon -> transform(polygon, ring -> {_unrepairable_reason('ring')}))"
    drop_reason = "coalesce(flaws[poly_no][ring_no], nvl2(flaws[poly_no][0], 'shell_dropped', NULL))"
    retained_ring = (
        f"IF({drop_reason} IS NULL, struct({RING_FIELDS}, ring AS points), NULL)"
    )
    polygons = (
        "transform(coords, (polygon, poly_no) ->"
        f" array_compact(transform(polygon, (ring, ring_no) -> {retained_ring})))"
    )
    features = with_computed_columns(
        with_computed_columns(features.filter(is_polygonal()), flaws=ring_errors),
        coords=f"filter({polygons}, polygon -> size(polygon) > 0)",
        dropped=P.transform_rings(
            f"struct({RING_FIELDS}, {drop_reason} AS reason)",
            f"{drop_reason} IS NOT NULL",
        ),
    ).drop("flaws")

    def map_rings(ring_expr: str) -> str:
        return f"transform(coords, polygon -> transform(polygon, (ring, ring_no) -> {ring_expr}))"

    snapped = ", ".join(
        f"{P.fixed(f'p.{axis}')} / {P.SCALE}D AS {axis}" for axis in "xy"
    )
    features = with_computed_columns(
        features,
        coords=map_rings(
            f"transform({P.drop_consecutive_duplicates('ring.points')}, p -> struct({snapped}))"
        ),
        origins=map_rings(
            "named_struct('poly_no', ring.poly_no, 'ring_no', ring.ring_no)"
        ),
    )
    closed = f"IF({P.is_closed('ring')}, ring, array_append(ring, ring[0]))"
    oriented = f"IF(sign({P.twice_signed_area('ring')}) = IF(ring_no = 0, -1, 1), reverse(ring), ring)"
    return with_computed_columns(
        with_computed_columns(features, coords=map_rings(closed)),
        coords=map_rings(oriented),
    )
