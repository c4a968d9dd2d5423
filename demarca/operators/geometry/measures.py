"""Area and length calculations for features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.geometry.rings import (
    ENDPOINT_COLUMNS,
    RING_KEY,
    is_polygonal,
    extract_segments,
    well_formed_rings,
)

# The mean radius of the earth.
EARTH_RADIUS_KM = 6371.0088


def with_twice_area(features: DataFrame) -> DataFrame:
    """Replace ``coords`` with ``area2``, twice the area of the shells minus the holes.

    Only well-formed rings count. The result is exact, in squared millionths of the file's unit.
    """
    zero = "CAST(0 AS DECIMAL(38, 0))"
    signed_area = f"abs({P.twice_signed_area('ring')}) * IF(ring_no = 0, 1, -1)"
    areas = P.transform_rings(signed_area, where=P.is_valid_ring("ring"))
    total = F.when(
        is_polygonal(), F.expr(f"aggregate({areas}, {zero}, (sum, area) -> sum + area)")
    )
    return features.withColumn("area2", F.coalesce(total, F.expr(zero))).drop("coords")


def measure_spherical_rings(features: DataFrame) -> DataFrame:
    """Compute ``n_segments``, ``length_km`` and ``area_km2`` for each well-formed ring.

    Coordinates must be in degrees. Lengths are great-circle distances from the haversine formula.
    Areas use the cylindrical equal-area projection and are negative for holes.
    """
    in_radians = {name: F.radians(F.col(name) / P.SCALE) for name in ENDPOINT_COLUMNS}
    haversine = (
        "pow(sin((y2 - y1) / 2), 2) + cos(y1) * cos(y2) * pow(sin((x2 - x1) / 2), 2)"
    )
    central_angle = F.expr(f"2 * asin(sqrt(least({haversine}, 1)))")
    trapezoid_area = F.expr("(x2 - x1) * (sin(y1) + sin(y2)) / 2")
    sign = F.expr("IF(ring_no = 0, 1, -1)")
    return (
        extract_segments(well_formed_rings(features))
        .withColumns(in_radians)
        .groupBy(*features.drop("feature_id", "geom_type", "coords").columns, *RING_KEY)
        .agg(
            F.count("*").alias("n_segments"),
            (EARTH_RADIUS_KM * F.sum(central_angle)).alias("length_km"),
            (EARTH_RADIUS_KM**2 * sign * F.abs(F.sum(trapezoid_area))).alias(
                "area_km2"
            ),
        )
    )
