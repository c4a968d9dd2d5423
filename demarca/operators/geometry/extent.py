"""Bounding boxes, and the CRS and coordinate range checks for a layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.geometry.rings import with_computed_columns

REQUIRED_CRS = "epsg:4326"
TOLERANCE = 1e-12
MAX_LONGITUDE = 180 + TOLERANCE
MAX_LATITUDE = 90 + TOLERANCE


def is_in_range() -> Column:
    """Check that a geometry is non-empty with only valid longitudes and latitudes. Never null."""
    point_in_range = (
        f"(abs(p.x) <= {MAX_LONGITUDE!r}D AND abs(p.y) <= {MAX_LATITUDE!r}D) IS TRUE"
    )
    return F.expr(
        f"{P.count_points()} > 0"
        f" AND forall({P.flatten_rings()}, ring -> ring IS NULL OR forall(ring, p -> {point_in_range}))"
    )


def with_bounds(features: DataFrame) -> DataFrame:
    """Replace ``coords`` with point counts, the bounding box of valid points and ``in_range``."""
    with_stats = with_computed_columns(
        features, good=P.filter_valid_points(P.flatten_points())
    ).selectExpr(
        "*",
        f"{P.count_points()} AS n_points",
        f"{P.count_points()} - size(good) AS n_bad",
        *(
            f"array_{agg}(good.{axis}) AS {axis}{agg}"
            for agg in ("min", "max")
            for axis in "xy"
        ),
    )
    return with_stats.withColumn("in_range", is_in_range()).drop("coords", "good")
