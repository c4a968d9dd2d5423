"""Ring-level checks. ``demarca.functions.points`` defines valid points and well-formed rings."""

from pyspark.sql import DataFrame, SparkSession

from demarca.functions import points as P
from demarca.operators.geometry import topology
from demarca.operators.geometry.rings import (
    RING_KEY,
    explode_rings,
    well_formed_rings,
    vertices,
    with_computed_columns,
)
from demarca.plans.inputs import read_repartitioned_geometries
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path


def feature_vertices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all geometries into the ``vertices`` table, with exact fixed-point coordinates.

    Rows are sorted by ``file_path`` within partitions, so filters on it can skip data pages.
    """
    out_dir = out_dir or new_temp_path(spark, "vertices")
    features = read_repartitioned_geometries(Tables(spark, data_dir), "file_path")
    vertex_rows = vertices(features.sortWithinPartitions("file_path", "feature_id"))
    table = StoredTable(spark, f"{out_dir}/vertices")
    table.replace_all(
        vertex_rows.select(*RING_KEY, "point_no", "file_path", "x", "y", "xi", "yi")
    )
    return table.read()


def ring_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every polygon ring for valid coordinates, closure and at least three distinct points."""
    rings = explode_rings(read_repartitioned_geometries(Tables(spark, data_dir)))
    prev_point = "get(points, i - 1)"
    is_repeated = f"{P.points_equal('p', prev_point)} AND {P.is_valid_point('p')} AND {P.is_valid_point(prev_point)}"
    metrics = {
        "n_points": "bigint(size(points))",
        "n_bad": "bigint(size(points) - size(good))",
        "n_distinct": f"bigint({P.count_distinct('good')})",
        "n_repeats": f"bigint(size(filter(points, (p, i) -> {is_repeated})))",
        "closed": P.is_closed("points"),
    }
    ring_stats = with_computed_columns(
        with_computed_columns(rings, good=P.filter_valid_points("points")), **metrics
    )
    return ring_stats.selectExpr(
        *RING_KEY, *metrics, "n_bad = 0 AND closed AND n_distinct > 2 AS sound"
    )


def ring_area_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed ring's winding and twice its exact signed area (square millionths)."""
    rings = well_formed_rings(read_repartitioned_geometries(Tables(spark, data_dir)))
    return with_computed_columns(rings, area2=P.twice_signed_area("points")).selectExpr(
        *RING_KEY,
        "area2",
        "CASE WHEN area2 > 0 THEN 'ccw' WHEN area2 < 0 THEN 'cw' ELSE 'zero' END AS winding",
    )


def ring_self_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the self-crossings, self-touches and spikes in each well-formed ring."""
    return topology.self_intersections(
        read_repartitioned_geometries(Tables(spark, data_dir))
    )


def self_crossing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each ring self-crossing, so that editors can locate and fix it."""
    crossings = topology.find_self_crossings(
        read_repartitioned_geometries(Tables(spark, data_dir), "file_path")
    )
    return crossings.select(*RING_KEY, "segment_a", "segment_b", "file_path", "x", "y")
