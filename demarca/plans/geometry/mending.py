"""Geometry cleanup and repair jobs."""

from pyspark.sql import DataFrame, SparkSession

from demarca.functions import points as P
from demarca.operators.balance import broadcast_join_stored_if_small, apply_bloom_filter
from demarca.operators.geometry.cleanup import clean_polygons, dropped_rings
from demarca.operators.geometry.measures import with_twice_area
from demarca.operators.geometry.repair import zero_buffer
from demarca.operators.geometry.rings import vertices
from demarca.operators.geometry.validity import with_verdict
from demarca.plans.inputs import read_repartitioned_geometries
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path, scratch_table


def vertex_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop repeated points, close open rings, remove collapsed ones and wind all the same way.

    The features go to ``cleaned_features`` and the removed rings, with their reason, to
    ``dropped_rings``. The result lists the remaining points under the original ring positions.
    """
    out_dir = out_dir or new_temp_path(spark, "cleanup")
    tables = Tables(spark, data_dir)
    cleaned = StoredTable(spark, f"{out_dir}/cleaned_features")
    cleaned.replace_all(
        clean_polygons(
            read_repartitioned_geometries(
                tables, "release_id", "file_path", "crs", "unit_name"
            )
        )
    )
    StoredTable(spark, f"{out_dir}/dropped_rings").replace_all(
        dropped_rings(cleaned.read())
    )
    return vertices(
        cleaned.read().select("feature_id", "origins", "coords")
    ).selectExpr(
        "feature_id",
        "origins[poly_no][ring_no].poly_no AS poly_no",
        "origins[poly_no][ring_no].ring_no AS ring_no",
        "point_no",
        "xi",
        "yi",
    )


def zero_buffer_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair invalid polygons with a zero-width buffer and report those that remain invalid.

    Returns one row per invalid input feature. Its ``outcome`` is ``repaired``, ``emptied`` if it
    enclosed no area, or ``still_invalid`` if it has an invalid point or is not a polygon. The old
    and new areas show how much the repair changed. Buffered geometries are revalidated before they
    are written to ``repaired_features``.
    """
    out_dir = out_dir or new_temp_path(spark, "repair")
    tables = Tables(spark, data_dir)
    validated = with_verdict(read_repartitioned_geometries(tables))
    failures = scratch_table(
        validated.filter("verdict != 'valid'").select("feature_id", "verdict")
    )
    candidates = apply_bloom_filter(tables["boundary_features"], failures, "feature_id")
    invalid = scratch_table(
        broadcast_join_stored_if_small(candidates, failures, "feature_id")
    )
    buffers = scratch_table(zero_buffer(invalid))
    valid_buffers = buffers.join(
        with_verdict(buffers).filter("verdict = 'valid'"), "feature_id", "semi"
    )
    repaired = StoredTable(spark, f"{out_dir}/repaired_features")
    repaired.replace_all(
        invalid.drop("geom_type", "coords", "verdict").join(valid_buffers, "feature_id")
    )

    repaired_metrics = with_twice_area(
        repaired.read().selectExpr(
            "*", "size(coords) AS n_polygons", f"size({P.flatten_rings()}) AS n_rings"
        )
    ).selectExpr("feature_id", "n_polygons", "n_rings", "area2 AS new_area2")
    return (
        with_twice_area(invalid)
        .join(repaired_metrics, "feature_id", "left")
        .selectExpr(
            "feature_id",
            "file_path",
            "verdict",
            """CASE
                 WHEN n_polygons > 0 THEN 'repaired'
                 WHEN n_polygons = 0 THEN 'emptied'
                 ELSE 'still_invalid'
               END AS outcome""",
            "n_polygons",
            "n_rings",
            "area2 AS old_area2",
            "new_area2",
        )
    )
