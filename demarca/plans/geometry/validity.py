"""Geometry validation, and ring topology checks that diagnose invalid features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.operators.balance import skew_join
from demarca.operators.geometry import topology
from demarca.operators.geometry.validity import VALIDITY_STATUSES, with_verdict
from demarca.plans.inputs import read_geometries, read_repartitioned_geometries
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table


def ring_pair_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rings within a feature that cross, overlap along an edge or touch."""
    return topology.ring_contacts(read_geometries(Tables(spark, data_dir)))


def hole_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every hole lies inside its shell and not inside another hole."""
    return topology.hole_placement(read_geometries(Tables(spark, data_dir)))


def multipolygon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polygons within a feature that cross, share an edge or are nested."""
    return topology.polygon_conflicts(read_geometries(Tables(spark, data_dir)))


def interior_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polygons whose interior is disconnected by holes touching each other and the shell."""
    return topology.check_interior_connectivity(
        read_geometries(Tables(spark, data_dir))
    )


def feature_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feature as ``valid``, ``repairable``, ``fatal`` or ``unreadable``."""
    validated = with_verdict(
        read_repartitioned_geometries(Tables(spark, data_dir), "file_path")
    )
    return validated.select("feature_id", "file_path", "verdict")


def feature_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe error for each invalid feature, so that editors know what to fix."""
    validated = with_verdict(
        read_repartitioned_geometries(Tables(spark, data_dir), "file_path", "unit_name")
    )
    return validated.filter("fault IS NOT NULL").drop("geom_type")


def file_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's features by validity status, and the errors its fail-fast check misses.

    The file check stops at the first fatal or unreadable feature. ``n_hidden`` counts the invalid
    features after it, which go unreported until that feature is fixed.
    """
    validated = scratch_table(feature_validity(spark, data_dir))
    invalid = validated.filter("verdict != 'valid'")
    first_blocking_errors = (
        invalid.filter("verdict != 'repairable'")
        .groupBy("file_path")
        .agg(
            F.min("feature_id").alias("stop_id"),
            F.min_by("verdict", "feature_id").alias("stop"),
        )
    )
    error_summary = (
        skew_join(invalid, first_blocking_errors, "file_path", "left")
        .groupBy("file_path", "stop_id", F.col("stop").alias("stop_verdict"))
        .agg(
            F.expr(
                "min(IF(verdict = 'repairable', feature_id, NULL)) AS first_repairable_id"
            ),
            F.expr("count_if(feature_id > stop_id) AS n_hidden"),
        )
    )
    status_counts = validated.groupBy("file_path").agg(
        F.count("*").alias("n_features"),
        *(
            F.expr(f"count_if(verdict = '{status}') AS n_{status}")
            for status in VALIDITY_STATUSES
        ),
    )
    return status_counts.join(error_summary, "file_path", "left").fillna(
        0, ["n_hidden"]
    )
