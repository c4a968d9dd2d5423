"""Coordinate reference system (CRS) and spatial extent checks for boundary files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demarca.functions.text import country_prefix, last_segment
from demarca.operators.balance import skew_join
from demarca.operators.geometry.extent import REQUIRED_CRS, with_bounds
from demarca.plans.inputs import read_geometries
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table

# Evaluated in order; the first match wins. x_reach and y_reach are maximum absolute coordinates.
OUT_OF_RANGE_CAUSES = {
    "no_points": "n_points = 0",
    "bad_point": "n_bad > 0",
    "rounding": "x_reach <= 180.000001 AND y_reach <= 90.000001",
    "swapped_axes": "x_reach <= 90 AND y_reach <= 180",
    "longitude_0_360": "xmin >= 0 AND xmax <= 360 AND y_reach <= 90",
    "projected": "x_reach > 360 OR y_reach > 360",
    "unexplained": "true",
}
# Minimum number of files needed to estimate a country's typical bounding box.
MIN_FILES_PER_COUNTRY = 3


def layer_crs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file's first feature declares EPSG:4326; count features in a different CRS."""
    return (
        Tables(spark, data_dir)["boundary_features"]
        .groupBy("file_path", "crs")
        .agg(F.count("*").alias("n"), F.min("feature_id").alias("feature_id"))
        .groupBy("file_path")
        .agg(
            F.sum("n").alias("n_features"),
            F.expr("min(struct(feature_id, crs, n)) AS first"),
        )
        .selectExpr(
            "file_path",
            "n_features",
            "first.crs",
            f"nvl2(first.crs, IF(first.crs = '{REQUIRED_CRS}', 'ok', 'wrong'), 'missing') AS state",
            "n_features - first.n AS n_other",
        )
    )


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's bounding box and whether it is within longitude and latitude range."""
    return with_bounds(read_geometries(Tables(spark, data_dir))).drop("geom_type")


def file_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coordinate ranges per file, showing what checking only the first feature would miss."""
    return (
        with_bounds(read_geometries(Tables(spark, data_dir), "file_path"))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_features"),
            F.expr("count_if(NOT in_range) AS n_out_of_range"),
            F.min_by("in_range", "feature_id").alias("first_in_range"),
            F.expr("min(IF(in_range, NULL, feature_id)) AS first_out_id"),
            *(F.min(bound).alias(bound) for bound in ("xmin", "ymin")),
            *(F.max(bound).alias(bound) for bound in ("xmax", "ymax")),
        )
    )


def out_of_range_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's out-of-range features by cause, so that editors know what to fix.

    A ``share`` near 1 indicates an incorrectly exported file; a small one indicates isolated
    outliers. See ``OUT_OF_RANGE_CAUSES`` for the possible causes.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in OUT_OF_RANGE_CAUSES.items()
    )
    # The window runs after aggregation, so each partition has only one row per cause.
    share = F.col("n_features") / F.sum("n_features").over(
        Window.partitionBy("file_path")
    )
    return (
        with_bounds(read_geometries(Tables(spark, data_dir), "file_path"))
        .selectExpr(
            "*", "greatest(-xmin, xmax) AS x_reach", "greatest(-ymin, ymax) AS y_reach"
        )
        .groupBy(
            "file_path",
            F.expr(f"CASE WHEN in_range THEN NULL {when_clauses} END AS cause"),
        )
        .agg(
            F.count("*").alias("n_features"),
            F.min("feature_id").alias("first_feature_id"),
        )
        .withColumn("share", share)
        .filter("cause IS NOT NULL")
    )


def misplaced_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that pass the range check but are spatial outliers for their country.

    A country's reference bounding box is the approximate median of each bound across its files
    (exact up to a few thousand files). A file is reported if the bounding box of its in-range
    features does not intersect the reference box. ``degrees_off`` is the gap between the boxes, and
    ``axes_swapped`` indicates whether swapping x and y would make them intersect.
    """
    bound_aggs = {"xmin": F.min, "ymin": F.min, "xmax": F.max, "ymax": F.max}
    file_bounds = scratch_table(
        with_bounds(read_geometries(Tables(spark, data_dir), "file_path"))
        .filter("in_range")
        .groupBy("file_path")
        .agg(*(agg_fn(bound).alias(bound) for bound, agg_fn in bound_aggs.items()))
        .withColumn("code", country_prefix(last_segment("file_path")))
    )
    medians = (
        F.percentile_approx(bound, 0.5).alias(f"usual_{bound}") for bound in bound_aggs
    )
    country_bounds = file_bounds.groupBy("code").agg(
        F.count("*").alias("n_files"), *medians
    )

    def gap_sql(file_axis: str, country_axis: str) -> str:
        return f"greatest({file_axis}min - usual_{country_axis}max, usual_{country_axis}min - {file_axis}max, 0)"

    return (
        skew_join(
            file_bounds,
            country_bounds.filter(f"n_files >= {MIN_FILES_PER_COUNTRY}"),
            "code",
        )
        .selectExpr(
            "file_path",
            "code",
            "n_files",
            f"greatest({gap_sql('x', 'x')}, {gap_sql('y', 'y')}) AS degrees_off",
            f"{gap_sql('y', 'x')} + {gap_sql('x', 'y')} = 0 AS axes_swapped",
        )
        .filter("degrees_off > 0")
    )
