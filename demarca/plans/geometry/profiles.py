"""Jobs that profile boundary size and resolution using mergeable aggregates and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.functions.text import country_prefix, last_segment, second_segment
from demarca.operators.geometry.extent import is_in_range
from demarca.operators.geometry.measures import measure_spherical_rings
from demarca.operators.geometry.rings import (
    extract_segments,
    well_formed_rings,
    vertices,
)
from demarca.plans.inputs import read_geometries, read_repartitioned_geometries
from demarca.sources.tables import Tables

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def approx_feature_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the vertex count per feature for each administrative level."""
    quantiles = F.percentile_approx("n_points", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        read_geometries(Tables(spark, data_dir), "file_path")
        .withColumn("n_points", F.expr(P.count_points()))
        .groupBy(second_segment("file_path").alias("level_folder"))
        .agg(
            F.count("*").alias("n_features"),
            F.max("n_points").alias("most"),
            quantiles.alias("q"),
        )
        .selectExpr(
            "level_folder",
            "n_features",
            "most AS max_points",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def approx_segment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each file's resolution as its median and p95 segment length, in its CRS units."""
    quantiles = F.percentile_approx("length", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        extract_segments(
            well_formed_rings(
                read_repartitioned_geometries(Tables(spark, data_dir), "file_path")
            )
        )
        .selectExpr("file_path", f"hypot(x2 - x1, y2 - y1) / {P.SCALE}D AS length")
        .groupBy("file_path")
        .agg(F.count("*").alias("n_segments"), quantiles.alias("q"))
        .selectExpr(
            "file_path", "n_segments", "q[0] AS median_length", "q[1] AS p95_length"
        )
    )


def approx_distinct_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct vertex count to show how much geometry is duplicated.

    The ``(all)`` row is computed from the union of the per-country sketches.
    """
    features = Tables(spark, data_dir)["boundary_features"].select(
        country_prefix(last_segment("file_path")).alias("code"), "coords"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("xi", "yi"), SKETCH_BITS)
    return (
        vertices(features)
        .filter("xi IS NOT NULL")
        .groupBy("code")
        .agg(F.count("*").alias("n_points"), sketch.alias("sketch"))
        .withColumn("code", F.explode(F.array("code", F.lit("(all)"))))
        .groupBy("code")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def boundary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's unit count, area, perimeter and resolution for the release catalog.

    Includes only units that have a well-formed ring and are within longitude and latitude range.
    Borders shared by two units are counted twice in ``outline_km``.
    """
    features = read_repartitioned_geometries(
        Tables(spark, data_dir), "file_path"
    ).filter(is_in_range())
    metrics = ["n_segments", "length_km", "area_km2"]
    return (
        measure_spherical_rings(features)
        .groupBy("file_path", "feature_id")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_units"),
            F.sum("area_km2").alias("area_km2"),
            F.min("area_km2").alias("smallest_km2"),
            F.max("area_km2").alias("largest_km2"),
            F.sum("length_km").alias("outline_km"),
            F.expr("1000 * sum(length_km) / sum(n_segments) AS mean_segment_m"),
        )
    )
