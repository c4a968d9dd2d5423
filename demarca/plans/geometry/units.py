"""Consistency checks for administrative units, within a file and across levels and releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions.text import ascii_lower, relative_path
from demarca.operators.balance import skew_join
from demarca.operators.geometry import units
from demarca.operators.geometry.adjacency import compute_adjacency
from demarca.operators.geometry.copies import find_duplicate_outlines
from demarca.operators.geometry.measures import with_twice_area
from demarca.operators.lineage import join_with_predecessor, get_derived_releases
from demarca.plans.inputs import read_geometries, read_repartitioned_geometries
from demarca.sources.tables import Tables
from demarca.workspace import scratch_table

# Relative tolerance for area differences between levels, which are digitized separately.
COVERAGE_TOLERANCE = 0.01


def neighbour_border_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units in the same file whose borders cross. Shared or touching borders are allowed."""
    return units.border_crossings(read_geometries(Tables(spark, data_dir), "file_path"))


def unit_parent_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unit to the parent that contains most of it and report how much lies outside."""
    return units.parent_units(read_geometries(Tables(spark, data_dir), "file_path"))


def unit_adjacency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each file's units into connected components by shared borders to find isolated ones."""
    return compute_adjacency(read_geometries(Tables(spark, data_dir), "file_path"))


def unit_area_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that were ``added``, ``removed`` or ``resized`` since a release's predecessor.

    Features with the same file and name form one unit. Only files in both releases are compared.
    """
    tables = Tables(spark, data_dir)
    areas = scratch_table(
        with_twice_area(
            read_repartitioned_geometries(
                tables, "release_id", "file_path", "unit_name"
            )
        )
        .groupBy(
            "release_id", relative_path("file_path").alias("relative_path"), "unit_name"
        )
        .agg(F.sum("area2").alias("area2"))
    )
    files = areas.groupBy("release_id", "relative_path").count()
    common_files = join_with_predecessor(
        get_derived_releases(tables["releases"]), files, ["relative_path"], "inner"
    )
    named_units = areas.filter("unit_name IS NOT NULL")
    comparison = join_with_predecessor(
        common_files.drop("new", "old"), named_units, ["relative_path", "unit_name"]
    )
    return comparison.filter("NOT old.area2 <=> new.area2").selectExpr(
        "release_id",
        "relative_path",
        "unit_name",
        "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'resized')) AS change",
        "old.area2 AS old_area2",
        "new.area2 AS new_area2",
    )


def level_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's area with that of the parent administrative level in its country.

    A level's units should fully cover the parent level. A ``gap`` suggests missing units, and an
    ``excess`` suggests duplicate units or a CRS mismatch. The state is ``unknown`` if the parent
    level has no area.
    """
    areas = scratch_table(
        with_twice_area(
            read_repartitioned_geometries(Tables(spark, data_dir), "file_path")
        )
        .groupBy("file_path")
        .agg(F.count("*").alias("n_features"), F.sum("area2").alias("area2"))
    )
    parent_areas = areas.selectExpr("file_path AS parent_path", "area2 AS parent_area2")
    state = f"""CASE
        WHEN coverage IS NULL THEN 'unknown'
        WHEN coverage < 1 - {COVERAGE_TOLERANCE} THEN 'gap'
        WHEN coverage > 1 + {COVERAGE_TOLERANCE} THEN 'excess'
        ELSE 'complete'
    END"""
    return (
        units.find_parent_files(areas)
        .toDF("file_path", "parent_path")
        .join(areas, "file_path")
        .join(parent_areas, "parent_path")
        .withColumn(
            "coverage",
            F.expr("IF(parent_area2 > 0, double(area2) / parent_area2, NULL)"),
        )
        .selectExpr(
            "file_path", "parent_path", "n_features", "coverage", f"{state} AS state"
        )
    )


def duplicate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find features that duplicate the outline of an earlier feature in the same file.

    Duplicates are valid individually but are double-counted in file totals. ``original_id`` is the
    first feature with that outline, and ``n_alike`` is the total number of features sharing it.
    """
    duplicates = find_duplicate_outlines(
        read_repartitioned_geometries(Tables(spark, data_dir), "file_path", "unit_name")
    )
    return duplicates.select(
        "feature_id", "file_path", "unit_name", "original_id", "n_alike"
    )


def unit_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List units whose names cannot be used as a join key.

    ``problem`` is the first that applies: the name is ``missing``, ``repeated`` within the file
    (ignoring ASCII case and surrounding spaces), or ``padded`` with spaces.
    """
    unit_names = (
        Tables(spark, data_dir)["boundary_features"]
        .select("feature_id", "file_path", "unit_name")
        .withColumn("plain", F.nullif(ascii_lower(F.trim("unit_name")), F.lit("")))
    )
    duplicate_names = (
        unit_names.groupBy("file_path", "plain")
        .agg(F.count("*").alias("n_units"), F.min("feature_id").alias("first_id"))
        .filter("n_units > 1")
    )
    problem = """CASE
        WHEN plain IS NULL THEN 'missing'
        WHEN first_id IS NOT NULL THEN 'repeated'
        WHEN unit_name != trim(unit_name) THEN 'padded'
    END"""
    return (
        skew_join(unit_names, duplicate_names, ["file_path", "plain"], "left")
        .selectExpr(
            "feature_id", "file_path", "unit_name", f"{problem} AS problem", "first_id"
        )
        .filter("problem IS NOT NULL")
    )
