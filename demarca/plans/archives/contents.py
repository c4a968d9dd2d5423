"""Check archive integrity and layout, list archive members and load their features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.functions.text import ascii_lower
from demarca.operators.geometry.extent import with_bounds
from demarca.operators.geometry.rings import with_computed_columns
from demarca.plans.inputs import archives
from demarca.sources.archives import check_integrity, inspect_archives
from demarca.sources.geojson import read_geojson
from demarca.sources.shapefiles import read_shapefiles
from demarca.sources.store import StoredTable
from demarca.sources.tables import Tables
from demarca.workspace import new_temp_path

# Sidecar files required alongside each .shp layer.
SIDECAR_EXTENSIONS = ("dbf", "prj", "shx")


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive is a fully extractable zip. Corrupt archives never fail the job."""
    return check_integrity(archives(Tables(spark, data_dir), "release_id"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive with their sizes and integrity status."""
    return (
        inspect_archives(archives(Tables(spark, data_dir)))
        .select("file_path", F.inline("members"))
        .selectExpr(
            "file_path",
            "member_no",
            "member_name",
            "endswith(member_name, '/') AS is_folder",
            "packed_bytes",
            "unpacked_bytes",
            "crc32",
            "intact",
        )
    )


def archive_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report layout problems that may prevent an intact archive from loading.

    A valid archive has exactly one top-level layer, all required shapefile sidecars, and no member
    that would be extracted outside the target directory (path traversal).
    """
    intact_archives = inspect_archives(archives(Tables(spark, data_dir))).filter(
        "state = 'ok'"
    )
    member_names = with_computed_columns(
        intact_archives.select(
            "file_path", F.transform("members.member_name", ascii_lower).alias("names")
        ),
        names="filter(array_distinct(names), name -> NOT startswith(name, '__macosx/'))",
    )
    layers = (
        "filter(names, name -> endswith(name, '.shp') OR endswith(name, '.geojson'))"
    )
    shapefiles = (
        "filter(names, name -> endswith(name, '.shp') AND NOT contains(name, '/'))"
    )
    required_sidecars = (
        f"transform({shapefiles}, name -> left(name, length(name) - 3) || ending)"
    )
    missing_extensions = f"filter(array{SIDECAR_EXTENSIONS}, ending -> size(array_except({required_sidecars}, names)) > 0)"
    is_unsafe_path = "startswith(name, '/') OR array_contains(split(name, '/'), '..')"
    return member_names.selectExpr(
        "file_path",
        f"size(filter({layers}, name -> NOT contains(name, '/'))) AS n_layers",
        f"size(filter({layers}, name -> contains(name, '/'))) AS n_nested_layers",
        f"array_join({missing_extensions}, ',') AS missing_files",
        f"size(filter(names, name -> {is_unsafe_path})) AS n_unsafe",
    ).selectExpr(
        "*", "n_layers = 1 AND missing_files = '' AND n_unsafe = 0 AS layout_ok"
    )


def read_stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the features written by ``store_layers``, including their full coordinates."""
    layers = StoredTable(spark, f"{base_dir}/features", ["file_path"]).read()
    return layers.filter("feature_no IS NOT NULL").drop("state", "problem")


def store_layers(parsed_layers: DataFrame, base_dir: str) -> DataFrame:
    """Write a layer reader's output and return the size and extent of each stored feature.

    Existing rows for the same archives in ``features`` are replaced. An archive or member without
    features keeps a placeholder row, so ``rejected_members`` can be derived without a second pass.
    """
    spark = parsed_layers.sparkSession
    features_table = StoredTable(spark, f"{base_dir}/features", ["file_path"])
    features_table.load(parsed_layers)
    rejected = features_table.read().filter("problem IS NOT NULL")
    StoredTable(spark, f"{base_dir}/rejected_members").replace_all(
        rejected.select("file_path", "member_no", "member_name", "problem")
    )
    feature_stats = read_stored_features(spark, base_dir).selectExpr(
        "file_path",
        "member_no",
        "feature_no",
        "crs",
        "unit_name",
        "geom_type",
        "zeroifnull(array_size(coords)) AS n_polygons",
        f"size({P.flatten_rings()}) AS n_rings",
        "coords",
    )
    return with_bounds(feature_stats).drop("n_bad", "in_range")


def archive_feature_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the GeoJSON members of all archives into a feature table, quarantining invalid ones."""
    out_dir = out_dir or new_temp_path(spark, "features")
    parsed_layers = read_geojson(archives(Tables(spark, data_dir), "release_id"))
    return store_layers(parsed_layers, f"{out_dir}/geojson")


def shapefile_feature_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the shapefiles of all archives into a feature table, quarantining invalid ones."""
    out_dir = out_dir or new_temp_path(spark, "features")
    parsed_layers = read_shapefiles(archives(Tables(spark, data_dir), "release_id"))
    return store_layers(parsed_layers, f"{out_dir}/shapefiles")
