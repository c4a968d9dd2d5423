"""Validate boundary archives: zip integrity, CRS, coordinate bounds and geometry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import (
    fits_broadcast,
    apply_bloom_filter,
    repartition_small_scan,
)
from demarca.operators.geometry.extent import REQUIRED_CRS, is_in_range
from demarca.operators.geometry.validity import with_verdict
from demarca.operators.messages import SEPARATOR
from demarca.sources.geojson import read_geojson
from demarca.workspace import scratch_table

_SHAPE_COLUMNS = ["file_path", "crs", "geom_type", "coords"]


def check_listed_archives(
    paths: DataFrame, archives: DataFrame, shapefile_features: DataFrame
) -> DataFrame:
    """Run ``check_archives``, opening only the archives whose ``file_path`` is in ``paths``.

    If ``paths`` is small enough, it is broadcast to both scans. Otherwise it is applied as a Bloom
    filter, so few shapefile features are validated unnecessarily and none are shuffled.
    """
    archives = repartition_small_scan(archives, "file_path")
    shapefile_features = repartition_small_scan(shapefile_features, "feature_id")
    if not fits_broadcast(paths):
        candidates = apply_bloom_filter(archives, paths, "file_path")
        matched = candidates.join(paths.distinct().hint("merge"), "file_path", "semi")
        return check_archives(
            matched, apply_bloom_filter(shapefile_features, paths, "file_path")
        )
    return check_archives(
        archives.join(F.broadcast(paths), "file_path", "semi"),
        shapefile_features.join(F.broadcast(paths), "file_path", "semi"),
    )


def check_archives(archives: DataFrame, shapefile_features: DataFrame) -> DataFrame:
    """Validate each archive, replacing ``content`` with ``error`` and ``warning`` (empty if valid).

    Each archive is opened once, in memory. Its features come from its GeoJSON members, falling back
    to its rows in ``shapefile_features``. Features are validated without being grouped by file, so
    a large file is distributed across the cluster.

    The error is the state of a corrupt zip, or ``unreadable``, or whichever of ``crs``, ``bounds``
    and ``geometry`` apply. ``crs`` and ``bounds`` are based on the first feature only. The warning
    is ``repairable``. Features after the first fatal or unreadable one are ignored. ``details``
    gives editors the CRS, the bounding box, and the first invalid feature of each severity.
    """
    passthrough_columns = [name for name in archives.columns if name != "content"]
    numbered = read_geojson(archives).withColumn(
        "number", F.monotonically_increasing_id()
    )
    unpacked = scratch_table(numbered)
    files = unpacked.groupBy(*passthrough_columns, "state").agg(
        F.expr("count(member_no) > 0 AS has_geojson"),
        F.expr("count(problem) > 0 AS has_bad_member"),
        F.expr("min(member_name || ': ' || problem) AS bad_member"),
    )
    # Use odd ids for GeoJSON features and even ids for shapefile features to avoid collisions.
    features = (
        unpacked.filter("feature_no IS NOT NULL")
        .selectExpr(
            *_SHAPE_COLUMNS,
            "shiftleft(bigint(member_no), 32) + feature_no AS position",
            "shiftleft(number, 1) + 1 AS feature_id",
        )
        .union(
            shapefile_features.selectExpr(
                *_SHAPE_COLUMNS, "feature_id", "shiftleft(feature_id, 1)"
            )
        )
    )
    return (
        files.join(_find_first_errors(features), ["file_path", "has_geojson"], "left")
        .withColumn(
            "loads", F.expr("state = 'ok' AND NOT has_bad_member AND with_crs = first")
        )
        .selectExpr(
            *passthrough_columns,
            f"""CASE
                  WHEN state != 'ok' THEN state
                  WHEN loads IS NOT TRUE OR stop = unreadable THEN 'unreadable'
                  ELSE concat_ws(
                    '{SEPARATOR}',
                    IF(wrong_crs = first, 'crs', NULL),
                    IF(out_of_range = first, 'bounds', NULL),
                    IF(stop IS NOT NULL, 'geometry', NULL))
                END AS error""",
            "IF(loads AND repairable = least(repairable, stop), 'repairable', '') AS warning",
            f"""concat_ws('; ', bad_member, IF(loads, array(
                  IF(wrong_crs = first, wrong_crs_text, NULL),
                  IF(out_of_range = first, out_of_range_text, NULL),
                  IF(repairable = least(repairable, stop), repairable_text, NULL),
                  stop_text), NULL)) AS details""",
        )
    )


def _find_first_errors(features: DataFrame) -> DataFrame:
    """For each file, find the positions of its first feature and its first error of each type."""
    conditions = {
        "first": "true",
        "with_crs": "crs IS NOT NULL",
        "wrong_crs": f"crs != '{REQUIRED_CRS}'",
        "out_of_range": "NOT in_range",
        "repairable": "verdict = 'repairable'",
        "unreadable": "verdict = 'unreadable'",
        "stop": "verdict IN ('fatal', 'unreadable')",
    }
    is_geojson = "getbit(feature_id, 0) = 1"
    member_position = "format_string('%d of member %d', position & 4294967295, shiftright(position, 32))"
    error_message = f"concat('feature ', IF({is_geojson}, {member_position}, string(position)), ': ', fault)"
    messages = {
        "wrong_crs": "'crs is ' || crs",
        "out_of_range": "'first feature ' || box",
        "repairable": error_message,
        "stop": error_message,
    }
    bounds = (
        f"array_{agg}({P.flatten_points()}.{axis})"
        for axis in "xy"
        for agg in ("min", "max")
    )
    bbox_message = f"format_string('spans x %s to %s, y %s to %s', {', '.join(bounds)})"
    aggregations = [
        f"min(IF({condition}, position, NULL)) AS {name}"
        for name, condition in conditions.items()
    ]
    for name, message in messages.items():
        error_struct = (
            f"IF({conditions[name]}, struct(position, {message} AS text), NULL)"
        )
        aggregations.append(f"min({error_struct}).text AS {name}_text")
    range_checked = features.withColumn("in_range", is_in_range())
    range_checked = range_checked.withColumn(
        "box", F.expr(f"IF(in_range, NULL, {bbox_message})")
    )
    return (
        with_verdict(range_checked, known_good="in_range")
        .groupBy("file_path", F.expr(f"{is_geojson} AS has_geojson"))
        .agg(*map(F.expr, aggregations))
    )
