"""Compare administrative units within a boundary file and against the next coarser level.

Each function takes features with ``feature_id``, ``file_path``, ``geom_type`` and ``coords``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import (
    fan_out_join,
    broadcast_join_if_small,
    broadcast_join_stored_if_small,
    skew_join,
)
from demarca.operators.geometry.copies import deduplicate_outlines
from demarca.operators.geometry.location import RayCastConfig
from demarca.operators.geometry.rings import well_formed_rings, with_computed_columns
from demarca.operators.geometry.search import find_contacts, locate_points
from demarca.operators.geometry.tiles import split_into_runs, build_scope_tiles, tile
from demarca.workspace import scratch_table

# Files are shuffled anyway, so their tiles can be small, which reduces task skew.
FILE_TILE_POINTS = 50_000

_LAYER_PATH_PATTERN = r"^([^/]*)/ADM([0-9])/([A-Z]{3})_ADM\2\.zip\z"


def border_crossings(
    features: DataFrame, capacity: int = FILE_TILE_POINTS
) -> DataFrame:
    """Find pairs of crossing features within each file and count their crossing segment pairs."""
    deduplicated, original_mapping = deduplicate_outlines(features)
    oversized_files = _find_oversized_scopes(
        original_mapping.filter("feature_id = original_id"), "file_path", capacity
    )
    small, large = deduplicated, None
    if not oversized_files.isEmpty():
        small = broadcast_join_stored_if_small(
            deduplicated, oversized_files, "file_path", "anti"
        )
        large = broadcast_join_stored_if_small(
            deduplicated, oversized_files, "file_path", "semi"
        )
    tiles = _build_tiles(small, large, "file_path", capacity)
    crossings = (
        find_contacts(tiles, ["cross"]).groupBy("feature_id_a", "feature_id_b").count()
    )
    mapping_a = original_mapping.selectExpr(
        "original_id AS feature_id_a", "feature_id AS one", "file_path"
    )
    mapping_b = original_mapping.selectExpr(
        "original_id AS feature_id_b", "feature_id AS other"
    )
    crossings = scratch_table(skew_join(mapping_a, crossings, "feature_id_a"))
    return (
        fan_out_join(crossings, mapping_b, ["feature_id_b"])
        .filter("one != other")
        .groupBy(
            F.least("one", "other").alias("feature_a"),
            F.greatest("one", "other").alias("feature_b"),
            "file_path",
        )
        .agg(F.sum("count").alias("n_crossings"))
    )


def _find_oversized_scopes(
    point_counts: DataFrame, scope: str, capacity: int
) -> DataFrame:
    """Return each ``scope`` whose total ``n_points`` exceeds the capacity of one tile."""
    totals = point_counts.groupBy(scope).agg(F.sum("n_points").alias("load"))
    return scratch_table(totals.filter(F.col("load") > capacity).select(scope))


def _build_tiles(
    small: DataFrame, large: DataFrame | None, scope: str, capacity: int, **tile_options
) -> DataFrame:
    """Build the tiles of each ``scope``. ``large`` holds the features of oversized scopes, if any.

    Most scopes fit in one tile and are shuffled directly. Only oversized scopes are materialized
    and partitioned by ``tile``, which receives ``tile_options``.
    """

    def build_runs(features: DataFrame) -> DataFrame:
        return split_into_runs(well_formed_rings(features).drop("geom_type"), capacity)

    tiles = build_scope_tiles(build_runs(small), scope)
    if large is None:
        return tiles
    return tiles.unionByName(
        tile(build_runs(large), scope, capacity=capacity, **tile_options)
    )


def find_parent_files(features: DataFrame) -> DataFrame:
    """Map each ``child`` file to its ``parent``, the next coarser level of the same country."""
    release, level, country = (
        F.regexp_extract("child", _LAYER_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    parent_path = F.lag("child").over(
        Window.partitionBy(release, country).orderBy(level)
    )
    return (
        features.selectExpr("file_path AS child")
        .distinct()
        .filter(F.col("child").rlike(_LAYER_PATH_PATTERN))
        .withColumn("parent", parent_path)
        .filter("parent IS NOT NULL")
    )


def parent_units(features: DataFrame, capacity: int = FILE_TILE_POINTS) -> DataFrame:
    """Match each unit to the parent file's unit that covers the most of its distinct vertices."""
    file_pairs = scratch_table(find_parent_files(features))
    file_roles = file_pairs.selectExpr(
        "child AS pair",
        "stack(2, child, false, parent, true) AS (file_path, is_parent)",
    )
    deduplicated, original_mapping = deduplicate_outlines(features)
    file_point_counts = (
        original_mapping.filter("feature_id = original_id")
        .groupBy("file_path")
        .agg(F.sum("n_points").alias("n_points"))
    )
    oversized_pairs = _find_oversized_scopes(
        skew_join(file_point_counts, file_roles, "file_path"), "pair", capacity
    )
    file_roles = skew_join(
        file_roles,
        oversized_pairs.selectExpr("pair", "true AS is_crowded"),
        "pair",
        "left",
    )
    features_with_roles = broadcast_join_if_small(
        deduplicated, file_roles.fillna(False), "file_path"
    ).drop("file_path")

    # Count child vertices and materialize the oversized pairs in a single scan.
    features_with_counts = scratch_table(
        _with_vertex_count(features_with_roles.filter("is_crowded OR NOT is_parent"))
    )
    small = features_with_roles.filter("NOT is_crowded").drop("is_crowded")
    large = (
        None
        if oversized_pairs.isEmpty()
        else features_with_counts.filter("is_crowded").select(small.columns)
    )
    tiles = _build_tiles(
        small, large, "pair", capacity, for_rays=True, target_flag="is_parent"
    )
    best_matches = (
        locate_points(
            tiles,
            RayCastConfig(["feature_id"], ["feature_id"], target_flag="is_parent"),
        )
        .filter("n_inside + n_on > 0")
        .groupBy(F.col("feature_id_a").alias("original_id"))
        .agg(
            F.expr(
                "min(struct(-n_inside - n_on AS shortfall, feature_id_b AS id)) AS parent"
            )
        )
    )
    child_units = features_with_counts.filter("NOT is_parent").selectExpr(
        "feature_id AS original_id", "n_vertices"
    )
    matched = child_units.filter("n_vertices > 0").join(
        best_matches, "original_id", "left"
    )
    return skew_join(original_mapping, matched, "original_id").selectExpr(
        "feature_id",
        "n_vertices",
        "parent.id AS parent_id",
        "n_vertices + zeroifnull(parent.shortfall) AS n_outside",
    )


def _with_vertex_count(features_with_roles: DataFrame) -> DataFrame:
    """Add ``n_vertices`` for each child unit. Only oversized pairs keep their ``coords``."""
    valid_ring_points = (
        f"flatten(filter({P.flatten_rings()}, ring -> {P.is_valid_ring('ring')}))"
    )
    # The count expression references the points several times, so validate the rings up front.
    with_points = with_computed_columns(
        features_with_roles,
        points=f"IF(is_parent, array(), {valid_ring_points})",
        coords="IF(is_crowded, coords, NULL)",
    )
    n_vertices = F.expr(f"bigint({P.count_distinct('points')})")
    return with_points.withColumn("n_vertices", n_vertices).drop("points")
