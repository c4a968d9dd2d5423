"""Topology checks within and between the well-formed rings of a feature.

Each function takes features with ``feature_id``, ``geom_type`` and ``coords``. ``capacity`` is the
point count above which a feature is split across multiple tasks; it never affects the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import skew_join
from demarca.operators.components import connected_components
from demarca.operators.geometry.contacts import find_touch_points
from demarca.operators.geometry.examination import analyse_topology
from demarca.operators.geometry.location import RayCastConfig
from demarca.operators.geometry.rings import (
    POLYGON_KEY,
    RING_KEY,
    RING_FIELDS,
    is_polygonal,
    is_well_formed_polygon,
    mask_polygons,
    filter_features_with_holes,
    filter_multi_ring_features,
)
from demarca.operators.geometry.tiles import TILE_POINTS
from demarca.workspace import scratch_table

CONFLICTS = ("cross", "shared_edge", "nested")


def self_intersections(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Count the segments, intersecting non-adjacent segment pairs and spikes of each ring."""
    ring_struct = f"struct({RING_FIELDS}, size({P.drop_consecutive_duplicates('ring')}) - 1L AS n_segments)"
    rings = F.expr(P.transform_rings(ring_struct, where=P.is_valid_ring("ring")))
    topology = analyse_topology(
        features.filter(is_polygonal()).withColumn("rings", rings), capacity=capacity
    )
    fault_counts = (
        topology.contacts.filter("same_ring")
        .groupBy("feature_id", "poly_no_a", "ring_no_a")
        .agg(F.count_if(~F.col("neighbours")), F.count_if("neighbours"))
        .toDF(*RING_KEY, "n_pairs", "n_spikes")
    )
    return (
        topology.features.select("feature_id", F.inline("rings"))
        .join(fault_counts, RING_KEY, "left")
        .fillna(0, ["n_pairs", "n_spikes"])
        .selectExpr("*", "n_pairs + n_spikes = 0 AS simple")
    )


def with_crossing_point(crossings: DataFrame) -> DataFrame:
    """Add the intersection of the two segments' lines as ``x``, ``y``, in unrounded millionths."""
    direction_b = ("x2_b - x1_b", "y2_b - y1_b")
    numerator = P.cross_product("x1_b - x1_a", "y1_b - y1_a", *direction_b)
    denominator = P.cross_product("x2_a - x1_a", "y2_a - y1_a", *direction_b)
    fraction = f"try_divide(double({numerator}), double({denominator}))"
    return crossings.selectExpr(
        "*",
        *(
            f"{axis}1_a + ({axis}2_a - {axis}1_a) * ({fraction}) AS {axis}"
            for axis in "xy"
        ),
    )


def find_self_crossings(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Find crossing segment pairs within each ring, with the crossing point in source file units.

    Each row also includes its feature's columns, except ``coords``.
    """
    topology = analyse_topology(features, ["cross"], capacity=capacity)
    crossings = with_crossing_point(topology.contacts.filter("same_ring")).selectExpr(
        "feature_id",
        "poly_no_a AS poly_no",
        "ring_no_a AS ring_no",
        "segment_a",
        "segment_b",
        *(f"{axis} / {P.SCALE}D AS {axis}" for axis in "xy"),
    )
    return skew_join(crossings, topology.features, "feature_id")


def ring_contacts(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Count the crossings, overlaps and touch points of each pair of intersecting rings."""
    contacts = analyse_topology(
        filter_multi_ring_features(features), capacity=capacity
    ).contacts
    touch_points_sql = ", ".join(
        f"IF(starts_on_other_{side}, struct(x1_{side} AS x, y1_{side} AS y), NULL)"
        for side in "ab"
    )
    return (
        contacts.filter("NOT same_ring")
        .selectExpr("*", f"posexplode(array({touch_points_sql})) AS (side, touch)")
        .groupBy(
            "feature_id",
            *(
                F.col(f"{part}_no_{side}").alias(f"{part}_{side}")
                for side in "ab"
                for part in ("poly", "ring")
            ),
        )
        .agg(
            F.expr("count_if(side = 0 AND kind = 'cross') AS n_crossings"),
            F.expr("count_if(side = 0 AND kind = 'overlap') AS n_overlaps"),
            F.count_distinct("touch").alias("n_touch_points"),
        )
        .selectExpr("*", "n_crossings + n_overlaps = 0 AS allowed")
    )


def hole_placement(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Count each hole's vertices inside, on and outside its shell, for well-formed shells only.

    ``nested_in`` is the first other hole that contains one of these vertices.
    """
    features = mask_polygons(
        filter_features_with_holes(features),
        f"size(polygon) > 1 AND {P.is_valid_ring('get(polygon, 0)')}",
    )
    hole_struct = f"struct({RING_FIELDS}, {P.count_distinct('ring')} AS n_vertices)"
    holes = F.expr(
        P.transform_rings(
            hole_struct, where=f"ring_no > 0 AND {P.is_valid_ring('ring')}"
        )
    )
    ray_config = RayCastConfig(probe=RING_KEY, target=["poly_no", "ring_no"])
    topology = analyse_topology(
        features.withColumn("holes", holes),
        kinds=(),
        rays=ray_config,
        capacity=capacity,
    )
    hole_locations = (
        topology.locations.filter("poly_no_a = poly_no_b")
        .withColumnsRenamed({"poly_no_a": "poly_no", "ring_no_a": "ring_no"})
        .groupBy(*RING_KEY)
        .agg(
            F.expr("sum(n_inside) FILTER (WHERE ring_no_b = 0) AS n_inside"),
            F.expr("sum(n_on) FILTER (WHERE ring_no_b = 0) AS n_on"),
            F.expr(
                "min(ring_no_b) FILTER (WHERE ring_no_b > 0 AND n_inside > 0) AS nested_in"
            ),
        )
    )
    return (
        topology.features.select("feature_id", F.inline("holes"))
        .join(hole_locations, RING_KEY, "left")
        .fillna(0, ["n_inside", "n_on"])
        .selectExpr(
            *RING_KEY,
            "n_inside",
            "n_on",
            "n_vertices - n_inside - n_on AS n_outside",
            "nested_in",
        )
        .selectExpr("*", "n_outside = 0 AND nested_in IS NULL AS contained")
    )


def polygon_conflicts(features: DataFrame, capacity: int = TILE_POINTS) -> DataFrame:
    """Find conflicting pairs of well-formed polygons, with the first match in ``CONFLICTS``."""
    features = mask_polygons(
        features.filter("size(coords) > 1"), is_well_formed_polygon("polygon")
    )
    ray_config = RayCastConfig(probe=POLYGON_KEY, target=["poly_no"])
    topology = analyse_topology(features, ["cross", "overlap"], ray_config, capacity)
    pair_key = ["feature_id", "poly_no_a", "poly_no_b"]
    intersecting = topology.contacts.selectExpr(
        *pair_key, "IF(kind = 'cross', 0, 1) AS conflict"
    )
    nested = topology.locations.filter("n_inside > 0").selectExpr(
        *pair_key, "2 AS conflict"
    )
    return (
        intersecting.unionByName(nested)
        .filter("poly_no_a != poly_no_b")
        .groupBy(
            "feature_id",
            F.least("poly_no_a", "poly_no_b").alias("poly_a"),
            F.greatest("poly_no_a", "poly_no_b").alias("poly_b"),
        )
        .agg(F.get(F.lit(list(CONFLICTS)), F.min("conflict")).alias("conflict"))
    )


def touch_graph_metrics(contacts: DataFrame) -> DataFrame:
    """Compute metrics of the graph linking touch points to rings, per polygon with touching rings.

    ``n_merges`` is the ring count minus the number of connected components. Each additional ring at
    a point either merges two components or closes a cycle, and a cycle disconnects the interior. So
    ``n_loops`` is the number of (point, ring) edges minus the number of points and merges.
    """
    touches = find_touch_points(
        contacts.filter("poly_no_a = poly_no_b AND NOT same_ring")
    ).selectExpr(
        "feature_id",
        "poly_no_a AS poly_no",
        "ring_no_a AS a",
        "ring_no_b AS b",
        "x",
        "y",
    )
    # Materialize the touches: they are used twice and are much smaller than their input.
    touches = scratch_table(touches)
    points_and_edges = (
        touches.selectExpr(
            *POLYGON_KEY, "x", "y", "explode(array(a, b, NULL)) AS ring_no"
        )
        .distinct()
        .selectExpr(*POLYGON_KEY, "IF(ring_no IS NULL, 'point', 'pair') AS item")
    )
    merges = connected_components(touches, POLYGON_KEY).filter("node != root")
    return (
        points_and_edges.unionByName(merges.selectExpr(*POLYGON_KEY, "'merge' AS item"))
        .groupBy(*POLYGON_KEY)
        .agg(
            F.expr("count_if(item = 'point') AS n_touch_points"),
            F.expr("count_if(item = 'merge') AS n_merges"),
            F.expr("count_if(item = 'pair') - count_if(item != 'pair') AS n_loops"),
        )
    )


def check_interior_connectivity(
    features: DataFrame, capacity: int = TILE_POINTS
) -> DataFrame:
    """Check if touching rings disconnect the interior of each well-formed polygon with holes."""
    features = mask_polygons(
        filter_features_with_holes(features),
        f"size(polygon) > 1 AND {is_well_formed_polygon('polygon')}",
    )
    topology = analyse_topology(
        features.withColumn("sizes", F.transform("coords", F.size)), capacity=capacity
    )
    return (
        topology.features.selectExpr(
            "feature_id", "posexplode(sizes) AS (poly_no, n_rings)"
        )
        .filter("n_rings > 0")
        .join(touch_graph_metrics(topology.contacts), POLYGON_KEY, "left")
        .fillna(0)
        .selectExpr(
            *POLYGON_KEY,
            "n_rings",
            "n_touch_points",
            "n_rings - n_merges AS n_groups",
            "n_loops",
            "n_loops > 0 AS split",
        )
    )
