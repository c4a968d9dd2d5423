"""Validate geometries against the Simple Features rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.geometry.examination import TopologyResult, analyse_topology
from demarca.operators.geometry.location import RayCastConfig
from demarca.operators.geometry.rings import RING_KEY, is_well_formed_polygon
from demarca.operators.geometry.tiles import TILE_POINTS
from demarca.operators.geometry.topology import touch_graph_metrics

VALIDITY_STATUSES = ("valid", "repairable", "fatal", "unreadable")

# Validity status for each fault, ordered from most to least severe.
STATUS_BY_FAULT = {
    "no_shape": "unreadable",
    "unknown_type": "unreadable",
    "bad_point": "fatal",
    "collapsed_line": "fatal",
    "unsound_ring": "fatal",
    "ring_meets_itself": "repairable",
    "rings_cross": "repairable",
    "interior_split": "repairable",
    "hole_misplaced": "repairable",
    "polygons_overlap": "repairable",
}

_HAS_LENGTH = f"exists(line, p -> NOT {P.points_equal('p', 'get(line, 0)')}) IS TRUE"


def _structural_fault_sql(known_good: str) -> str:
    """Build the SQL expression for faults that can be detected without comparing segments."""
    all_well_formed = (
        f"forall(coords, part -> {is_well_formed_polygon('part', known_good)})"
    )
    return f"""CASE
        WHEN coords IS NULL THEN 'no_shape'
        WHEN geom_type IN {P.POLYGON_TYPES} AND {all_well_formed} THEN NULL
        WHEN (geom_type IN {P.POLYGON_TYPES + P.LINE_TYPES + P.POINT_TYPES}) IS NOT TRUE
          THEN 'unknown_type'
        WHEN NOT {P.all_points_valid(P.flatten_points())} THEN 'bad_point'
        WHEN geom_type IN {P.POLYGON_TYPES} THEN 'unsound_ring'
        WHEN geom_type IN {P.LINE_TYPES} AND NOT forall({P.flatten_rings()}, line -> {_HAS_LENGTH})
          THEN 'collapsed_line'
    END"""


def with_verdict(
    features: DataFrame, capacity: int = TILE_POINTS, known_good: str = "false"
) -> DataFrame:
    """Replace ``coords`` with the first matching ``fault`` and ``verdict`` in ``STATUS_BY_FAULT``.

    Rings may touch at isolated points, unless the touches form a cycle that disconnects the
    interior. ``rings_cross`` includes rings with overlapping segments. A ring must lie in the area
    enclosed by a polygon's other rings if it is a hole of that polygon, and must not otherwise.

    ``known_good`` is a SQL predicate for rows whose points the caller has already found valid.
    """
    passthrough_cols = features.drop("coords").columns
    n_holes = f"IF(geom_type IN {P.POLYGON_TYPES}, size({P.flatten_rings()}) - size(coords), 0)"
    topology = analyse_topology(
        features.selectExpr(
            "*",
            f"{_structural_fault_sql(known_good)} AS defect",
            f"{n_holes} AS n_holes",
        ),
        rays=RayCastConfig(probe=RING_KEY, target=["poly_no"], nudged=True),
        capacity=capacity,
        known_sound="defect IS NULL",
    )
    hole_fault = "IF(zeroifnull(n_holes_in_place) < n_holes, 'hole_misplaced', NULL)"
    all_faults = F.expr(f"array(defect, {hole_fault}) || coalesce(faults, array())")
    most_severe_fault = F.get(
        F.array_intersect(F.expr(f"array{tuple(STATUS_BY_FAULT)}"), all_faults), 0
    )
    when_clauses = " ".join(
        f"WHEN '{fault}' THEN '{status}'" for fault, status in STATUS_BY_FAULT.items()
    )
    return (
        topology.features.join(_inter_ring_faults(topology), "feature_id", "left")
        .select(*passthrough_cols, most_severe_fault.alias("fault"))
        .selectExpr("*", f"CASE fault {when_clauses} ELSE 'valid' END AS verdict")
    )


def _inter_ring_faults(topology: TopologyResult) -> DataFrame:
    """Aggregate the ``faults`` found by ring comparison and ``n_holes_in_place`` per feature."""
    # Each row is either a contact or a location, so a single scan handles both.
    intersecting_or_contained = topology.rows.filter(
        "contact.same_ring OR contact.kind != 'touch' OR location.n_inside > 0"
    ).selectExpr(
        "coalesce(contact.feature_id_a, location.feature_id_a) AS feature_id",
        """CASE
             WHEN contact.same_ring THEN 'ring_meets_itself'
             WHEN contact.kind IS NOT NULL THEN 'rings_cross'
             WHEN location.poly_no_a != location.poly_no_b THEN 'polygons_overlap'
           END AS fault""",
        """IF(location.poly_no_a = location.poly_no_b AND location.ring_no_a > 0,
              array(location.poly_no_a, location.ring_no_a), NULL) AS hole""",
    )
    disconnected_polygons = touch_graph_metrics(
        topology.contacts.filter("kind = 'touch'")
    ).filter("n_loops > 0")
    interior_faults = disconnected_polygons.selectExpr(
        "feature_id", "'interior_split' AS fault"
    )
    return (
        intersecting_or_contained.unionByName(interior_faults, allowMissingColumns=True)
        .groupBy("feature_id")
        .agg(
            F.collect_set("fault").alias("faults"),
            F.size(F.collect_set("hole")).alias("n_holes_in_place"),
        )
    )
