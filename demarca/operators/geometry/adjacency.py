"""Find the units of a boundary file that share a border, and the connected groups they form.

Nearly every shared segment belongs to two features, found by aggregating its minimum and maximum
feature id. A *hot* segment (``crowded`` in column names) belongs to more, for example when a unit
is duplicated many times. Its features are never joined pairwise: they are linked to the one with
the minimum id, and counted by ``_count_hot_segment_neighbours``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.operators.balance import fan_out_join, broadcast_join_if_small, skew_join
from demarca.operators.components import connected_components
from demarca.operators.geometry.rings import ENDPOINT_COLUMNS, normalized_segments
from demarca.workspace import scratch_table

_BORDER_KEY = ["file_path", *ENDPOINT_COLUMNS]


def compute_adjacency(features: DataFrame) -> DataFrame:
    """Compute each feature's neighbour count and connected group, based on shared segments."""
    segments = normalized_segments(features).select("feature_id", *_BORDER_KEY)
    shared_segments = scratch_table(
        segments.groupBy(*_BORDER_KEY)
        .agg(
            F.min("feature_id").alias("a"),
            F.max("feature_id").alias("b"),
            F.count("*").alias("n"),
        )
        .filter("a < b")
        .selectExpr(
            "a", "b", f"IF(n > 2, struct({', '.join(_BORDER_KEY)}), NULL) AS crowded"
        )
        .distinct()
    )
    pairs = shared_segments.filter("crowded IS NULL").select("a", "b")
    hot_segments = shared_segments.filter("crowded IS NOT NULL").select(
        "crowded.*", "a"
    )
    # The minimum feature id is a proxy for the file. Set sizes are bounded by the feature's own
    # segment count.
    hot_features = scratch_table(
        broadcast_join_if_small(segments, hot_segments, _BORDER_KEY)
        .groupBy("feature_id")
        .agg(
            F.collect_set("a").alias("least_owners"),
            F.sort_array(F.collect_set(F.concat_ws(" ", "a", *ENDPOINT_COLUMNS))).alias(
                "crowds"
            ),
        )
    )
    min_id_edges = hot_features.selectExpr(
        "explode(least_owners) AS a", "feature_id AS b"
    )
    neighbour_counts = (
        _get_pairwise_neighbours(pairs, hot_features)
        .unionByName(_count_hot_segment_neighbours(hot_features))
        .groupBy("feature_id")
        .agg(F.sum("n").alias("n_neighbours"))
    )
    return (
        features.join(neighbour_counts, "feature_id", "left")
        .join(
            _find_connected_groups(pairs.unionByName(min_id_edges)),
            "feature_id",
            "left",
        )
        .selectExpr(
            "feature_id",
            "zeroifnull(n_neighbours) AS n_neighbours",
            "coalesce(group_id, feature_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _find_connected_groups(edges: DataFrame) -> DataFrame:
    """Label each feature in ``edges`` with the minimum id and size of its connected component."""
    members = connected_components(edges)
    groups = members.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "root").withColumnRenamed("node", "feature_id")


def _get_pairwise_neighbours(pairs: DataFrame, hot_features: DataFrame) -> DataFrame:
    """Return one row per side of each pair, excluding pairs that also share a hot segment."""
    for side in "ab":
        side_segments = hot_features.selectExpr(
            f"feature_id AS {side}", f"crowds AS crowds_{side}"
        )
        pairs = skew_join(pairs, side_segments, side, "left")
    non_hot_pairs = pairs.filter("arrays_overlap(crowds_a, crowds_b) IS NOT TRUE")
    return non_hot_pairs.selectExpr("explode(array(a, b)) AS feature_id", "1L AS n")


def _count_hot_segment_neighbours(hot_features: DataFrame) -> DataFrame:
    """For each feature, return the number ``n`` of other features that share a hot segment with it.

    Features with the same hot segments form an equivalence *class*, and only classes are compared.
    A class's most shared segment contributes just its feature count, and its remaining segments add
    the classes not already counted. A segment shared by most of a file therefore produces no pairs.
    """
    classes = scratch_table(
        hot_features.groupBy("crowds").agg(
            F.min("feature_id").alias("class"), F.count("*").alias("size")
        )
    )
    class_segments = classes.selectExpr("class", "size", "explode(crowds) AS crowd")
    segment_totals = class_segments.groupBy("crowd").agg(F.sum("size").alias("total"))
    top_segments = scratch_table(
        skew_join(class_segments, segment_totals, "crowd")
        .groupBy("class")
        .agg(F.max(F.struct("total", "crowd")).alias("largest"))
        .selectExpr("class", "largest.total", "largest.crowd AS largest")
    )
    remaining = skew_join(class_segments, top_segments, "class").filter(
        "crowd != largest"
    )
    other_classes = class_segments.withColumnRenamed("class", "other")
    class_pairs = fan_out_join(
        remaining.select("class", "largest", "crowd"), other_classes, ["crowd"]
    )
    uncounted_pairs = skew_join(
        class_pairs.drop("crowd").distinct(),
        other_classes.selectExpr("other", "crowd AS largest"),
        ["other", "largest"],
        "anti",
    )
    counts = (
        uncounted_pairs.select("class", "size")
        .union(top_segments.selectExpr("class", "total - 1"))
        .groupBy("class")
        .agg(F.sum("size").alias("n"))
    )
    return skew_join(hot_features, classes.join(counts, "class"), "crowds").select(
        "feature_id", "n"
    )
