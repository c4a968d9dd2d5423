"""Detect duplicate outlines within a file. Only geometry fingerprints are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.functions import points as P
from demarca.operators.balance import broadcast_join_if_small, skew_join
from demarca.operators.geometry.rings import ENDPOINT_COLUMNS, normalized_segments
from demarca.workspace import scratch_table

_N_HASHES = 3
# Hashes are truncated so that their sum cannot overflow for any geometry that fits in a row.
_HASH_BITS = 36


def with_original_id(features: DataFrame) -> DataFrame:
    """Label each feature that has a valid ring with the lowest id for its file and outline.

    ``original_id`` and ``n_alike`` replace the geometry columns. Two outlines are equal if they
    consist of the same segments. The fingerprint sums the segment hashes, so it is independent of
    start points, winding order, repeated points and ring order.
    """
    hashes = {
        f"hash_{seed}": F.shiftright(
            F.xxhash64(F.lit(seed), *ENDPOINT_COLUMNS), 64 - _HASH_BITS
        )
        for seed in range(_N_HASHES)
    }
    fingerprints = scratch_table(
        normalized_segments(features)
        .groupBy(features.drop("geom_type", "coords").columns)
        .agg(*(F.sum(value).alias(name) for name, value in hashes.items()))
    )
    outline_key = ["file_path", *hashes]
    duplicate_groups = (
        fingerprints.groupBy(*outline_key)
        .agg(F.min("feature_id").alias("original_id"), F.count("*").alias("n_alike"))
        .filter("n_alike > 1")
    )
    return (
        skew_join(fingerprints, duplicate_groups, outline_key, "left")
        .withColumn("original_id", F.coalesce("original_id", "feature_id"))
        .fillna(1, ["n_alike"])
        .drop(*hashes)
    )


def find_duplicate_outlines(features: DataFrame) -> DataFrame:
    """Return the ``with_original_id`` rows for features that duplicate an earlier one."""
    return with_original_id(features).filter("feature_id != original_id")


def deduplicate_outlines(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep one feature per file and outline, so that duplicates are compared only once.

    Also returns the ``with_original_id`` mapping, including each feature's ``n_points``, so that
    results can be propagated to the duplicates.
    """
    features = features.select("feature_id", "file_path", "geom_type", "coords")
    with_point_counts = features.withColumn("n_points", F.expr(P.count_points()))
    id_mapping = scratch_table(with_original_id(with_point_counts))
    duplicate_ids = id_mapping.filter("feature_id != original_id").select("feature_id")
    return (
        broadcast_join_if_small(features, duplicate_ids, "feature_id", "anti"),
        id_mapping,
    )
