"""Analyse the ring topology of each feature in a single scan of the geometries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from demarca.operators.geometry.contacts import CONTACT_KINDS
from demarca.operators.geometry.location import RayCastConfig
from demarca.operators.geometry.search import select_contacts, select_locations, search
from demarca.operators.geometry.tiles import (
    TILE_POINTS,
    is_oversized,
    split_into_tiles,
    build_feature_tiles,
)


@dataclass(frozen=True)
class TopologyResult:
    """Result of ``analyse_topology``. Each of ``rows`` is a feature, a contact or a location."""

    rows: DataFrame

    @property
    def features(self) -> DataFrame:
        """The analysed features, without their ``coords``."""
        return (
            self.rows.filter("feature.feature_id IS NOT NULL")
            .select("feature.*")
            .drop("coords")
        )

    @property
    def contacts(self) -> DataFrame:
        """The ``find_contacts`` rows, with a single ``feature_id`` for both sides."""
        contact_rows = select_contacts(self.rows)
        return contact_rows.withColumnRenamed("feature_id_a", "feature_id").drop(
            "feature_id_b"
        )

    @property
    def locations(self) -> DataFrame:
        """The ``locate_points`` rows. A feature split into tiles has partial counts per tile."""
        return select_locations(self.rows).withColumnRenamed(
            "feature_id_a", "feature_id"
        )


def analyse_topology(
    features: DataFrame,
    kinds: Sequence[str] = CONTACT_KINDS,
    rays: RayCastConfig | None = None,
    capacity: int = TILE_POINTS,
    known_sound: str = "false",
) -> TopologyResult:
    """Find contacts of the given ``kinds`` among each feature's valid rings, and cast ``rays``.

    Features with up to ``capacity`` points are processed without a shuffle. Larger ones are
    captured by the same scan, then split into tiles and distributed across the cluster. Add any
    other values derived from the geometries to ``features`` as columns, to avoid a second scan.
    Ring validation is skipped for rows that satisfy the SQL condition ``known_sound``.
    """
    oversized_coords = F.when(is_oversized(capacity), F.col("coords")).alias("coords")
    feature = F.struct(*features.drop("coords").columns, oversized_coords).alias(
        "feature"
    )
    feature_tiles = build_feature_tiles(
        features, capacity, feature, known_sound=known_sound
    )
    oversized_metrics = Observation()
    feature_tiles = feature_tiles.observe(
        oversized_metrics, F.count("feature.coords").alias("count")
    )
    rows = search(feature_tiles, kinds, rays, capacity)
    if oversized_metrics.get["count"]:
        oversized = rows.select("feature.*").filter("coords IS NOT NULL")
        tiles = split_into_tiles(
            oversized, for_rays=rays is not None, capacity=capacity
        )
        rows = rows.unionByName(
            search(tiles, kinds, rays, capacity), allowMissingColumns=True
        )
    return TopologyResult(rows)
