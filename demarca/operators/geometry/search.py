"""Search tiles for segment contacts and point locations, with bounded work per task.

The number of points per tile is bounded, but with long segments the number of candidate pairs grows
quadratically. Each task counts the pairs before testing any. Tiles over the limit are deferred to a
second pass and replicated across as many tasks as needed, each testing one shard of the pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demarca.operators.balance import get_shuffle_partitions
from demarca.operators.geometry.contacts import (
    CONTACT_SCHEMA,
    CONTACT_KINDS,
    contacts_among,
)
from demarca.operators.geometry.location import (
    COUNT_COLUMNS,
    RayCastConfig,
    location_schema,
    locations_among,
    merge_partial_rays,
)
from demarca.operators.geometry.sweep import (
    PairLimitExceededError,
    iter_segment_batches,
)
from demarca.operators.geometry.tiles import TILE_COLUMNS, TILE_POINTS
from demarca.workspace import scratch_table

# Maximum number of pairs a task tests per point of tile capacity.
PAIRS_PER_POINT = 40


def find_contacts(
    tiles: DataFrame, kinds: Sequence[str] = CONTACT_KINDS, capacity: int = TILE_POINTS
) -> DataFrame:
    """Find contacts of the given ``kinds`` between any two segments in the same tile."""
    return select_contacts(search(tiles, kinds, None, capacity))


def locate_points(
    tiles: DataFrame, rays: RayCastConfig, capacity: int = TILE_POINTS
) -> DataFrame:
    """Sum the ``locations_among`` counts across tiles, which must be built with ``for_rays``."""
    locations = select_locations(search(tiles, (), rays, capacity))
    return (
        locations.groupBy(locations.drop(*COUNT_COLUMNS).columns)
        .sum(*COUNT_COLUMNS)
        .toDF(*locations.columns)
    )


def select_contacts(results: DataFrame) -> DataFrame:
    return results.where("contact.kind IS NOT NULL").select("contact.*")


def select_locations(results: DataFrame) -> DataFrame:
    return (
        results.where("location.n_inside IS NOT NULL").select("location.*").drop("ray")
    )


def search(
    tiles: DataFrame, kinds: Sequence[str], rays: RayCastConfig | None, capacity: int
) -> DataFrame:
    """Return one row per ``contact``, ``location`` and passed-through ``feature`` in the tiles."""
    max_pairs = PAIRS_PER_POINT * capacity
    is_partial = F.expr("location.ray IS NOT NULL" if rays else "false")
    is_deferred = F.expr("aside.n_shares IS NOT NULL")
    pending_metrics = Observation()
    first_pass = _run_search_pass(tiles, kinds, rays, max_pairs)
    first_pass = first_pass.observe(
        pending_metrics, F.count_if(is_deferred | is_partial).alias("count")
    )
    results = scratch_table(first_pass)
    if not pending_metrics.get["count"]:
        return results.drop("aside")

    shards = results.where(is_deferred).select("aside.*")
    shards = shards.selectExpr("*", "explode(sequence(0, n_shares - 1)) AS share")
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    partition_id = F.expr(
        f"int(pmod(hash(west, south, runs.first, runs.feature_id) + share, {n_partitions}))"
    )
    second_pass = _run_search_pass(
        shards.repartitionById(n_partitions, partition_id), kinds, rays, max_pairs
    )
    results = results.unionByName(
        scratch_table(second_pass), allowMissingColumns=True
    ).drop("aside")
    if not rays:
        return results
    merged = merge_partial_rays(results.select("location.*"), rays).select(
        F.struct("*").alias("location")
    )
    return results.where(~is_partial).unionByName(
        scratch_table(merged), allowMissingColumns=True
    )


def _run_search_pass(
    tiles: DataFrame, kinds: Sequence[str], rays: RayCastConfig | None, max_pairs: int
) -> DataFrame:
    """Return the ``search`` rows of one pass, plus an ``aside`` row per deferred tile and type."""
    schema = StructType([field for field in tiles.schema if field.name == "feature"])
    search_funcs = {}
    if kinds:
        search_funcs["contact"] = partial(contacts_among, kinds=kinds)
        schema.add("contact", StructType.fromDDL(CONTACT_SCHEMA))
    if rays:
        search_funcs["location"] = partial(locations_among, rays=rays)
        schema.add("location", location_schema(tiles, rays))
    deferred_schema = StructType([tiles.schema[name] for name in TILE_COLUMNS])
    schema = schema.add(
        "aside", deferred_schema.add("wanted", "string").add("n_shares", "long")
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_batch(name: str, values: pa.Array) -> pa.RecordBatch:
        columns = [
            values if f.name == name else pa.nulls(len(values), f.type)
            for f in arrow_schema
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "feature" in arrow_schema.names:
                yield build_batch("feature", batch["feature"])
            for search_type, search_func in search_funcs.items():
                for segments in iter_segment_batches(
                    _filter_tiles(search_type, batch), max_pairs
                ):
                    try:
                        yield from (
                            build_batch(search_type, rows.to_struct_array())
                            for rows in search_func(segments)
                        )
                    except PairLimitExceededError as error:
                        n_shards = np.ceil(error.n_pairs / max_pairs).astype(np.int64)
                        yield build_batch(
                            "aside", _defer_tiles(segments.tiles, search_type, n_shards)
                        )

    return tiles.mapInArrow(search_batches, schema)


def _filter_tiles(search_type: str, tiles: pa.RecordBatch) -> pa.RecordBatch:
    if "wanted" in tiles.schema.names:
        return tiles.filter(pc.equal(tiles["wanted"], search_type))
    if search_type == "location":
        return tiles.filter(pc.greater(tiles["runs"].value_lengths(), 1))
    return tiles


def _defer_tiles(
    tiles: pa.RecordBatch, search_type: str, n_shards: np.ndarray
) -> pa.Array:
    tiles = tiles.select(TILE_COLUMNS).append_column(
        "wanted", pa.repeat(search_type, len(tiles))
    )
    return (
        tiles.append_column("n_shares", n_shards).filter(n_shards > 0).to_struct_array()
    )
