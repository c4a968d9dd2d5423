"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one vertex. ``pigeonhole`` generates candidate lists, and this
module verifies them against the actual words. Candidate pairs are never materialised: texts that
share lists are grouped into *blocks* of bounded size, and a task compares a pair of blocks, a
*tile*, with a matrix product. A small cluster of near-duplicates fits in one block, while a large
one is distributed across many tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from demarca.llm.pigeonhole import SimilarityConfig, build_candidate_lists
from demarca.llm.rows import repartition_for_write, id_order, filter_kept_rows, row_key
from demarca.llm.shingles import hash_shingles, encode_shingles, count_shared_shingles
from demarca.llm.texts import iter_slices
from demarca.operators.balance import (
    broadcast_join_if_small,
    get_shuffle_partitions,
    skew_join,
)
from demarca.operators.components import connected_components, find_min_connected_nodes
from demarca.workspace import scratch_table

_EDGE_SCHEMA = "a BIGINT, b BIGINT"
_CLUSTERING_STEPS = 2
# The low bits of a block id hold the block's index within its cluster.
_PART_BITS = 24


@dataclass(frozen=True)
class BlockingConfig:
    """Settings for partitioning the verification work. They do not affect results.

    A block holds about ``block_texts`` texts, or fewer if their total size exceeds ``block_bytes``.
    A candidate list with more than ``long_list`` texts is first compared against its pivot only.
    """

    block_texts: int = 256
    block_bytes: int = 2**20
    long_list: int = 4096


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return all pairs of distinct, similar texts as ``doc_a``, ``doc_b`` and ``jaccard``.

    Identical texts are represented by their smallest ``doc_id``, which ``find_similar_groups``
    returns as ``copy_of``. See that function for how edge cases are handled.
    """
    join = _SimilarityJoin(docs, similarity, blocking)
    edges = join.verify(join.lists, all_links=True)
    for endpoint in "ab":
        ids = join.texts.selectExpr(
            f"vertex AS {endpoint}", f"first.doc_id AS id_{endpoint}"
        )
        edges = skew_join(edges, ids, endpoint)
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    return edges.select(
        sorted_ids[0].alias("doc_a"), sorted_ids[1].alias("doc_b"), "jaccard"
    )


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Group documents into the connected components of the text similarity graph.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group),
    ``copy_of`` (the smallest id with identical text), ``row_key`` and ``kept`` (whether it is the
    first row of its group).

    Null or blank texts have no shingles and never match. A text shorter than the shingle width is a
    single shingle, and long texts are compared in full. Rows are matched on text only, so ids need
    not be unique; null ids sort last. Duplicate input rows produce duplicate output rows. Other
    columns are ignored, and empty input returns no rows.
    """
    join = _SimilarityJoin(docs, similarity, blocking)
    roots = join.components().withColumnRenamed("node", "vertex")
    matched = join.texts.join(roots, "vertex")
    canonical_by_root = matched.groupBy("root").agg(F.min("first").alias("leader"))
    canonical_by_digest = skew_join(matched, canonical_by_root, "root").select(
        "digest", "leader"
    )
    texts = join.texts.select("digest", "first").join(
        canonical_by_digest, "digest", "left"
    )
    current_row = F.struct(*id_order())
    canonical_row = F.coalesce("leader", "first", current_row)
    return skew_join(join.rows, texts, "digest", "left").select(
        "doc_id",
        "n_shingles",
        canonical_row["doc_id"].alias("component_id"),
        F.coalesce("first", current_row)["doc_id"].alias("copy_of"),
        "row_key",
        (canonical_row["row_key"] == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the first row of each group from ``find_similar_groups``, with all its columns."""
    return filter_kept_rows(docs, find_similar_groups(docs, similarity))


class _SimilarityJoin:
    """Metadata tables for one join: input ``rows``, distinct ``texts`` and candidate ``lists``."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
    ):
        self.docs = docs
        self.similarity = similarity
        self.blocking = blocking
        self.rows = scratch_table(
            repartition_for_write(_compute_doc_metadata(docs, similarity.width))
        )
        self.texts = scratch_table(
            self.rows.filter("n_shingles > 0")
            .groupBy("digest", "text_hash", "n_bytes")
            .agg(F.min(F.struct(*id_order())).alias("first"))
            .withColumn("vertex", F.monotonically_increasing_id())
        )
        # Pad the count: even the smallest set has a few segments, which add to the index size.
        n_shingles = self.rows.agg(F.sum(F.col("n_shingles") + 16)).first()[0] or 0
        self.lists = self._probed(
            scratch_table(build_candidate_lists(docs, similarity, n_shingles))
        )

    def _probed(self, candidates: DataFrame) -> DataFrame:
        """Keep probed lists with multiple members, adding their minimum text hash as ``pivot``."""
        list_stats = (
            candidates.groupBy("list_id")
            .agg(
                F.min("text_hash").alias("pivot"),
                F.count("*").alias("length"),
                F.bool_or("probes").alias("is_probed"),
            )
            .filter("is_probed AND length > 1")
            .selectExpr(
                "list_id", "pivot", f"length > {self.blocking.long_list} AS is_long"
            )
        )
        return scratch_table(skew_join(candidates, list_stats, "list_id"))

    def components(self) -> DataFrame:
        """Return the connected component ``root`` of each vertex that has an edge.

        A long list is usually one cluster of near-duplicates, so comparing members with the pivot
        connects it in linear time. Only members left outside the list's largest component are then
        compared with the whole list.
        """
        is_probe = F.expr("if(is_long, text_hash = pivot, probes)")
        edges = scratch_table(self.verify(self.lists.withColumn("probes", is_probe)))
        roots = connected_components(edges)
        long_lists = self.lists.filter("is_long")
        if long_lists.isEmpty():
            return roots
        labels = self.texts.join(
            roots, F.col("vertex") == F.col("node"), "left"
        ).selectExpr("text_hash", "coalesce(root, vertex) AS root")
        labelled = scratch_table(skew_join(long_lists, labels, "text_hash"))
        component_sizes = labelled.groupBy("list_id", "root").count().groupBy("list_id")
        split_lists = component_sizes.agg(
            F.expr("max_by(root, struct(count, root)) AS main"),
            F.count("*").alias("n_roots"),
        ).filter("n_roots > 1")
        remaining = skew_join(labelled, split_lists, "list_id").withColumn(
            "probes", F.expr("root != main")
        )
        return connected_components(
            edges.union(scratch_table(self.verify(scratch_table(remaining))))
        )

    def verify(self, candidates: DataFrame, all_links: bool = False) -> DataFrame:
        """Return verified edges ``(a, b)``: all of them, or enough to preserve connectivity."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, similarity, all_links)

        members = scratch_table(self._blocks(candidates))
        member_keys = members.select("row_key", "vertex", "block")
        texts = broadcast_join_if_small(
            self.docs.select(row_key(), "text"), member_keys, "row_key"
        )
        texts = texts.dropDuplicates(["vertex"]).select("block", "vertex", "text")
        tile_sides = _find_block_pairs(candidates, members).selectExpr(
            "*", "posexplode(array_distinct(array(low, high))) AS (side, block)"
        )
        tiles = _group_tiles_round_robin(
            skew_join(texts, tile_sides, "block").drop("block")
        )
        return tiles.applyInArrow(
            verify_tile,
            f"{_EDGE_SCHEMA}, jaccard DOUBLE" if all_links else _EDGE_SCHEMA,
        )

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        """Assign each candidate text to a ``block`` within its cluster.

        Each text points to the minimum pivot of its lists, and these pointers are followed for a
        fixed number of steps. Texts that reach the same pivot form a cluster (``family``). The few
        that probe long lists are clustered separately, as their blocks are copied to many tiles.
        """
        text_pivots = scratch_table(
            candidates.groupBy("text_hash").agg(
                F.min("pivot").alias("pivot"),
                F.expr("bool_or(probes AND is_long) AS is_apart"),
            )
        )
        next_pivots = text_pivots.selectExpr("text_hash AS pivot", "pivot AS further")
        for _ in range(_CLUSTERING_STEPS):
            text_pivots = skew_join(
                text_pivots, next_pivots, "pivot", "left"
            ).selectExpr("text_hash", "is_apart", "coalesce(further, pivot) AS pivot")
        clusters = text_pivots.selectExpr(
            "text_hash", "xxhash64(pivot, is_apart) AS family"
        )
        members = self.texts.join(clusters, "text_hash")
        block_fraction = F.greatest(
            F.col("n_bytes") / self.blocking.block_bytes,
            F.lit(1 / self.blocking.block_texts),
        )
        block_counts = members.groupBy("family").agg(
            F.ceil(F.sum(block_fraction)).alias("n_blocks")
        )
        return skew_join(members, block_counts, "family").selectExpr(
            "text_hash",
            "first.row_key",
            "vertex",
            f"shiftleft(family, {_PART_BITS}) + pmod(text_hash, n_blocks) AS block",
        )


def _compute_doc_metadata(docs: DataFrame, width: int) -> DataFrame:
    @F.arrow_udf("BIGINT")
    def count_shingles(texts: pa.Array) -> pa.Array:
        sizes = [hash_shingles(texts[rows], width).sizes for rows in iter_slices(texts)]
        return pa.array(np.concatenate(sizes), pa.int64())

    return docs.select(
        "doc_id",
        row_key(),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        F.xxhash64("text").alias("text_hash"),
        F.octet_length("text").alias("n_bytes"),
        count_shingles("text").alias("n_shingles"),
    )


def _find_block_pairs(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return block pairs (``low``, ``high``) where one block probes a list containing the other."""
    assigned = skew_join(candidates, members.select("text_hash", "block"), "text_hash")
    list_blocks = assigned.groupBy("list_id", "block").agg(
        F.bool_or("probes").alias("probes")
    )
    probe_blocks = list_blocks.filter("probes").selectExpr("list_id", "block AS prober")
    return (
        skew_join(list_blocks, probe_blocks, "list_id")
        .selectExpr("least(block, prober) AS low", "greatest(block, prober) AS high")
        .distinct()
    )


def _group_tiles_round_robin(df: DataFrame) -> GroupedData:
    """Group rows by tile, spreading a large cluster's tiles round-robin across partitions."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    cluster_exprs = ", ".join(
        f"shiftright({side}, {_PART_BITS})" for side in ("low", "high")
    )
    low, high = (f"pmod({side}, {2**_PART_BITS})" for side in ("low", "high"))
    partition_id = F.expr(
        f"int(pmod(hash({cluster_exprs}) + {high} * ({high} + 1) DIV 2 + {low}, {n_partitions}))"
    )
    partitioned = df.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy("task", "low", "high")


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, all_links: bool
) -> pa.Table:
    """Find similarity edges between sides 0 and 1 of a tile, or within it if it has one side."""
    vertices = tile["vertex"].to_numpy()
    is_right = tile["side"].to_numpy() == 1
    shingle_sets = encode_shingles(tile["text"].combine_chunks(), similarity.width)
    left = np.flatnonzero(~is_right)
    right = np.flatnonzero(is_right) if is_right.any() else left
    intersection = count_shared_shingles(shingle_sets, left, right)
    union = shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersection
    threshold = similarity.ratio
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    matches = np.nonzero(is_similar if is_right.any() else np.triu(is_similar, 1))
    a, b = left[matches[0]], right[matches[1]]
    if all_links:
        jaccard = intersection[matches] / union[matches]
        return pa.table({"a": vertices[a], "b": vertices[b], "jaccard": jaccard})
    roots = vertices[find_min_connected_nodes(a, b, len(vertices))]
    return pa.table({"a": roots[roots != vertices], "b": vertices[roots != vertices]})
