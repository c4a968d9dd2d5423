"""Exact nearest-neighbour search, pruned by segment statistics at several resolutions.

Split two vectors into the same segments. Within a segment of n components, their squared distance
is at least n * ((difference of means)^2 + (difference of standard deviations)^2). The means and
standard deviations therefore form a compact *sketch*, and the distance between sketches is a lower
bound on the distance between their vectors. A sketch has the same norm as its vector, so the inner
product of sketches is also an upper bound on that of the vectors. Finer segments give tighter
bounds (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).

Queries and candidates are hash-partitioned into blocks. Each *tile*, one query block paired with
one candidate block, is searched within a single task, which prunes pairs using the bounds from
coarse to fine and scores the remaining pairs exactly.
"""

import math
import sys
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from demarca.llm.texts import is_run_start
from demarca.operators.balance import get_shuffle_partitions
from demarca.workspace import scratch_table

METRICS = ("inner_product", "euclidean")
COMPONENTS_PER_BLOCK = 2**20

# Above this squared norm, scores could overflow int64 or double and need arbitrary precision.
_SAFE_SQUARED_LENGTH = {"bigint": 2.0**60, "double": 1e300}
_SCORE_RANGE = {
    "bigint": (-(2**63), 2**63 - 1),
    "double": (-sys.float_info.max, sys.float_info.max),
}
# Out-of-range scores are ranked by ``excess``, an order-preserving offset-binary encoding that fits
# any sum of products of doubles. ``_IN_RANGE_MARKER`` sorts between negative and positive overflows.
_EXCESS_BYTES = 264
_IN_RANGE_MARKER = b"\x80"
_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 512
_COMPONENTS_PER_BATCH = 2**16
# If at least this fraction of pairs remains, a dense matrix product beats gathering their sketches.
_DENSITY_THRESHOLD = 0.05
_ROUNDING_TOLERANCE = 1e-9


class Block(NamedTuple):
    """Vectors with their ids, squared norms, and sketches ordered from coarse to fine."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    sketches: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        """Build a block with a sketch for each segment width 2, 8, 32, ... below the dimension."""
        widths = [
            2 * 4**level for level in range(12) if 2 * 4**level < vectors.shape[1]
        ]
        sketches = [sketch(vectors, width) for width in reversed(widths)]
        return cls(ids, vectors, np.square(vectors, dtype=float).sum(axis=1), sketches)

    def parts(self, size: int) -> list["Block"]:
        ranges = (slice(start, start + size) for start in range(0, len(self.ids), size))
        return [
            Block(
                self.ids[r],
                self.vectors[r],
                self.squares[r],
                [s[r] for s in self.sketches],
            )
            for r in ranges
        ]


def sketch(vectors: np.ndarray, width: int) -> np.ndarray:
    """Compute the scaled mean and standard deviation of each segment of ``width`` components."""
    padded = np.pad(vectors.astype(float), [(0, 0), (0, -vectors.shape[1] % width)])
    segments = padded.reshape(len(vectors), -1, width)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(width)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    components_per_block: int = COMPONENTS_PER_BLOCK,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product or the
    negative squared distance. It is an exact integer if both sides hold integers, or doubles
    declared to be ``whole_numbers``. Ties are broken by the smaller id. If there are fewer than
    ``k`` candidates, all are returned. A pair whose score overflows the column type gets its
    correct rank and a null score.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, and duplicate rows are removed. Distinct vectors with the same id are
    all kept, and as queries they share one ranking. Other columns are ignored. If either input is
    empty, so is the result.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"Need a positive k and one of the metrics {METRICS}.")
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint" if all(isinstance(t, IntegralType) for t in input_types) else "double"
    )
    score_type = "bigint" if whole_numbers else element_type
    queries, candidates = (
        scratch_table(_clean_embeddings(df, element_type))
        for df in (queries, candidates)
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, metric, exclude_self, score_type)

    schema = f"query_id BIGINT, vec_id BIGINT, score {score_type}, excess BINARY"
    matches = _group_by_tile(queries, candidates, components_per_block).applyInArrow(
        search, schema
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("excess"), F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window)
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _clean_embeddings(df: DataFrame, element_type: str) -> DataFrame:
    # A null component makes the predicate null, and Spark treats NaN as greater than infinity.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"array<{element_type}>"),
        )
        .filter(F.isnotnull("vec_id") & is_finite)
        .distinct()
    )


def _group_by_tile(
    queries: DataFrame, candidates: DataFrame, components_per_block: int
) -> GroupedData:
    """Union both inputs and group them by every pair of query block and candidate block."""

    def count_blocks(df: DataFrame) -> int:
        n_rows, max_dim = df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        return n_rows * max(max_dim or 0, 1) // components_per_block + 1

    spark = queries.sparkSession
    block_counts = {
        "query_block": count_blocks(queries),
        "candidate_block": count_blocks(candidates),
    }
    # Split the queries further to use idle cores. Smaller candidate blocks would weaken pruning.
    min_query_blocks = (
        spark.sparkContext.defaultParallelism // block_counts["candidate_block"]
    )
    block_counts["query_block"] = max(block_counts["query_block"], min_query_blocks)

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{block_col == 'query_block'} AS is_query",
            f"int(pmod(xxhash64(vec_id), {block_counts[block_col]})) AS {block_col}",
            f"explode(sequence(0, {block_counts[other_block_col] - 1})) AS {other_block_col}",
        )

    tiled = assign_tiles(queries, *block_counts).unionByName(
        assign_tiles(candidates, *reversed(block_counts))
    )
    # A tile's cost is the product of its block sizes, so even small tiles must not be coalesced.
    return tiled.repartition(get_shuffle_partitions(spark), *block_counts).groupBy(
        *block_counts
    )


def _search_tile(
    tile: pa.Table, k: int, metric: str, exclude_self: bool, score_type: str
) -> pa.Table:
    tile = tile.sort_by("vec_id")
    embeddings = tile["embedding"].combine_chunks()
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = embeddings.flatten().to_numpy()
    vectors = np.zeros((len(tile), max(lengths.max(), 1)), values.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()

    dtype = np.int64 if score_type == "bigint" else np.float64
    with np.errstate(over="ignore"):
        may_overflow = (
            np.square(vectors, dtype=float).sum(axis=1)
            > _SAFE_SQUARED_LENGTH[score_type]
        )
    is_safe_query = is_query & ~may_overflow
    is_safe_candidate = ~is_query & ~may_overflow

    def build_block(mask: np.ndarray) -> Block:
        return Block.of(ids[mask], vectors[mask].astype(dtype, copy=False))

    matches = [(ids[:0], ids[:0], np.empty(0, dtype))]
    if is_safe_query.any() and is_safe_candidate.any():
        candidate_batches = build_block(is_safe_candidate).parts(_CANDIDATES_PER_BATCH)
        for queries in build_block(is_safe_query).parts(_QUERIES_PER_BATCH):
            matches.append(
                _top_k_over_batches(queries, candidate_batches, k, metric, exclude_self)
            )
    safe_matches = pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
    tables = [
        safe_matches.append_column(
            "excess", pa.repeat(_IN_RANGE_MARKER, len(safe_matches))
        )
    ]

    for left_mask, right_mask in (
        (is_query & may_overflow, ~is_query),
        (is_safe_query, ~is_query & may_overflow),
    ):
        if left_mask.any() and right_mask.any():
            inputs = (
                ids[left_mask],
                vectors[left_mask],
                ids[right_mask],
                vectors[right_mask],
            )
            for columns in _top_k_overflow_safe(
                *inputs, k, metric, exclude_self, score_type
            ):
                tables.append(pa.table(columns, schema=tables[0].schema))
    return pa.concat_tables(tables).combine_chunks()


def _top_k_overflow_safe(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    metric: str,
    exclude_self: bool,
    score_type: str,
) -> Iterator[list[tuple]]:
    """Yield each query's top-k result columns for pairs whose scores could overflow.

    Double-precision bounds prune most pairs, and the rest are scored with arbitrary precision.
    """
    distinct, inverse = np.unique(candidates, axis=0, return_inverse=True)
    float_vectors, inverse = distinct.astype(float), inverse.ravel()
    for query_id, query in zip(query_ids, queries):
        indices = np.flatnonzero((candidate_ids != query_id) | (not exclude_self))
        if len(indices) > k:
            lower, upper = _estimate_score_bounds(
                query.astype(float), float_vectors, metric
            )[:, inverse[indices]]
            indices = indices[upper >= np.partition(lower, -k)[-k]]
        scores = {
            j: _compute_exact_score(query, distinct[j], metric, score_type)
            for j in set(inverse[indices])
        }
        top_indices = sorted(
            indices, key=lambda i: (-scores[inverse[i]], candidate_ids[i])
        )[:k]
        rows = [
            (
                query_id,
                candidate_ids[i],
                *_encode_score_overflow(scores[inverse[i]], score_type),
            )
            for i in top_indices
        ]
        if rows:
            yield list(zip(*rows))


def _estimate_score_bounds(
    query: np.ndarray, candidates: np.ndarray, metric: str
) -> np.ndarray:
    """Return lower and upper score bounds as two rows, infinite where doubles overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        if metric == "euclidean":
            estimates = -np.square(candidates - query).sum(axis=1)
            magnitudes = np.square(np.abs(candidates) + np.abs(query)).sum(axis=1)
        else:
            estimates, magnitudes = candidates @ query, np.abs(candidates) @ np.abs(
                query
            )
        bounds = (
            estimates + [[-_ROUNDING_TOLERANCE], [_ROUNDING_TOLERANCE]] * magnitudes
        )
    return np.where(np.isfinite(bounds), bounds, [[-np.inf], [np.inf]])


def _compute_exact_score(
    left: np.ndarray, right: np.ndarray, metric: str, score_type: str
) -> int | float:
    """Compute the exact score of one pair. Double scores are rounded once, if they are in range."""
    exact_type = int if score_type == "bigint" else Fraction
    pairs = zip(map(exact_type, left.tolist()), map(exact_type, right.tolist()))
    score = sum(-((a - b) ** 2) if metric == "euclidean" else a * b for a, b in pairs)
    return (
        float(score)
        if score_type == "double" and abs(score) <= sys.float_info.max
        else int(score)
    )


def _encode_score_overflow(
    score: int | float, score_type: str
) -> tuple[int | float | None, bytes]:
    min_score, max_score = _SCORE_RANGE[score_type]
    if min_score <= score <= max_score:
        return score, _IN_RANGE_MARKER
    return None, (score + 2 ** (8 * _EXCESS_BYTES - 1)).to_bytes(_EXCESS_BYTES)


def _top_k_over_batches(
    queries: Block,
    candidate_batches: list[Block],
    k: int,
    metric: str,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, candidate ids and scores of the top ``k`` matches per query.

    Each batch is pruned against the k-th best score so far. Batches are ordered by id, so later
    candidates lose ties. Integer scores must therefore strictly exceed the k-th score, which lets
    the bounds prune further duplicates of a frequent vector.
    """
    query_indices = np.empty(0, int)
    ids = queries.ids[:0]
    scores = queries.vectors[:0, 0]
    tie_margin = 0.5 if np.issubdtype(scores.dtype, np.integer) else 0
    thresholds = np.full(len(queries.ids), -np.inf)
    for batch in candidate_batches:
        rows, columns = prune_candidates(queries, batch, thresholds, metric)
        batch_scores = _score_pairs(
            queries.vectors, batch.vectors, rows, columns, metric
        )
        is_eligible = batch_scores >= thresholds[rows]
        if exclude_self:
            is_eligible &= queries.ids[rows] != batch.ids[columns]
        query_indices = np.concatenate([query_indices, rows[is_eligible]])
        ids = np.concatenate([ids, batch.ids[columns[is_eligible]]])
        scores = np.concatenate([scores, batch_scores[is_eligible]])

        order = np.lexsort((ids, -scores, query_indices))
        positions = np.arange(len(order))
        ranks = (
            positions
            - np.maximum.accumulate(positions * is_run_start(query_indices[order]))
            + 1
        )
        kth_indices = order[ranks == k]
        top_indices = order[ranks <= k]
        thresholds[query_indices[kth_indices]] = scores[kth_indices] + tie_margin
        query_indices = query_indices[top_indices]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return queries.ids[query_indices], ids, scores


def prune_candidates(
    queries: Block, candidates: Block, thresholds: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose upper bounds all reach their query's score threshold."""
    sq_norm_sums = queries.squares[:, None] + candidates.squares
    min_products = (
        thresholds[:, None]
        if metric == "inner_product"
        else (thresholds[:, None] + sq_norm_sums) / 2
    )
    min_products = min_products - _ROUNDING_TOLERANCE * sq_norm_sums
    keep_mask = np.ones(sq_norm_sums.shape, bool)
    for query_sketches, candidate_sketches in zip(
        queries.sketches, candidates.sketches
    ):
        if np.count_nonzero(keep_mask) >= _DENSITY_THRESHOLD * keep_mask.size:
            keep_mask &= query_sketches @ candidate_sketches.T >= min_products
        else:
            pairs = np.nonzero(keep_mask)
            bounds = _score_pairs(
                query_sketches, candidate_sketches, *pairs, "inner_product"
            )
            keep_mask[pairs] = bounds >= min_products[pairs]
    return np.nonzero(keep_mask)


def _score_pairs(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Score the given index pairs in batches that fit the CPU cache."""
    scores = np.empty(len(rows), left.dtype)
    batch_size = max(_COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        a = left.take(rows[batch], axis=0)
        b = right.take(columns[batch], axis=0)
        if metric == "euclidean":
            a, b = a - b, b - a
        scores[batch] = np.einsum("ij,ij->i", a, b)
    return scores
