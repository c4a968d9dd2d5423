"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each distinct chunk gets an identifier. The
ordered list of identifiers, the *signature*, is about 1% of the text's size and replaces it as the
key in every aggregation and join. Identifiers are verified hashes: when two signatures match, their
chunks are compared byte for byte to resolve hash collisions. Equality therefore never depends on a
hash alone, and each task shuffles a given chunk at most once.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demarca.llm.rows import repartition_for_write, id_order, filter_kept_rows, row_key
from demarca.llm.texts import to_utf8_bytes
from demarca.operators.balance import broadcast_join_if_small, skew_join
from demarca.workspace import scratch_table

_WINDOW_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker. ASCII characters in ``ignored`` are removed before chunking.

    A chunk ends where the hash of its last eight bytes falls below a threshold, roughly every
    ``mean_bytes``. Chunk size is bounded by a quarter and eight times that value. Neither
    ``mean_bytes`` nor ``hash_bits`` affects the deduplication result.
    """

    ignored: str = ""
    mean_bytes: int = 1024
    hash_bits: int = 63

    def normalise(self, text: bytes) -> bytes:
        return text.translate(None, self.ignored.encode("ascii"))

    def chunks(self, data: bytes) -> Iterator[bytes]:
        windows = np.ndarray(
            max(len(data) - _WINDOW_BYTES + 1, 0), "<u8", data, strides=1
        )
        is_boundary = windows * _GOLDEN_RATIO <= (2**64 - 1) // self.mean_bytes
        boundaries = [
            *(np.flatnonzero(is_boundary) + _WINDOW_BYTES).tolist(),
            len(data),
        ]
        start = 0
        while start < len(data):
            min_end = min(start + self.mean_bytes // 4 + 1, len(data))
            end = min(
                boundaries[bisect_left(boundaries, min_end)],
                start + 8 * self.mean_bytes,
            )
            yield data[start:end]
            start = end

    def hash(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.hash_bits)


def exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group documents whose ``text`` is identical after normalisation by the chunker.

    Returns each row's ``doc_id``, the ``keep_id`` of the retained row, ``group_size``, ``kept``,
    the ``text_sha256`` of the normalised text and ``row_key``. The row with the most code points in
    its original text is retained, with ties broken by the smallest id.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are all counted, and
    exactly one row per group is ``kept``. Texts are compared in full regardless of length. Other
    columns are ignored, and empty input returns no rows.
    """
    signatures = scratch_table(_compute_chunk_hashes(docs, chunker))
    verified = _with_collision_variants(
        signatures, _get_candidate_chunks(docs, signatures, chunker)
    )
    group_keys = ["hashes", "variants"]
    sort_key = F.struct(-F.col("n_chars"), *id_order(), "serial")
    groups = verified.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return skew_join(verified, groups, group_keys).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_rows(docs, exact_duplicates(docs, chunker))


def _compute_chunk_hashes(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return one metadata row per document, including its ordered chunk ``hashes``."""

    @F.arrow_udf("hashes ARRAY<BIGINT>, text_sha256 STRING")
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes, digests = [], []
        for data in map(chunker.normalise, to_utf8_bytes(texts)):
            hashes.append([chunker.hash(chunk) for chunk in chunker.chunks(data)])
            digests.append(hashlib.sha256(data).hexdigest())
        fields = [
            pa.array(hashes, pa.list_(pa.int64())),
            pa.array(digests, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["hashes", "text_sha256"])

    n_chars = F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    hashed = docs.select(
        "doc_id", row_key(), n_chars, hash_texts("text").alias("recipe")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    return repartition_for_write(hashed).select(
        "doc_id", "row_key", "n_chars", "recipe.*", row_id
    )


def _get_candidate_chunks(
    docs: DataFrame, signatures: DataFrame, chunker: Chunker
) -> DataFrame:
    """Return the chunks of documents with matching signatures. No others can be duplicates."""

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                {
                    "row_key": key,
                    "position": position,
                    "hash": chunker.hash(chunk),
                    "chunk": chunk,
                }
                for key, text in zip(
                    batch["row_key"].to_pylist(), to_utf8_bytes(batch["text"])
                )
                for position, chunk in enumerate(
                    chunker.chunks(chunker.normalise(text))
                )
            ]
            if chunks:
                yield pa.RecordBatch.from_pylist(chunks)

    duplicate_hashes = signatures.groupBy("hashes").count().filter("count > 1")
    keys = (
        skew_join(signatures, duplicate_hashes, "hashes", "left_semi")
        .select("row_key")
        .distinct()
    )
    texts = broadcast_join_if_small(
        docs.select(row_key(), "text"), keys, "row_key", "left_semi"
    )
    return texts.mapInArrow(
        explode_chunks, "row_key STRING, position BIGINT, hash BIGINT, chunk BINARY"
    )


def _with_collision_variants(signatures: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add a ``variants`` column that distinguishes different chunks with colliding hashes."""
    hash_window = Window.partitionBy("hash")
    collisions = scratch_table(
        chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", F.row_number().over(hash_window.orderBy("chunk")))
        .withColumn("n_variants", F.count("*").over(hash_window))
        .filter("n_variants > 1")
    )
    empty_array = F.array().cast("ARRAY<INT>")
    if collisions.isEmpty():
        return signatures.withColumn("variants", empty_array)
    sorted_variants = F.sort_array(F.collect_set(F.struct("position", "variant")))
    collisions_by_row = skew_join(chunks, collisions, ["hash", "chunk"]).groupBy(
        "row_key"
    )
    variants = collisions_by_row.agg(sorted_variants["variant"].alias("variants"))
    return skew_join(signatures, variants, "row_key", "left").withColumn(
        "variants", F.coalesce("variants", empty_array)
    )
