"""Generate Jaccard join candidates by partitioning the shingle universe.

For two sets with similarity at least t, the symmetric difference is at most H = (1 - t) / t times
the size of the smaller set. Sets are grouped into bands by size, and each band hashes all shingles
into more than H segments. A *fragment* is the subset of a set that falls in one segment. Each set
generates the following signatures, called *units*:

- every fragment, which matches an identical fragment;
- for some segments, also the fragment's one-deletion neighbourhood, which matches any fragment that
  differs by one shingle.

Each differing shingle invalidates at most one unit, so any H + 1 units of a set include a match
with every similar set. All units are indexed, and each set then probes with its H + 1 most
selective units. This avoids empty fragments and boilerplate, and a set with H + 1 unmatched units
is guaranteed to have no similar set. The algorithm follows Deng, Li, Wen and Feng, "An efficient
partition based method for exact set similarity joins", 2015.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demarca.llm.shingles import ShingleSets, hash_shingles
from demarca.llm.texts import (
    sizes_to_offsets,
    is_run_start,
    offsets_to_run_ids,
    mix64,
    iter_slices,
)
from demarca.operators.balance import get_shuffle_partitions

ENTRIES_PER_BATCH = 400_000

# The maximum set size of each band.
_BAND_UPPER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(56)).astype(np.int64))

# A key with at least this many entries in one batch is hot and is spread across buckets.
_HOT_KEY_THRESHOLD = 16

_BUCKET_SCHEMA = (
    "bucket BIGINT, key ARRAY<BIGINT>, text_hash ARRAY<BIGINT>, bands_below ARRAY<TINYINT>,"
    " spare ARRAY<INT>, unit ARRAY<INT>, crowd ARRAY<INT>"
)
_MATCH_SCHEMA = "text_hash BIGINT, bands_below TINYINT, spare INT, unit INT, list_id BIGINT, cost BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    One in every ``deletions_every`` segments is indexed with its one-deletion neighbourhood. This
    costs one index entry per shingle in the segment and gives sets more units to probe with. It
    does not affect the results.
    """

    width: int = 5
    threshold: float = 0.8
    deletions_every: int = 16

    def __post_init__(self):
        if self.width < 1 or self.deletions_every < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Need a positive width and deletions_every, and 0 < threshold <= 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold count as similar."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.numerator
        )

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)


def build_candidate_lists(
    docs: DataFrame, config: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return candidate posting lists as ``(list_id, text_hash, probes)`` rows.

    Any two similar texts share a list that at least one of them probes. ``text_hash`` is the
    ``xxhash64`` of the text, and ``n_shingles`` is the sum of the set sizes. Index entries far
    outnumber documents, so they are shuffled as arrays, in buckets of bounded size. Only matched
    entries are expanded into rows.

    An entry's bucket depends on its batch, so a retried task must receive its rows in the same
    order. Reading a materialised table or sorting the input guarantees this.
    """
    entries_per_shingle = 2 * (1 / config.threshold - 1 + 1 / config.deletions_every)
    n_batches = int(n_shingles * entries_per_shingle) // ENTRIES_PER_BATCH + 1
    n_buckets = max(n_batches, 4 * get_shuffle_partitions(docs.sparkSession))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _iter_entry_batches(batches, config):
            yield _bucket_entries(entries, n_buckets)

    def match_bucket(bucket_rows: pa.Table) -> pa.Table:
        return _find_key_matches(bucket_rows, n_batches)

    bucketed_df = docs.select(F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        index_partition, _BUCKET_SCHEMA
    )
    return _select_probe_units(
        bucketed_df.groupBy("bucket").applyInArrow(match_bucket, _MATCH_SCHEMA)
    )


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.Table]:
    """Yield batches of about ``ENTRIES_PER_BATCH`` index entries, deduplicating texts per batch."""
    pending: list[pa.Table] = []
    seen = np.empty(0, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            hashes, first_indices = np.unique(
                batch["text_hash"][row_slice].to_numpy(), return_index=True
            )
            is_new = ~np.isin(hashes, seen)
            seen = np.append(seen, hashes[is_new])
            sets = hash_shingles(
                batch["text"][row_slice].take(first_indices[is_new]), config.width
            )
            pending += build_index_entries(sets, hashes[is_new], config)
            if sum(map(len, pending)) >= ENTRIES_PER_BATCH:
                yield pa.concat_tables(pending)
                pending, seen = [], seen[:0]
    if pending:
        yield pa.concat_tables(pending)


def build_index_entries(
    sets: ShingleSets, text_hashes: np.ndarray, config: SimilarityConfig
) -> Iterator[pa.Table]:
    """Yield each set's unit keys for its own band and lower bands that may contain a similar set.

    ``spare`` is the number of units the set can skip when probing the band.
    """
    own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sets.sizes)
    lowest_band = np.searchsorted(
        _BAND_UPPER_BOUNDS, config.smallest_partner(sets.sizes)
    )
    n_bands = np.where(sets.sizes > 0, own_band - lowest_band + 1, 0)
    for bands_below in range(n_bands.max(initial=0)):
        band = np.maximum(own_band - bands_below, 0)
        min_segments = config.max_difference(_BAND_UPPER_BOUNDS[band]) + 1
        # Small sets get proportionally more segments, since several may be empty by chance.
        n_segments = (
            min_segments + np.ceil(1.5 * np.sqrt(min_segments)).astype(int)
        ) * (bands_below < n_bands)
        n_units = n_segments + -(-n_segments // config.deletions_every)
        n_probes = (
            config.max_difference(np.minimum(sets.sizes, _BAND_UPPER_BOUNDS[band])) + 1
        )
        keys, set_indices, units = _compute_unit_keys(
            sets, band, n_segments, config.deletions_every
        )
        yield pa.table(
            {
                "key": keys.view(np.int64),
                "text_hash": text_hashes[set_indices],
                "bands_below": np.full(len(keys), bands_below, np.int8),
                "spare": (n_units - n_probes).astype(np.int32)[set_indices],
                "unit": units.astype(np.int32),
            }
        )


def _compute_unit_keys(
    sets: ShingleSets, band: np.ndarray, n_segments: np.ndarray, deletions_every: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index keys with their set indices and unit ids.

    Segment s has unit 2s, and its deletion neighbourhood has unit 2s + 1. A fragment's key is the
    sum of its shingle hashes, so a deletion is a subtraction. Sets with no segments are skipped.
    """
    has_segments = n_segments[sets.owners] > 0
    shingles = sets.shingles[has_segments]
    set_indices = sets.owners[has_segments]
    segments = (shingles >> 32).astype(np.int64) * n_segments[set_indices] >> 32
    fragment_offsets = sizes_to_offsets(n_segments)
    fragments = fragment_offsets[set_indices] + segments

    fragment_set_indices = offsets_to_run_ids(fragment_offsets)
    fragment_segments = (
        np.arange(fragment_offsets[-1]) - fragment_offsets[fragment_set_indices]
    )
    fragment_keys = mix64(
        (band[fragment_set_indices] + 1 << 40 | fragment_segments).astype(np.uint64)
    )
    np.add.at(fragment_keys, fragments, shingles)

    base_fragments = np.flatnonzero(fragment_segments % deletions_every == 0)
    deletion_mask = segments % deletions_every == 0
    neighbour_fragments = np.concatenate([base_fragments, fragments[deletion_mask]])
    neighbour_keys = mix64(
        fragment_keys[neighbour_fragments]
        - np.pad(shingles[deletion_mask], (len(base_fragments), 0))
    )

    key_set_indices = np.concatenate(
        [fragment_set_indices, fragment_set_indices[neighbour_fragments]]
    )
    units = np.concatenate(
        [2 * fragment_segments, 2 * fragment_segments[neighbour_fragments] + 1]
    )
    order = np.argsort(key_set_indices, kind="stable")
    return (
        np.concatenate([fragment_keys, neighbour_keys])[order],
        key_set_indices[order],
        units[order],
    )


def _bucket_entries(entries: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition entries by key, returning one row of arrays per bucket.

    For a hot key, only the first entry goes to the key's bucket, carrying the count in ``crowd``.
    The others are already known to match and are partitioned by text hash. Each batch uses its own
    salt so that duplicates of a frequent text do not skew a single bucket.
    """
    keys = entries["key"].to_numpy()
    order, starts, counts = _find_key_runs(keys)
    hot_key_counts = np.empty(len(keys), np.int32)
    hot_key_counts[order] = np.repeat(
        np.where(counts >= _HOT_KEY_THRESHOLD, counts, 0), counts
    )
    is_salted = hot_key_counts > 0
    is_salted[order[starts]] = False
    salted_hashes = entries["text_hash"].to_numpy() ^ keys.sum()
    buckets = np.where(is_salted, salted_hashes, keys) % n_buckets

    bucket_order = np.argsort(
        buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(is_run_start(buckets[bucket_order]))
    offsets = np.append(bucket_starts, len(keys)).astype(np.int32)
    sorted_entries = entries.append_column("crowd", pa.array(hot_key_counts)).take(
        bucket_order
    )
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, sorted_entries[name].combine_chunks())
        for name in sorted_entries.column_names
    }
    return pa.record_batch(
        {"bucket": buckets[bucket_order[bucket_starts]], **list_columns}
    )


def _find_key_matches(bucket_rows: pa.Table, n_batches: int) -> pa.Table:
    """Return a bucket's entries that share a key with another text, with their posting list length.

    A list's id is derived from its text hashes, so the many keys shared by two near-duplicates
    collapse into one list. A hot key's entries span several buckets, so its list uses the key as
    its id and its length is estimated.
    """
    column_names = [name for name in bucket_rows.column_names if name != "bucket"]
    entries = pa.table(
        {name: bucket_rows[name].combine_chunks().flatten() for name in column_names}
    )
    keys = entries["key"].to_numpy()
    order, starts, counts = _find_key_runs(keys)
    text_hashes = entries["text_hash"].to_numpy()[order]
    hot_key_counts = np.maximum.reduceat(
        entries["crowd"].to_numpy()[order], starts
    ).astype(np.int64)
    has_multiple_texts = np.minimum.reduceat(
        text_hashes, starts
    ) != np.maximum.reduceat(text_hashes, starts)
    is_shared = has_multiple_texts | (hot_key_counts > 0)
    list_ids = np.where(
        hot_key_counts > 0, keys[order[starts]], np.add.reduceat(text_hashes, starts)
    )
    costs = counts + hot_key_counts * n_batches

    matches = entries.drop_columns(["key", "crowd"]).take(
        order[np.repeat(is_shared, counts)]
    )
    for name, values in (("list_id", list_ids), ("cost", costs)):
        matches = matches.append_column(
            name, [np.repeat(values[is_shared], counts[is_shared])]
        )
    return _deduplicate_matches(matches)


def _deduplicate_matches(matches: pa.Table) -> pa.Table:
    """Keep one row per text, band, unit and posting list, even if the text has duplicates."""
    columns = [
        matches[name].to_numpy()
        for name in ("list_id", "unit", "bands_below", "text_hash")
    ]
    order = np.lexsort(columns)
    return matches.take(
        order[np.any([is_run_start(column[order]) for column in columns], axis=0)]
    )


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the start and length of each run of equal keys."""
    order = np.argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[order]))
    return order, starts, np.diff(starts, append=len(keys))


def _select_probe_units(matches_df: DataFrame) -> DataFrame:
    """Select each set's probe units per band, skipping the most expensive ones.

    A set that can skip all its matched units has no similar set in the band and is pruned from that
    band's lists. Pairs are found in the smaller set's band, so sets from higher bands do not probe.
    """
    partition_cols = ["text_hash", "bands_below", "spare"]
    band_window = Window.partitionBy(*partition_cols)
    return (
        matches_df.repartition("text_hash")
        .withColumn(
            "cost", F.sum("cost").over(Window.partitionBy(*partition_cols, "unit"))
        )
        .withColumn(
            "rank",
            F.dense_rank().over(band_window.orderBy(F.desc("cost"), F.desc("unit"))),
        )
        .withColumn("n_matched", F.max("rank").over(band_window))
        .filter("n_matched > spare")
        .groupBy("list_id", "text_hash")
        .agg(F.expr("bool_or(rank > spare AND bands_below = 0) AS probes"))
    )
