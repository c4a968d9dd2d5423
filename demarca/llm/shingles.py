"""Build word shingle sets for a batch of texts.

Texts are ASCII-lowercased and split on whitespace. Each set contains a text's distinct n-grams of
``width`` words. A shorter text produces a single shingle, and a null or blank text produces none.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demarca.llm.texts import (
    sizes_to_offsets,
    hash_strings,
    is_run_start,
    offsets_to_run_ids,
    mix64,
    split_words,
)

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_COLUMNS_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Flattened distinct ``shingles`` per text, their text indices (``owners``) and set sizes."""

    shingles: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as 64-bit hashes that are stable across batches."""
    vocabulary, columns, text_indices = _build_word_windows(texts, width)
    word_hashes = np.append(hash_strings(vocabulary), np.uint64(0))
    hashes = word_hashes[columns[0]]
    for column in columns[1:]:
        hashes = hashes * _MULTIPLIER + word_hashes[column]
    return _deduplicate_shingles(mix64(hashes), text_indices, len(texts))


def encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Encode shingles as collision-free, zero-based ids that are local to the batch."""
    vocabulary, columns, text_indices = _build_word_windows(texts, width)
    shingle_ids = columns[0].astype(np.int64)
    for column in columns[1:]:
        shingle_ids = np.unique(
            shingle_ids * (len(vocabulary) + 1) + column, return_inverse=True
        )[1]
    return _deduplicate_shingles(shingle_ids, text_indices, len(texts))


def count_shared_shingles(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return intersection sizes of encoded ``left`` and ``right`` sets (invalid for self-pairs)."""
    is_shared = np.bincount(sets.shingles) > 1
    shingle_to_column = np.cumsum(is_shared) - 1
    shared_mask = is_shared[sets.shingles]
    text_indices = sets.owners[shared_mask]
    columns = shingle_to_column[sets.shingles[shared_mask]]
    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, n_columns)
        in_batch = (columns >= start) & (columns < end)
        incidence_matrix = np.zeros((len(sets.sizes), end - start), np.float32)
        incidence_matrix[text_indices[in_batch], columns[in_batch] - start] = 1
        counts += (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int64)
    return counts


def _build_word_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, word codes per shingle position, and each shingle's text index."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    pad_code = len(words.vocabulary)
    codes = np.insert(words.codes, np.repeat(words.bounds[1:], pad_lengths), pad_code)
    text_indices = offsets_to_run_ids(sizes_to_offsets(lengths + pad_lengths))
    end_text_indices = text_indices[width - 1 :]
    starts = np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)
    return (
        words.vocabulary,
        [codes[shift:][starts] for shift in range(width)],
        text_indices[starts],
    )


def _deduplicate_shingles(
    shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> ShingleSets:
    is_text_start = is_run_start(text_indices)
    for start, end in pairwise(
        [*np.flatnonzero(is_text_start).tolist(), len(text_indices)]
    ):
        shingles[start:end].sort()
    is_first = is_run_start(shingles) | is_text_start
    return ShingleSets(
        shingles[is_first],
        text_indices[is_first],
        np.bincount(text_indices[is_first], minlength=n_texts),
    )
