"""Compute term frequencies for a batch of texts.

A *term* is a lowercased word with punctuation removed, or a prefix of one. Prefixes act as stems,
so inflected forms of a word share features. Terms are identified by their 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demarca.llm.texts import (
    hash_strings,
    offsets_to_run_ids,
    mix64,
    split_words,
    to_utf8_bytes,
)

SHORTEST_STEM, LONGEST_STEM = 3, 8

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower()) if chr(code).isalnum() else ord(" ")
    for code in range(256)
)
_OTHER_PUNCTUATION = "¡¿«»‹›‚„‘’“”…–—"
_LOW_32_MASK = 2**32 - 1


class TermCounts(NamedTuple):
    """A sparse document-term matrix, with each text's word count in ``n_words``.

    Term ``terms[places[i]]`` occurs ``counts[i]`` times in text ``owners[i]``.
    """

    terms: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def count_terms(texts: pa.Array, known_terms: np.ndarray | None = None) -> TermCounts:
    """Count terms per text, restricted to ``known_terms`` if given. Results are sorted by text."""
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in to_utf8_bytes(texts)],
        pa.large_string(),
    )
    words = split_words(normalised)
    word_terms = _extract_terms(words.vocabulary)
    if known_terms is None:
        known_terms = pc.unique(word_terms[word_terms != 0]).to_numpy()
    term_indices = pc.index_in(
        word_terms.ravel(), value_set=pa.array(known_terms, pa.int64())
    )
    term_indices = term_indices.fill_null(-1).to_numpy().reshape(word_terms.shape)

    has_known_term = (term_indices >= 0).any(axis=1)[words.codes]
    text_indices = offsets_to_run_ids(words.bounds)[has_known_term]
    text_word_pairs, word_counts = np.unique(
        text_indices << 32 | words.codes[has_known_term], return_counts=True
    )
    pair_term_indices = term_indices[text_word_pairs & _LOW_32_MASK]
    row_indices = np.nonzero(pair_term_indices >= 0)[0]
    text_term_pairs = (
        text_word_pairs[row_indices] & ~_LOW_32_MASK
        | pair_term_indices[pair_term_indices >= 0]
    )
    text_term_pairs, inverse_indices = np.unique(text_term_pairs, return_inverse=True)
    counts = np.bincount(inverse_indices, word_counts[row_indices]).astype(np.int64)
    return TermCounts(
        known_terms,
        text_term_pairs >> 32,
        text_term_pairs & _LOW_32_MASK,
        counts,
        np.diff(words.bounds),
    )


def _extract_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word: its hash and its stem hashes, with 0 where the word is too short."""
    words = pc.utf8_lower(pc.utf8_trim(vocabulary, _OTHER_PUNCTUATION))
    prefixes = words.to_numpy(zero_copy_only=False).astype(f"U{LONGEST_STEM}")
    code_points = prefixes.view(np.uint32).reshape(-1, LONGEST_STEM).T
    columns = [np.where(code_points[0] > 0, hash_strings(words), 0)]
    stem_hashes = np.zeros(len(words), np.uint64)
    for length, code_point in enumerate(code_points, 1):
        stem_hashes = mix64(stem_hashes + code_point)
        if length >= SHORTEST_STEM:
            columns.append(np.where(code_point > 0, stem_hashes, 0))
    return np.stack(columns, axis=1).view(np.int64)
