"""Tokenization of texts into token ids within Spark tasks."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from demarca.llm.texts import sizes_to_offsets, iter_slices, split_words

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 10_000
_WORDS_PER_LINE = 50
_MARKER = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``by_word`` only for tokenizers that discard whitespace and tokenize each word independently.
    Each distinct word is then encoded once per task, which is several times faster and produces the
    same ids.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer definition. It ships with the tasks, so only the driver needs the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encoder(self) -> Callable[[pa.Array], Iterator[bytes]]:
        """Build a function that yields each text's serialized token ids. Call once per task."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer).encode
            if self.by_word
            else partial(_encode, tokenizer)
        )
        end_token = np.array(self.end_id, ID_TYPE).tobytes()
        return lambda texts: (ids + end_token for ids in encode(texts))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    for row_slice in iter_slices(texts):
        strings = texts[row_slice].fill_null("").to_pylist()
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False):
            yield np.array(encoding.ids, ID_TYPE).tobytes()


class _WordEncoder:
    """Encodes texts word by word, caching the token ``ids`` of previously seen ``words``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.marker_ids = tokenizer.encode(_MARKER, add_special_tokens=False).ids
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        chunks = [split_words(texts[row_slice]) for row_slice in iter_slices(texts)]
        indices = self._learn(
            [chunk.vocabulary.cast(pa.large_string()) for chunk in chunks]
        )
        for chunk, offset in zip(
            chunks, sizes_to_offsets([len(chunk.vocabulary) for chunk in chunks])
        ):
            word_tokens = self.ids.take(
                indices[offset : offset + len(chunk.vocabulary)]
            ).take(chunk.codes)
            ids = word_tokens.values.to_numpy().astype(ID_TYPE, copy=False)
            for start, end in pairwise(word_tokens.offsets.to_numpy()[chunk.bounds]):
                yield ids[start:end].tobytes()

    def _learn(self, vocabularies: list[pa.Array]) -> pa.Array:
        """Encode and cache unseen words, and return the cache index of every input word."""
        cached = self.words[:_MAX_REMEMBERED_WORDS]
        merged = pa.concat_arrays([cached, *vocabularies]).dictionary_encode()
        self.words = merged.dictionary
        starts = range(len(cached), len(self.words), _WORDS_PER_CALL)
        new_ids = (
            self._ids_of(self.words[start : start + _WORDS_PER_CALL])
            for start in starts
        )
        self.ids = pa.concat_arrays([self.ids[: len(cached)], *new_ids])
        return merged.indices[len(cached) :]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Tokenizing a line of words is much cheaper than tokenizing them separately, so words are
        joined with a marker after each and the ids are split on the marker token. This is only
        correct if that token occurs exactly once per word; otherwise words are encoded individually.
        """
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE)
        lines = pa.array(
            [f" {_MARKER} ".join([*batch, ""]) for batch in batches], words.type
        )
        ids = np.frombuffer(b"".join(_encode(self.tokenizer, lines)), ID_TYPE)
        marker_indices = np.flatnonzero(np.isin(ids, self.marker_ids))
        if len(self.marker_ids) == 1 and len(marker_indices) == len(words):
            lengths = np.diff(marker_indices, prepend=-1) - 1
            ids = np.delete(ids, marker_indices)
        else:
            word_tokens = [
                np.frombuffer(buf, ID_TYPE) for buf in _encode(self.tokenizer, words)
            ]
            lengths = list(map(len, word_tokens))
            ids = np.concatenate(word_tokens)
        return pa.LargeListArray.from_arrays(sizes_to_offsets(lengths), ids)
