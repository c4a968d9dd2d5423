"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram is encoded by *binding* its letters:
their vectors are rotated by position and multiplied, giving a vector nearly orthogonal to those of
other n-grams. A text is encoded by *bundling* (summing) its n-gram vectors, and a language
prototype by bundling those of all its texts. Each text is assigned the language whose prototype has
the highest cosine similarity (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

N-grams are weighted by the square root of their count, so that neither a repeated line nor a
language's most frequent n-grams dominate the vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demarca.llm.texts import sizes_to_offsets, offsets_to_run_ids, iter_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

# Letters are hashed to symbols of this many bits. Symbol 0 is the word separator.
_SYMBOL_BITS = 12
_SYMBOL_MASK = 2**_SYMBOL_BITS - 1
_NGRAMS_PER_BATCH = 2048
_BYTES_PER_PRODUCT = 2**18
_SHARDS_PER_LANGUAGE = 16


@dataclass(frozen=True)
class NgramSpace:
    """A vector space of size ``dimensions`` for n-grams of ``gram_length`` letters (2 to 5)."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.gram_length <= 63 // _SYMBOL_BITS:
            raise ValueError("An n-gram has 2 to 5 letters.")

    def letter_vectors(self) -> list[np.ndarray]:
        """Return the rotated symbol vectors for each n-gram position, from last to first."""
        rng = np.random.default_rng(self.seed)
        vectors = (
            rng.integers(0, 2, (_SYMBOL_MASK + 1, self.dimensions), np.int8) * 2 - 1
        )
        return [
            np.roll(vectors, position, axis=1) for position in range(self.gram_length)
        ]

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed n-grams of ``texts`` and the index of each one's source text.

        Texts are lowercased, and runs of non-letters collapse to one separator. Each text is padded
        with separators, so it has an n-gram if and only if it contains a letter.
        """
        padding = " " * (self.gram_length - 1)
        padded = [
            f"{padding}{text} "
            for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        alphabet = np.arange(code_points.max() + 1, dtype="<u4")
        symbol_lookup = np.strings.isalpha(alphabet.view("<U1")) * (
            alphabet % _SYMBOL_MASK + 1
        )
        symbols = symbol_lookup.astype(np.uint16)[code_points]

        offsets = sizes_to_offsets([len(text) for text in padded])
        is_letter = symbols > 0
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1, None] + np.arange(len(padding))] = True
        text_ids = offsets_to_run_ids(
            sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
        )
        symbols = symbols[keep_mask]

        ngram_count = len(symbols) - len(padding)
        ngrams = np.zeros(ngram_count, np.int64)
        for position in range(self.gram_length):
            ngrams <<= _SYMBOL_BITS
            ngrams |= symbols[position : position + ngram_count]
        in_same_text = text_ids[:ngram_count] == text_ids[len(padding) :]
        return ngrams[in_same_text], text_ids[:ngram_count][in_same_text]


@dataclass(frozen=True)
class LanguageProfiles:
    """A sorted list of ``languages`` with an L2-normalised prototype vector for each."""

    space: NgramSpace
    languages: list[str]
    prototypes: np.ndarray


def bundle(
    letter_vectors: list[np.ndarray], ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum weighted n-gram vectors per row of ``counts``, which has a column per distinct n-gram."""
    weights = np.sqrt(counts, dtype=np.float32)
    total = np.zeros((len(counts), letter_vectors[0].shape[1]), np.float32)
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        batch = slice(start, start + _NGRAMS_PER_BATCH)
        ngram_vectors = letter_vectors[0][ngrams[batch] & _SYMBOL_MASK]
        for position, rotated in enumerate(letter_vectors[1:], 1):
            ngram_vectors *= rotated[
                ngrams[batch] >> position * _SYMBOL_BITS & _SYMBOL_MASK
            ]
        total += weights[:, batch] @ ngram_vectors.astype(np.float32)
    return total


def fit_profiles(
    labelled: DataFrame, space: NgramSpace = NgramSpace()
) -> LanguageProfiles:
    """Fit a prototype for each ``lang`` from the full ``text`` of every row with that label.

    Rows with a null language or no letters are ignored. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` labels, because all prototypes are sent to every task.
    """

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("gram")
        counts = shard["n"].to_numpy()[None]
        vector = bundle(space.letter_vectors(), shard["gram"].to_numpy(), counts)[0]
        # Use fixed-point integers so that the sum does not depend on shard order.
        fixed_point = np.rint(vector.astype(float) * 1024).astype(np.int64)
        return pa.table({"lang": shard["lang"][:1], "vector": [fixed_point]})

    def sum_shards(shards: pa.Table) -> pa.Table:
        total = np.sum(shards["vector"].to_pylist(), axis=0)
        return pa.table({"lang": shards["lang"][:1], "vector": [total]})

    vector_schema = "lang STRING, vector ARRAY<BIGINT>"
    counts = _count_ngrams(
        labelled.where("lang IS NOT NULL").select("lang", "text"), space
    )
    shards = counts.withColumn(
        "shard", F.pmod(F.xxhash64("gram"), _SHARDS_PER_LANGUAGE)
    )
    shard_vectors = shards.groupBy("lang", "shard").applyInArrow(
        encode_shard, vector_schema
    )
    language_vectors = shard_vectors.groupBy("lang").applyInArrow(
        sum_shards, vector_schema
    )
    collected = language_vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    sums = (
        collected["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, space.dimensions)
    )
    return LanguageProfiles(
        space, collected["lang"].to_pylist(), _l2_normalise(sums.astype(float))
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), based on the full ``text``.

    The result is ``und`` with a score of 0 if the text is null, has no letters, or no languages
    were fitted. Ties are broken by the code point order of the language labels. Existing
    ``lang_pred`` and ``score`` columns are overwritten. Rows are classified independently,
    regardless of id.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_vectors = profiles.space.letter_vectors()
        for texts in batches:
            slices = iter_slices(texts, _BYTES_PER_PRODUCT)
            label_ids, scores = zip(
                *(
                    _predict_languages(texts[rows], profiles, letter_vectors)
                    for rows in slices
                )
            )
            fields = [
                pa.array(labels[np.concatenate(label_ids)], pa.string()),
                np.concatenate(scores),
            ]
            yield pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _count_ngrams(labelled: DataFrame, space: NgramSpace) -> DataFrame:
    """Count the occurrences ``n`` of each ``gram`` per ``lang``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                slice_counts = [
                    pc.value_counts(space.grams(texts[rows])[0])
                    for rows in iter_slices(texts)
                ]
                counts = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
                totals = counts.group_by("values").aggregate([("counts", "sum")])
                totals = totals.append_column("lang", pa.repeat(lang, len(totals)))
                yield from totals.rename_columns(["gram", "n", "lang"]).to_batches()

    partial_counts = labelled.mapInArrow(
        count_batches, "gram BIGINT, n BIGINT, lang STRING"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _predict_languages(
    texts: pa.Array, profiles: LanguageProfiles, letter_vectors: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index (-1 if undetermined) and its score."""
    if not profiles.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    ngrams, text_ids = profiles.space.grams(texts)
    ngram_ids, vocabulary = pd.factorize(ngrams)
    shape = len(texts), len(vocabulary)
    counts = np.bincount(
        text_ids * shape[1] + ngram_ids, minlength=np.prod(shape)
    ).reshape(shape)
    similarities = (
        _l2_normalise(bundle(letter_vectors, vocabulary, counts))
        @ profiles.prototypes.T
    )
    label_ids = np.where(counts.any(axis=1), similarities.argmax(axis=1), -1)
    return label_ids, similarities.max(axis=1).clip(0, 1).round(4)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
