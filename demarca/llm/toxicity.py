"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No text needs to be labelled clean. The unlabelled texts are a mixture with a known toxic fraction,
the *class prior*, so the risk on clean texts is the risk on the mixture minus the prior times the
risk on toxic texts. An overfitting model drives that estimate below zero, and training corrects it
by gradient ascent whenever that happens (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled
learning with non-negative risk estimator", 2017).

Spark counts document frequencies over the full corpus to select terms that are overrepresented in
toxic texts. Their weights are then fitted with NumPy on a sample of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demarca.llm.terms import count_terms
from demarca.llm.texts import sizes_to_offsets, iter_slices
from demarca.operators.balance import broadcast_join_stored_if_small
from demarca.workspace import scratch_table

THRESHOLD = 0.5

# Added to each text's word count so that very short texts do not get inflated term densities.
_SMOOTHING_WORDS = 20
# Number of slices whose term counts a task pre-aggregates before returning them to Spark.
_SLICES_PER_SUM = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``fit_classifier``.

    Weights are fitted on at most ``max_examples`` toxic and as many unlabelled texts, sampled by
    hash. A term is selected if its overrepresentation in toxic texts has a log-likelihood ratio of
    at least ``min_evidence``, and if it lowers the probability that a text is clean by the fraction
    ``min_gain``. The latter excludes common words, which in a large corpus are statistically
    significant but not discriminative. ``penalty`` is the L1 and L2 regularization strength.

    Underestimating the prior trains the model to treat some unlabelled toxic texts as clean, while
    slightly overestimating it is nearly harmless. It is therefore scaled up by ``prior_margin``.
    """

    max_examples: int = 20_000
    min_evidence: float = 2.5
    min_gain: float = 0.1
    penalty: float = 0.01
    prior_margin: float = 0.08
    steps: int = 300
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A logistic model with two ``weights`` for each of its ``terms``: count and density.

    Weights are non-negative, so benign words can never offset toxic ones.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the toxicity of a whole text from 0 to 1. Null and empty texts score lowest."""

        @F.arrow_udf("DOUBLE")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[row_slice], self.terms)
                for row_slice in iter_slices(texts)
            )
            margins = np.concatenate(
                [features.margins(self.weights) for features in batches]
            )
            return pa.array(_sigmoid(margins + self.bias))

        return toxicity(text)


class SparseFeatures(NamedTuple):
    """A COO matrix of ``n`` texts, with ``values[i]`` at row ``owners[i]``, column ``features[i]``."""

    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, weights[self.features] * self.values, self.n)

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. ``parameters`` holds the weights, then the bias."""
        scores = _sigmoid(self.margins(parameters) + parameters[-1])
        margin_grad = scores * (1 - scores) / self.n
        weight_grad = np.bincount(
            self.features, margin_grad[self.owners] * self.values, len(parameters) - 1
        )
        return scores.mean(), np.append(weight_grad, margin_grad.sum())


def fit_classifier(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityClassifier:
    """Train a classifier on the ``text`` column of known toxic rows and unlabelled rows.

    Both inputs are deduplicated by text, so ``prior`` is the toxic fraction of the distinct
    unlabelled texts. Null and empty texts have no terms. If either input is empty or the prior is
    0, the classifier predicts every text as non-toxic.
    """
    toxic = scratch_table(toxic.select("text").distinct())
    n_toxic = toxic.count()
    unlabelled, n_unlabelled = _deduplicate_texts(unlabelled)
    terms = np.empty(0, np.int64)
    if n_toxic and n_unlabelled and prior > 0:
        terms = _select_toxic_terms(
            toxic, n_toxic, unlabelled, n_unlabelled, prior, config
        )
    if not len(terms):
        return ToxicityClassifier(terms, np.empty(0), -math.inf)
    parameters = minimise_risk(
        _sample_features(toxic, n_toxic, terms, config.max_examples),
        _sample_features(unlabelled, n_unlabelled, terms, config.max_examples),
        2 * len(terms),
        min(prior * (1 + config.prior_margin), 1),
        config,
    )
    weights = parameters[:-1].reshape(-1, 2)
    is_nonzero = weights.any(axis=1)
    return ToxicityClassifier(
        terms[is_nonzero], weights[is_nonzero].ravel(), float(parameters[-1])
    )


def with_toxicity(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Add a toxicity ``score`` for each ``text``, and ``predicted``, which is 1 if score >= 0.5.

    Existing columns with those names are replaced. Rows are scored independently, regardless of id.
    """
    scored = docs.withColumn("score", classifier.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Filter out rows whose ``text`` is predicted to be toxic, keeping all columns."""
    return docs.filter(classifier.score("text") < THRESHOLD)


def minimise_risk(
    toxic: SparseFeatures,
    unlabelled: SparseFeatures,
    n_features: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit the weights and bias with Adam, minimising the non-negative PU risk under sigmoid loss."""
    parameters = np.append(np.zeros(n_features), -2.0)
    # Sampling noise shrinks with the square root of the sample size, so scale the penalty to match.
    penalty = config.penalty * prior / math.sqrt(toxic.n)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        toxic_score, toxic_grad = toxic.mean_score(parameters)
        unlabelled_score, unlabelled_grad = unlabelled.mean_score(parameters)
        clean_risk = unlabelled_score - prior * toxic_score
        clean_grad = unlabelled_grad - prior * toxic_grad
        gradient = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        gradient[:-1] += penalty * (1 + parameters[:-1])

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= config.learning_rate * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseFeatures:
    """Extract the log count (feature 2i) and log density (feature 2i + 1) of each term i."""
    term_counts = count_terms(texts, terms)
    per_hundred_words = (
        100
        * term_counts.counts
        / (term_counts.n_words[term_counts.owners] + _SMOOTHING_WORDS)
    )
    values = np.column_stack(
        [np.log2(1 + term_counts.counts), np.log1p(per_hundred_words)]
    )
    feature_indices = 2 * term_counts.places[:, None] + [0, 1]
    return SparseFeatures(
        term_counts.owners.repeat(2),
        feature_indices.ravel(),
        values.ravel(),
        len(texts),
    )


def _deduplicate_texts(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. Only texts that share a hash are compared."""
    hashed = df.select("text", F.xxhash64("text").alias("text_hash"))
    hash_counts = scratch_table(
        hashed.groupBy("text_hash").agg(F.count("*").alias("n_rows"))
    )
    duplicate_hashes = hash_counts.filter("n_rows > 1").select("text_hash")
    unique = broadcast_join_stored_if_small(
        hashed, duplicate_hashes, "text_hash", "left_anti"
    ).select("text")
    duplicates = broadcast_join_stored_if_small(
        hashed, duplicate_hashes, "text_hash", "left_semi"
    ).select("text")
    deduplicated = scratch_table(duplicates.distinct())
    return (
        unique.union(deduplicated),
        hash_counts.filter("n_rows = 1").count() + deduplicated.count(),
    )


def _select_toxic_terms(
    toxic: DataFrame,
    n_toxic: int,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the sorted terms that are significantly overrepresented in toxic texts."""
    candidates = (
        _count_document_frequencies(toxic)
        .filter(F.col("n_texts") >= min(2, n_toxic))
        .withColumnRenamed("n_texts", "n_toxic")
    )
    counts = candidates.join(_count_document_frequencies(unlabelled), "term", "left")
    toxic_rate = F.col("n_toxic") / (n_toxic + 0.5)
    base_rate = (F.coalesce("n_texts", F.lit(0)) + 0.5) / (n_unlabelled + 1)
    llr = n_toxic * (
        toxic_rate * F.log(toxic_rate / base_rate)
        + (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    exceeds_min_gain = prior * toxic_rate / base_rate > prior + config.min_gain * (
        1 - prior
    )
    selected = counts.filter(exceeds_min_gain & (llr >= config.min_evidence))
    return np.sort(selected.select("term").toArrow()["term"].to_numpy())


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the texts that contain each term."""

    def count_slice(chunk: pa.Array) -> pa.Table:
        term_counts = count_terms(chunk)
        return pa.table(
            {"term": term_counts.terms, "n": np.bincount(term_counts.places)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        for slice_counts in batched(map(count_slice, chunks), _SLICES_PER_SUM):
            by_term = pa.concat_tables(slice_counts).group_by("term", use_threads=False)
            yield from by_term.aggregate([("n", "sum")]).select(
                ["term", "n_sum"]
            ).to_batches()

    partial_counts = texts.mapInArrow(count_partition, "term BIGINT, n_sum BIGINT")
    return partial_counts.groupBy("term").agg(F.sum("n_sum").alias("n_texts"))


def _sample_features(
    texts: DataFrame, n_texts: int, terms: np.ndarray, max_examples: int
) -> SparseFeatures:
    """Collect the features of the ``max_examples`` distinct texts with the lowest hashes."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                matrix = _extract_features(batch["text"][row_slice], terms)
                offsets = sizes_to_offsets(
                    np.bincount(matrix.owners, minlength=matrix.n)
                ).astype(np.int32)
                features = pa.ListArray.from_arrays(
                    offsets, matrix.features.astype(np.int32)
                )
                values = pa.ListArray.from_arrays(
                    offsets, matrix.values.astype(np.float32)
                )
                yield pa.record_batch(
                    [batch["lot"][row_slice], features, values], ["lot", "at", "x"]
                )

    hashed = texts.withColumn("lot", F.xxhash64("text"))
    if n_texts > max_examples:
        lowest_hashes = (
            hashed.select("lot").distinct().orderBy("lot").limit(max_examples)
        )
        hashed = hashed.filter(
            F.col("lot") <= lowest_hashes.agg(F.max("lot")).first()[0]
        )
    featurized = hashed.mapInArrow(
        featurize, "lot BIGINT, at ARRAY<INT>, x ARRAY<FLOAT>"
    ).distinct()
    sample = featurized.toArrow().sort_by("lot")
    features = sample["at"].combine_chunks()
    values = sample["x"].combine_chunks()
    row_indices = features.value_parent_indices().to_numpy()
    return SparseFeatures(
        row_indices,
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        len(sample),
    )
