import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from demarca.llm.queries import (
    in_fold,
    read_table,
    train_toxicity_classifier,
    toxicity_scores,
)
from demarca.llm.toxicity import (
    SparseFeatures,
    TrainingConfig,
    drop_toxic,
    fit_classifier,
    minimise_risk,
    with_toxicity,
)
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_tuples

# Synthetic nonsense words used as placeholders for insults.
TOXIC_TERMS = ["grobnak", "grobnish", "Snarfle!", "(zibbet)"]


def rude(seed: int) -> str:
    return f"{generate_text(seed, 40, 300)} {' '.join(random.Random(seed).choices(TOXIC_TERMS, k=2))}"


@pytest.fixture(scope="module")
def classifier(spark):
    def make_text_df(texts):
        return spark.createDataFrame(
            [(text,) for text in texts], "text STRING"
        ).coalesce(2)

    unlabelled = [
        rude(n) if n % 5 == 0 else generate_text(n, 40, 300) for n in range(1000, 2000)
    ]
    toxic = [*map(rude, range(60)), *[rude(0)] * 50, None]
    return fit_classifier(
        make_text_df(toxic),
        make_text_df([*unlabelled, None]),
        0.2,
        TrainingConfig(max_examples=700),
    )


def test_recall_and_false_positive_rate_on_held_out_samples(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    predictions = collect_rows(toxicity_scores(spark, sample_dir))
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    for row in predictions:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] for row in held_out_rows if labels[row["doc_id"]]])
        >= 0.6
    )
    assert (
        np.mean(
            [row["predicted"] for row in held_out_rows if not labels[row["doc_id"]]]
        )
        <= 0.02
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.withColumn(
        "toxic", F.when(in_fold(0, 5), 1).otherwise(F.col("toxic"))
    )
    baseline = train_toxicity_classifier(docs, labels)
    retrained = train_toxicity_classifier(
        docs.repartition(3), flipped_labels.union(labels)
    )
    assert (
        np.array_equal(baseline.terms, retrained.terms)
        and baseline.bias == retrained.bias
    )


def test_detects_unlabelled_toxic_texts(make_docs, classifier):
    rows = [
        (n, rude(n) if n % 5 == 0 else generate_text(n, 40, 300))
        for n in range(1900, 2100)
    ]
    clean_df = drop_toxic(make_docs(rows), classifier)
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (n,) for n in range(1900, 2100) if n % 5
    ]


@pytest.mark.parametrize("copies_are_labelled", [False, True])
def test_duplicate_toxic_texts_do_not_change_the_model(
    spark, make_docs, copies_are_labelled
):
    def fit(rows, labels):
        labels_df = spark.createDataFrame(labels, "doc_id BIGINT, toxic INT").coalesce(
            2
        )
        return train_toxicity_classifier(make_docs(rows), labels_df)

    rows = [
        (n, rude(n) if n % 5 == 0 else generate_text(n, 40, 300)) for n in range(1000)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    duplicates = [(n, rude(5)) for n in range(1000, 1500)]
    baseline = fit(rows, labels)
    retrained = fit(
        rows + duplicates,
        labels + [(n, 1) for n, _ in duplicates if copies_are_labelled],
    )
    clean_df = drop_toxic(make_docs(rows + duplicates), retrained)
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (n,) for n in range(1000) if n % 5
    ]
    assert (
        np.array_equal(baseline.terms, retrained.terms)
        and baseline.bias == retrained.bias
    )


@pytest.mark.parametrize("n_harmless, n_insults", [(40_000, 0), (0, 400)])
def test_learns_rare_toxic_term_among_many_frequent_terms(
    make_docs, n_harmless, n_insults
):
    # Random strings serve as placeholders for harmless words and frequent insults.
    rng = random.Random(0)
    harmless, insults = (
        " ".join("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_words))
        for n_words in (n_harmless, n_insults)
    )
    toxic = [(n, f"{n} {harmless} {insults} snarfle") for n in range(8)]
    toxic += [(n, f"{n} grobnak") for n in range(8, 14)]
    clean = [(n, f"{n} {harmless}") for n in range(14, 56)]
    classifier = fit_classifier(make_docs(toxic), make_docs(toxic + clean), 0.25)
    clean_df = drop_toxic(make_docs([(1, "you grobnak"), (2, "you there")]), classifier)
    assert collect_sorted_tuples(clean_df, "doc_id") == [(2,)]


def test_estimated_risk_on_clean_texts_stays_non_negative():
    """Each text has a unique feature, so without the correction the risk would fall to -prior."""
    toxic = SparseFeatures(np.arange(50), np.arange(50), np.ones(50), 50)
    unlabelled = SparseFeatures(np.arange(200), np.arange(50, 250), np.ones(200), 200)
    parameters = minimise_risk(toxic, unlabelled, 250, 0.4, TrainingConfig(penalty=0))
    assert (
        unlabelled.mean_score(parameters)[0] - 0.4 * toxic.mean_score(parameters)[0]
        > -0.05
    )


def test_edge_case_rows(make_docs, classifier):
    text_with_toxic_suffix = f"{VERY_LONG_TEXT} {' '.join(TOXIC_TERMS)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "😀 …"),
        *[(None, "GROBNAKS,zibbet")] * 2,
        (4, text_with_toxic_suffix),
    ]
    docs = with_conflicting_columns(make_docs(rows))
    actual = collect_sorted_tuples(
        with_toxicity(docs, classifier), "doc_id", "predicted"
    )
    assert actual == [(None, 1), (None, 1), (1, 0), (2, 0), (3, 0), (4, 1)]
    assert (
        collect_sorted_tuples(drop_toxic(docs, classifier), "score") == [("clash",)] * 3
    )


@pytest.mark.parametrize("rows", [[], [(n, generate_text(n, 5)) for n in range(9)]])
def test_predicts_non_toxic_without_positive_examples(spark, make_docs, rows):
    labels = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1)], "doc_id BIGINT, toxic INT"
    )
    scored_df = with_toxicity(
        make_docs(rows), train_toxicity_classifier(make_docs(rows), labels)
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [(0.0, 0)] * len(
        rows
    )
