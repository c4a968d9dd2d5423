import zlib

import numpy as np
import pyarrow as pa
import pytest

from demarca.llm.language import NgramSpace, bundle, fit_profiles, with_language
from demarca.llm.queries import document_languages
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_tuples

# Synthetic test sentences.
ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends "
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten "
RUSSIAN = "погода хорошая и дети играют в саду со своими друзьями "


def test_accuracy_on_held_out_samples(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, make_docs, tmp_path):
    rows = [
        (n, ENGLISH, "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "xx")
        for n in range(20)
    ]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_sorted_tuples(document_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("xx",)}


@pytest.mark.parametrize("gram_length", [2, 3, 5])
def test_text_vector_is_weighted_sum_of_ngram_vectors(gram_length):
    space = NgramSpace(dimensions=64, gram_length=gram_length)
    letter_vectors = space.letter_vectors()
    normalized = " " * (gram_length - 1) + "ab é ab "
    windows = [
        normalized[start : start + gram_length]
        for start in range(len(normalized) - gram_length + 1)
    ]
    expected = 0
    for window in set(windows):
        vectors = [
            letter_vectors[0][0 if letter == " " else ord(letter) + 1]
            for letter in window[::-1]
        ]
        ngram_vector = np.prod(
            [np.roll(vector, position) for position, vector in enumerate(vectors)],
            axis=0,
        )
        expected += ngram_vector * np.sqrt(windows.count(window))
    ngrams, text_indices = space.grams(pa.array(["x", "1. Ab, É -- ab", None, "?"]))
    unique_ngrams, counts = np.unique(ngrams[text_indices == 1], return_counts=True)
    assert set(text_indices) == {0, 1}
    assert np.allclose(
        bundle(letter_vectors, unique_ngrams, counts[None])[0], expected, atol=1e-5
    )


def test_edge_case_rows(make_docs):
    training_rows = [
        (1, ENGLISH, "en"),
        (1, GERMAN, "de"),
        (None, RUSSIAN, "ru"),
        (2, RUSSIAN, "ru-twin"),
    ]
    invalid_rows = [(3, None, "no text"), (4, "12 !", "no letter"), (5, GERMAN, None)]
    profiles = fit_profiles(
        with_conflicting_columns(make_docs(training_rows + invalid_rows))
    )
    assert profiles.languages == ["de", "en", "ru", "ru-twin"]
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 _ 😀", "und"),
        *[("THE CHILDREN", "en")] * 2,
        ("дети", "ru"),
        (ENGLISH * 300 + GERMAN * 40_000, "de"),
    ]
    docs = with_conflicting_columns(make_docs([(None, *case) for case in cases]))
    is_correct = "lang_pred = lang AND (score = 0) = (lang = 'und') AND score <= 1"
    assert with_language(docs, profiles).filter(is_correct).count() == len(cases)


def test_empty_training_set(make_docs):
    profiles = fit_profiles(make_docs([]))
    assert with_language(make_docs([]), profiles).isEmpty()
    predictions_df = with_language(make_docs([(1, ENGLISH)]), profiles)
    assert collect_sorted_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]
