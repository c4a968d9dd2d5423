from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import read_table_rows, words
from tests.support import collect_rows


def read_stage_outputs(spark, out_dir: str) -> list[list[dict]]:
    return [
        collect_rows(spark.read.parquet(f"{out_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    ]


def assert_each_stage_takes_effect(docs: list[dict], results: list[list[dict]]) -> None:
    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    def normalize_texts(rows):
        return ["".join(words(row["text"])) for row in rows]

    def count_words(rows):
        return sum(len(words(row["text"])) for row in rows)

    clean, exact_deduped, near_deduped, mixed, pieces = results
    assert (
        count_ids(docs)
        >= count_ids(clean)
        >= count_ids(exact_deduped)
        >= count_ids(near_deduped)
    )
    assert all(row.keys() == docs[0].keys() for rows in results[:-1] for row in rows)
    assert sorted(normalize_texts(exact_deduped)) == sorted(set(normalize_texts(clean)))
    assert count_ids(mixed) <= count_ids(near_deduped * 2)
    assert count_words(mixed) == pytest.approx(1.5 * count_words(near_deduped), abs=10)
    assert count_ids(piece for piece in pieces if piece["start"] == 0) == count_ids(
        mixed
    )


def test_pipeline_on_sample_data(spark, sample_dir, out_dir):
    corpus_pipeline.run(spark, sample_dir, out_dir)
    docs = read_table_rows(sample_dir, "documents")
    results = read_stage_outputs(spark, out_dir)
    assert_each_stage_takes_effect(docs, results)
    assert len(docs) > len(results[0]) > len(results[1]) > len(results[2])
    assert all(row["n_chars"] == len(row["text"]) for row in results[3])
    retained_ids = {row["doc_id"] for row in results[0]}
    labels = read_table_rows(sample_dir, "labels")
    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in labels
    )
    assert (
        outcome_counts[1, False] > 4 * outcome_counts[1, True]
        and outcome_counts[0, True] > 50 * outcome_counts[0, False]
    )


@pytest.mark.parametrize("wanted", ["true", "false"])
def test_edge_case_rows_and_empty_input(spark, odd_docs, tmp_path, out_dir, wanted):
    docs = odd_docs.filter(wanted)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame(
        [(4, 0), (None, 1), (6, None)], "doc_id BIGINT, toxic INT"
    )
    labels.filter(wanted).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), out_dir)
    assert_each_stage_takes_effect(
        collect_rows(docs), read_stage_outputs(spark, out_dir)
    )
