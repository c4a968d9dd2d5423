import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from demarca.llm.mixing import plan_mix
from demarca.llm.prefix_sums import with_prefix_sums
from demarca.llm.queries import mixed_sources, plan_training_mix
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, read_table_rows, words
from tests.support import collect_rows, collect_sorted_tuples


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def count_words_by_source(rows: list[dict]) -> Counter:
    return sum_by_source(rows, lambda row: len(words(row["text"])))


def assert_meets_targets(
    allocations: list[dict], docs: list[dict], tolerance: int = 0
) -> None:
    sizes = count_words_by_source(docs)
    targets = reference_targets(sizes)
    sampled_words = sum_by_source(allocations, lambda row: row["taken"])
    expected_sizes = Counter((row["doc_id"], len(words(row["text"]))) for row in docs)
    assert (
        Counter((row["doc_id"], row["size"]) for row in allocations) == expected_sizes
    )
    for row in allocations:
        assert row["source_size"] == sizes[row["source"]]
        assert math.isclose(row["target"], targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + tolerance
        for source, target in targets.items()
    )


def test_sample_data_meets_word_count_targets(spark, sample_dir):
    allocations = collect_rows(mixed_sources(spark, sample_dir))
    assert_meets_targets(allocations, read_table_rows(sample_dir, "documents"))


def test_edge_case_allocations_match_targets_and_output_documents(odd_docs):
    mix = plan_training_mix(odd_docs)
    allocations = collect_rows(mix.account())
    docs = [
        dict(zip(["doc_id", "text", "lang", "source"], row))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_meets_targets(allocations, docs)
    assert mix.documents().columns == odd_docs.columns
    assert count_words_by_source(collect_rows(mix.documents())) == sum_by_source(
        allocations, lambda row: row["taken"]
    )


def test_mix_depends_on_seed_but_not_partitioning(make_docs):
    rows = [
        (n, generate_text(n, 1 + n % 30), None, "abc"[n % 3] if n % 7 else None)
        for n in range(300)
    ]

    def collect_sampled(docs, seed):
        allocations_df = plan_mix(
            docs, {"a": 3, "b": 1, None: 1}, 0.3, seed=seed
        ).account()
        return collect_sorted_tuples(
            allocations_df.filter("taken > 0"), "source", "doc_id", "taken"
        )

    baseline = collect_sampled(make_docs(rows, 1), seed=1)
    assert {source for source, *_ in baseline} == {"a", "b", None}
    assert (
        baseline
        == collect_sampled(make_docs(rows[::-1], 5), seed=1)
        != collect_sampled(make_docs(rows), seed=2)
    )


def test_duplicate_rows_are_truncated_equally(make_docs):
    mix = plan_mix(make_docs([(1, " a  b\nc d ", None, "s")] * 3), [1], total_share=0.6)
    assert collect_sorted_tuples(mix.account(), "taken") == [(2,)] * 3
    assert collect_sorted_tuples(mix.documents(), "text") == [(" a  b",)] * 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(make_docs, rows):
    allocations_df = plan_training_mix(make_docs(rows)).account()
    assert collect_sorted_tuples(allocations_df, "target", "taken") == [(0.0, 0)] * len(
        rows
    )


def test_prefix_sums_carry_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("id", "id < 900 AS is_hot")
    actual_df = with_prefix_sums(df, ["id"], {"before": F.col("id")}, ["is_hot"])
    expected = [(n, sum(range(0 if n < 900 else 900, n))) for n in range(1000)]
    assert collect_sorted_tuples(actual_df, "id", "before") == expected
