import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from demarca.llm.jaccard_join import (
    BlockingConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from demarca.llm.pigeonhole import (
    SimilarityConfig,
    _find_key_matches,
    _bucket_entries,
    build_candidate_lists,
    build_index_entries,
)
from demarca.llm.queries import near_duplicate_groups
from demarca.llm.shingles import hash_shingles
from demarca.llm.texts import hash_strings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    mutate_text,
    nulls_last,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import assert_rows_equal, collect_sorted_tuples

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(zip(*(tokens[shift:] for shift in range(min(width, len(tokens))))))


def reference_similar_pairs(sets: list[set], threshold: float) -> list[tuple[int, int]]:
    exact_threshold = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 0.99 * threshold * max(len(a), len(b)) > 0
        and (overlap := len(a & b))
        and overlap >= exact_threshold * (len(a) + len(b) - overlap)
    ]


def reference_groups(rows, similarity: SimilarityConfig) -> list[dict]:
    sets = [shingles(row[1], similarity.width) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for i, j in reference_similar_pairs(sets, similarity.threshold):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    return [
        dict(
            zip(
                RESULT_COLUMNS,
                (
                    row[0],
                    len(shingle_set),
                    min((rows[m][0] for m in group), key=nulls_last),
                ),
            )
        )
        for row, shingle_set, group in zip(rows, sets, groups)
    ]


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicates of varied length and similarity, many with shared boilerplate."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(40):
        base = generate_text(cluster_id, rng.choice([1, 3, 6, 11, 25, 60, 130, 400]))
        base += (" " + generate_text(999, 30)) * (cluster_id % 3 == 0)
        texts += [mutate_text(base, len(texts) + i, rng.randrange(6)) for i in range(7)]
        texts += [
            f"{base} {generate_text(len(texts) + n_extra, n_extra)}"
            for n_extra in (1, 4, 15)
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir),
        reference_groups(rows, SimilarityConfig(3, 0.9)),
    )


def test_edge_case_rows(odd_docs):
    similarity = SimilarityConfig(3, 0.9)
    actual_df = find_similar_groups(odd_docs, similarity).select(RESULT_COLUMNS)
    assert_rows_equal(actual_df, reference_groups(EDGE_CASE_DOCUMENTS, similarity))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(1, 0.5, deletions_every=1)]
)
def test_finds_all_similar_pairs_of_distinct_texts(make_docs, similarity):
    rows = generate_near_duplicates(1)
    first_ids = {text: doc_id for doc_id, text in reversed(rows)}
    ids = list(first_ids.values())
    sets = [shingles(text, similarity.width) for text in first_ids]
    expected = [
        (*sorted([ids[i], ids[j]]), len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in reference_similar_pairs(sets, similarity.threshold)
    ]
    # With about one text per block, pairs can only be found through the candidate lists.
    actual_df = find_similar_pairs(
        make_docs(rows), similarity, BlockingConfig(block_texts=1)
    )
    assert len(expected) > 200 and collect_sorted_tuples(actual_df) == sorted(expected)


def test_finds_non_pivot_edges_in_long_candidate_lists(make_docs):
    texts = [generate_text(5, 120)]
    for step in range(250):
        texts.append(mutate_text(random.Random(step).choice(texts), step, 1 + step % 4))
    rows = list(enumerate(texts + texts[:1] * 120))
    similarity = SimilarityConfig(3, 0.9)
    actual_df = find_similar_groups(
        make_docs(rows), similarity, BlockingConfig(block_texts=4, long_list=3)
    )
    assert_rows_equal(
        actual_df.select(RESULT_COLUMNS), reference_groups(rows, similarity)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("deletions_every", [1, 16])
def test_pigeonhole_filter_has_no_false_negatives(threshold, deletions_every):
    texts = [text for _, text in generate_near_duplicates(2)]
    sets = hash_shingles(pa.array(texts), 2)
    similarity = SimilarityConfig(2, threshold, deletions_every)
    index = defaultdict(lambda: defaultdict(dict))
    for table in build_index_entries(sets, np.arange(len(texts)), similarity):
        for row in table.to_pylist():
            index[row["text_hash"]][row["bands_below"], row["spare"]][row["key"]] = row[
                "unit"
            ]

    def is_candidate_pair(smaller: int, larger: int) -> bool:
        ((spare, units_by_key),) = [
            (s, keys)
            for (bands_below, s), keys in index[smaller].items()
            if not bands_below
        ]
        return any(
            len({units_by_key[key] for key in units_by_key.keys() & other.keys()})
            > max(spare, other_spare)
            for (_, other_spare), other in index[larger].items()
        )

    pairs = reference_similar_pairs([shingles(text, 2) for text in texts], threshold)
    assert pairs and all(
        is_candidate_pair(*sorted(pair, key=lambda i: sets.sizes[i])) for pair in pairs
    )


def test_shared_boilerplate_produces_no_candidates(make_docs):
    rows = [
        (doc_id, f"{generate_text(0, 80)} {generate_text(doc_id, 120)}")
        for doc_id in range(1, 600)
    ]
    assert build_candidate_lists(
        make_docs(rows), SimilarityConfig(3, 0.9), 120_000
    ).isEmpty()


def entries_of(texts: list[str]) -> pa.Table:
    texts = pa.array(texts)
    hashes = hash_strings(texts).view(np.int64)
    return pa.concat_tables(
        build_index_entries(hash_shingles(texts, 3), hashes, SimilarityConfig(3, 0.9))
    )


def test_duplicates_across_batches_add_no_matches():
    batch = _bucket_entries(
        entries_of([generate_text(1, 200), generate_text(1, 201)]), n_buckets=1
    )
    single_matches, repeated_matches = (
        _find_key_matches(pa.Table.from_batches([batch] * n), n) for n in (1, 50)
    )
    assert len(repeated_matches) == len(single_matches) > 0


def test_duplicates_with_hot_keys_do_not_skew_buckets():
    similar_texts = [generate_text(1, 200) + f" end{number}" for number in range(20)]
    batches = [
        _bucket_entries(entries_of([*similar_texts, generate_text(n, 30)]), 1009)
        for n in range(2, 102)
    ]
    text_hash = hash_strings(pa.array(similar_texts)).view(np.int64)[7]
    bucketed = pa.Table.from_batches(batches).to_pydict()
    bucket_counts = np.bincount(
        bucketed["bucket"],
        [hashes.count(text_hash) for hashes in bucketed["text_hash"]],
    )
    assert bucket_counts.max() < bucket_counts.sum() / 10


def test_similarity_threshold_is_inclusive(make_docs):
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(1, 10)),
        (3, generate_text(2, 8)),
        (4, generate_text(2, 9)),
    ]
    actual_df = find_similar_groups(make_docs(rows), SimilarityConfig(1, 0.9))
    assert collect_sorted_tuples(actual_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [*(None, None, -5, 1, 2, 3, 4, 6, 8, 9, 10, 11, 11)]


def test_empty_input(make_docs):
    assert find_similar_groups(make_docs([])).isEmpty()
