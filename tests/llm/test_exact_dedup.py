import hashlib
from collections import defaultdict

import pytest

from demarca.llm.exact_dedup import Chunker, drop_exact_duplicates, exact_duplicates
from demarca.llm.queries import WHITE_SPACE_INSENSITIVE_CHUNKER, exact_duplicate_groups
from demarca.llm.texts import WHITE_SPACE
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    nulls_last,
    generate_text,
    run_reference_sql,
    words,
)
from tests.support import assert_rows_equal, collect_sorted_tuples


def reference_groups(rows) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words(text))].append(
            (-len(text or ""), nulls_last(doc_id), doc_id)
        )
    return [
        {
            "doc_id": member[-1],
            "keep_id": min(members)[-1],
            "group_size": len(members),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(normalized_text.encode()).hexdigest(),
        }
        for normalized_text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(exact_duplicate_groups, sample_dir, "documents")
    assert_rows_equal(exact_duplicate_groups(spark, sample_dir), expected)


def test_edge_case_rows(odd_docs):
    result_df = exact_duplicates(odd_docs, WHITE_SPACE_INSENSITIVE_CHUNKER).drop(
        "row_key"
    )
    assert_rows_equal(result_df, reference_groups(EDGE_CASE_DOCUMENTS))


@pytest.mark.parametrize("hash_bits", [1, 4])
def test_handles_chunk_hash_collisions(make_docs, hash_bits):
    rows = [(i, generate_text(i % 150, 3, vocabulary=6)) for i in range(200)]
    chunker = Chunker(WHITE_SPACE, mean_bytes=1, hash_bits=hash_bits)
    rows += [(200 + i, generate_text(i % 20, 12, vocabulary=2)) for i in range(30)]
    assert_rows_equal(
        exact_duplicates(make_docs(rows), chunker).drop("row_key"),
        reference_groups(rows),
    )


def test_chunking_is_lossless_and_stable_under_insertion():
    chunker = Chunker(mean_bytes=64)
    text = generate_text(1, 3000).encode()
    chunks = list(chunker.chunks(text))
    assert b"".join(chunks) == text
    assert all(16 <= len(chunk) <= 512 for chunk in chunks[:-1])
    assert len(set(chunker.chunks(b"a new start " + text)) - set(chunks)) <= 3
    assert b"".join(chunker.chunks(b"\0" * 5000)) == b"\0" * 5000


def test_deduplication_keeps_one_row_per_group_and_all_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, WHITE_SPACE_INSENSITIVE_CHUNKER)
    assert deduplicated_df.columns == odd_docs.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [*(None, -5, 3, 4, 5, 7, 8, 9, 10, 11, 11, 12)]


def test_whitespace_is_significant_by_default(make_docs):
    result_df = exact_duplicates(make_docs([(1, "a b"), (2, "ab"), (3, "a b")]))
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_empty_input(make_docs):
    assert exact_duplicates(make_docs([])).isEmpty()
