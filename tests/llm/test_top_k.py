import math

import numpy as np
import pytest

from demarca.llm.queries import nearest_embeddings
from demarca.llm.top_k import METRICS, Block, sketch, prune_candidates, top_k
from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_tuples


def vectors(spark, rows, element="BIGINT"):
    return spark.createDataFrame(
        rows, f"vec_id BIGINT, embedding ARRAY<{element}>"
    ).coalesce(2)


def brute_force_top_k(matrix: np.ndarray, k: int, metric: str) -> list[dict]:
    results = []
    for query_id in range(0, len(matrix), 20):
        distances = np.square(matrix - matrix[query_id]).sum(axis=1)
        scores = matrix @ matrix[query_id] if metric == "inner_product" else -distances
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": scores.item(vec_id),
            }
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(nearest_embeddings, sample_dir, "embeddings")
    assert_rows_equal(nearest_embeddings(spark, sample_dir), expected)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("element", ["BIGINT", "DOUBLE"])
def test_handles_ties_and_duplicate_vectors_across_blocks(spark, metric, element):
    matrix = np.random.default_rng(1).integers(-1, 2, (2600, 19)).cumsum(axis=1)
    matrix[::3] = matrix[0]
    matrix = matrix / 8 if element == "DOUBLE" else matrix
    df = vectors(spark, list(enumerate(matrix.tolist())), element)
    actual_df = top_k(
        df.filter("vec_id % 20 = 0"), df, 7, metric, components_per_block=25_000
    )
    assert_rows_equal(actual_df, brute_force_top_k(matrix, 7, metric))


def test_scores_beyond_double_precision_are_exact(spark):
    large_value = 2**29 + 1
    df = vectors(
        spark,
        [(0, [large_value, 1, 0]), (1, [large_value, 0, 0]), (2, [large_value, 1, 0])],
    )
    assert collect_sorted_tuples(top_k(df.filter("vec_id = 0"), df, 1)) == [
        (0, 1, 2, large_value * large_value + 1)
    ]


def test_large_norms_and_duplicate_ids_match_reference_sql(spark, tmp_path):
    rows = [
        (0, [1.0, 2.0]),
        (1, [1e12, 0.0]),
        (20, [0.0, 2e7]),
        (2, [3.0, 0.0]),
        (2, [0.0, 5.0]),
    ]
    vectors(spark, rows, "FLOAT").write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = run_reference_sql(nearest_embeddings, str(tmp_path), "embeddings")
    assert len(expected) == 8
    assert_rows_equal(nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    "element, power, end", [("BIGINT", 60, 63), ("DOUBLE", 600, 1024)]
)
def test_overflowing_scores_are_ranked_correctly(spark, metric, element, power, end):
    matrix = np.random.default_rng(4).integers(-4, 5, (120, 5)).astype(object)
    matrix[::3] *= 2**power
    expected = brute_force_top_k(matrix, 7, metric)
    for row in expected:
        row["score"] = row["score"] if -(2**end) <= row["score"] < 2**end else None
    embeddings = matrix.astype(float) if element == "DOUBLE" else matrix
    df = vectors(spark, list(enumerate(embeddings.tolist())), element)
    actual_df = top_k(
        df.filter("vec_id % 20 = 0"), df, 7, metric, components_per_block=400
    )
    assert collect_sorted_tuples(actual_df) == [tuple(row.values()) for row in expected]


def test_finer_sketches_give_tighter_distance_lower_bounds():
    a, b = np.random.default_rng(2).normal(size=(2, 500, 50))
    bounds = [np.square(sketch(a, w) - sketch(b, w)).sum(axis=1) for w in (32, 8, 2, 1)]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert np.allclose(bounds[-1], np.square(a - b).sum(axis=1))


def test_bounds_prune_most_pairs_of_smooth_vectors():
    matrix = np.random.default_rng(3).normal(size=(400, 64)).cumsum(axis=1)
    block = Block.of(np.arange(400), matrix)
    scores = -np.square(matrix[:, None] - matrix).sum(axis=2)
    rows, _ = prune_candidates(block, block, np.sort(scores)[:, -5], "euclidean")
    assert 5 * 400 <= len(rows) < 10 * 400


def test_edge_case_rows(spark, tmp_path):
    rows = [
        *[(0, [1.0, -0.01])] * 2,
        (1, [0.5]),
        (2, []),
        (3, [0.5, 0.0, 9.0]),
        (None, [1.0, 1.0]),
        (20, None),
        (40, [1.0, None]),
        (60, [math.nan, 1.0]),
        (80, [-math.inf, 1.0]),
        (100, [3e38, 1.0]),
    ]
    df = with_conflicting_columns(vectors(spark, rows, "FLOAT"))
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = collect_sorted_tuples(nearest_embeddings(spark, str(tmp_path)))
    assert actual[:4] == [
        (0, 1, 100, None),
        (0, 2, 1, 2048),
        (0, 3, 3, 2048),
        (0, 4, 2, 0),
    ]
    assert actual[4:] == [
        (100, 1, 0, None),
        (100, 2, 1, None),
        (100, 3, 3, None),
        (100, 4, 2, 0),
    ]


def test_empty_queries_or_candidates(spark):
    non_empty_df = vectors(spark, [(1, [1, 2])])
    empty_df = vectors(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 3).isEmpty()
        and top_k(empty_df, non_empty_df, 3).isEmpty()
    )
