import math

import numpy as np
import pytest

from spendmart.llm.neighbours import build_index, search
from tests.llm.corpus import documents
from tests.support.compare import collect_sorted

COLUMNS = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def cloud(spark):
    """Return clustered vectors with varying norms and a centroid far from the origin, plus their DataFrame and index."""
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((8, 50))
    vectors = (
        1 + centroids[rng.integers(8, size=3000)] + rng.standard_normal((3000, 50))
    )
    vectors = (
        (vectors * rng.uniform(0.8, 1.2, (3000, 1))).astype(np.float32).astype(float)
    )
    vectors_df = documents(spark, enumerate(vectors.tolist()), COLUMNS)
    return vectors, vectors_df, build_index(vectors_df)


def recall(vectors: np.ndarray, results: list[tuple]) -> float:
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, int(vec_id))
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert len(results) == len(ground_truth)
    assert all(
        score == pytest.approx(scores[query_id, vec_id], 1e-12)
        for query_id, _, vec_id, score in results
    )
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_recall_against_brute_force_is_high_over_many_tiles(cloud):
    vectors, vectors_df, index = cloud
    assert (
        recall(
            vectors,
            collect_sorted(
                search(
                    index,
                    vectors_df.filter("vec_id % 20 = 0"),
                    20,
                    tile_components=20_000,
                )
            ),
        )
        > 0.99
    )


def test_error_bound_improves_recall(cloud):
    vectors, vectors_df, index = cloud
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    baseline_recall, recall_with_bound = (
        recall(vectors, collect_sorted(search(index, queries_df, 20, confidence)))
        for confidence in (0, 2.5)
    )
    assert baseline_recall < recall_with_bound and recall_with_bound > 0.98


def test_quantised_code_has_one_bit_per_dimension(cloud):
    assert collect_sorted(cloud[2].rows.selectExpr("length(code)").distinct()) == [
        (math.ceil(50 / 8),)
    ]


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1e38]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = documents(spark, [*rows, *enumerate(invalid_vectors, 10)], COLUMNS)
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert collect_sorted(neighbours_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors_df = documents(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(500)], COLUMNS
    )
    neighbours_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 1"), 3)
    assert collect_sorted(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], COLUMNS)
    assert collect_sorted(search(build_index(empty_df), empty_df, 5)) == []
