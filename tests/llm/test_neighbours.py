"""Test KD-tree nearest-neighbour search against a brute-force reference."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from formbook.llm import queries
from formbook.llm.kd_tree import EUCLIDEAN, INNER_PRODUCT, KdTree
from formbook.llm.neighbours import SearchLayout, find_nearest_neighbours
from formbook.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm import corpora


def brute_force_knn(
    corpus: list[tuple], query_rows: list[tuple], k: int, metric: str = INNER_PRODUCT
) -> list[tuple]:
    def score(a: list, b: list):
        pairs = zip_longest(a, b, fillvalue=0)
        return sum(-((x - y) ** 2) if metric == EUCLIDEAN else x * y for x, y in pairs)

    neighbours = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-score(query, vector), i) for i, vector in corpus if i != query_id
        )[:k]
        neighbours += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked, 1)
        ]
    return neighbours


def brute_force_sampled_knn(rows: list[tuple]) -> list[tuple]:
    vectors = [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]
    return brute_force_knn(vectors, [row for row in vectors if row[0] % 50 == 0], 5)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("number", ["long", "double"])
def test_search_matches_brute_force_with_many_ties_shards_and_blocks(
    spark, metric, number
):
    rng = random.Random(3)
    element_type = int if number == "long" else float
    rows = [
        (i, [element_type(rng.randrange(-4, 5)) for _ in range(3)]) for i in range(400)
    ]
    rows += [(i, [element_type(4)] * 3) for i in range(400, 600)] + [
        (600, []),
        (601, [element_type(9)]),
    ]
    corpus_df, query_df = (
        create_small_df(spark, r, f"vec_id long, embedding array<{number}>")
        for r in (rows, rows[::10])
    )
    actual = find_nearest_neighbours(
        corpus_df, query_df, 7, metric, layout=SearchLayout(50, 20, leaf_size=2)
    )
    assert_same_rows(actual, brute_force_knn(rows, rows[::10], 7, metric))


def test_report_matches_brute_force(spark, training_dir):
    rows = corpora.read_rows(training_dir, "embeddings", "vec_id", "embedding")
    assert_same_rows(
        queries.embedding_neighbours(spark, training_dir), brute_force_sampled_knn(rows)
    )


def test_drops_invalid_and_duplicate_rows_and_keeps_large_scores_exact(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.25]),
        (-50, [0.5, 0.5]),
        (1, [2.0**40, 2**-8]),
        (2, [2.0**40, 0.0]),
    ]
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (3, [math.nan, 0.0]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = create_small_df(
        spark, valid_rows * 2 + invalid_rows, "vec_id long, embedding array<float>"
    )
    folder = corpora.write_tables(tmp_path, embeddings=vectors.toArrow())
    assert_same_rows(
        queries.embedding_neighbours(spark, folder), brute_force_sampled_knn(valid_rows)
    )


def test_ignores_extra_columns_and_returns_no_rows_for_empty_input(spark):
    vectors = create_small_df(
        spark, [(1, [1]), (2, [3])], "vec_id long, embedding array<int>"
    )
    vectors = corpora.with_colliding_columns(
        vectors, "score", "rank", "block", "query_id"
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors, 1, skip_own_id=False),
        [(1, 1, 2, 3), (2, 1, 2, 9)],
    )
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []


def track_scored_counts(tree: KdTree, monkeypatch) -> list[int]:
    """Patch `tree` and return a list recording how many box or point scores each call computes."""
    scored_counts = []

    def make_spy(method):
        return (
            lambda *args: scored_counts.append((result := method(*args)).size) or result
        )

    for name in ("_bounds", "_estimates"):
        monkeypatch.setattr(tree, name, make_spy(getattr(tree, name)))
    return scored_counts


def search_tree(
    tree: KdTree, query_vectors: np.ndarray, k: int, floor: float = -np.inf
) -> list[tuple]:
    return list(zip(*tree.search(query_vectors, k, np.full(len(query_vectors), floor))))


def test_bounding_boxes_prune_most_leaves_and_score_floor_prunes_all(monkeypatch):
    points = np.random.default_rng(0).random((4096, 2))
    tree = KdTree(np.arange(len(points)), points, EUCLIDEAN, leaf_size=16)
    scored_counts = track_scored_counts(tree, monkeypatch)
    assert search_tree(tree, points[7:8], 1) == [(0, 7, 0)] and sum(scored_counts) < 200
    scored_counts.clear()
    assert search_tree(tree, points[:500], 1) == [(row, row, 0) for row in range(500)]
    assert sum(scored_counts) < 500 * 200
    scored_counts.clear()
    assert (
        search_tree(tree, np.array([[5.0, 5.0]]), 1, floor=-1.0) == []
        and sum(scored_counts) == 1
    )


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize(
    "offset, number", [(2**29, np.int64), (2**62, object), (1e9, float)]
)
def test_ranking_is_robust_to_rounding_error(metric, offset, number):
    points = np.random.default_rng(1).integers(-9, 10, (300, 2)).astype(number) + offset
    rows = list(enumerate(points.tolist()))
    tree = KdTree(np.arange(len(points)), points, metric, leaf_size=8)
    actual = tree.search(points[:40], 6, np.full(40, -np.inf), skipped=np.arange(40))
    expected = brute_force_knn(rows, rows[:40], 6, metric)
    assert list(zip(*actual)) == [
        (query_id, i, score) for query_id, _, i, score in expected
    ]


def test_scores_saturate_on_long_overflow(spark):
    rows = [(1, [2**62]), (2, [4]), (3, [-4]), (4, [1])]
    vectors = create_small_df(spark, rows, "vec_id long, embedding array<long>")
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 1"), 3),
        [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**62), (1, 3, 3, -(2**63))],
    )


def test_multi_batch_block_returns_results_for_every_query(spark):
    vectors = spark.range(2500).selectExpr(
        "id AS vec_id", "array(id * id) AS embedding"
    )
    expected = [(0, 1, 1, -1)] + [
        (i, 1, i - 1, -((2 * i - 1) ** 2)) for i in range(1, 2500)
    ]
    assert_same_rows(find_nearest_neighbours(vectors, vectors, 1, EUCLIDEAN), expected)
