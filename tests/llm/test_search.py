"""Test that top-k search matches brute force and prunes candidates where the data allows."""

import numpy as np
import pytest

from pennant.llm import search
from pennant.llm.cover_tree import BASE, build_tree, dual_tree_search
from pennant.llm.queries import top_inner_products
from pennant.llm.search import top_k
from tests.helpers import assert_matches_sql, rows_of, table
from tests.llm.corpus import load_sql, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_points(n_points: int, n_clusters: int = 8) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = 100 * np.eye(n_clusters)[rng.integers(n_clusters, size=n_points)]
    return centres + rng.integers(-2, 3, centres.shape)


def brute_force_knn(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(points @ points[query])
            if vec_id != query
        )
        results += [
            (query, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_points(500)
    root, order = build_tree(points, leaf_rows=4)
    assert sorted(order) == list(range(500))
    nodes = [root]
    for node in nodes:
        assert (
            np.linalg.norm(points[order[node.rows]] - node.centre, axis=1).max()
            <= node.radius
        )
        for idx, child in enumerate(node.children):
            distances = [
                np.linalg.norm(child.centre - sibling.centre)
                for sibling in node.children[:idx]
            ]
            assert (
                min(distances) >= node.radius / BASE
                if distances
                else np.array_equal(child.centre, node.centre)
            )
        nodes += node.children


@pytest.mark.parametrize(
    ("points", "max_share_scored"),
    [
        (make_clustered_points(900), 0.25),
        (np.random.default_rng(1).integers(-2, 3, (900, 3)) * 1.0, 1),
        (np.ones((900, 2)), 1),
    ],
    ids=["clusters", "ties", "copies"],
)
def test_dual_tree_matches_brute_force(points, max_share_scored):
    ids, query_ids = np.arange(900), range(0, 900, 9)
    result = dual_tree_search(
        points[::9], ids[::9], np.full(100, -np.inf), points, ids, k=7, leaf_rows=8
    )
    assert sorted(zip(*result[:3])) == sorted(
        (query, vec_id, score)
        for query, _, vec_id, score in brute_force_knn(points, query_ids, 7)
    )
    assert result.n_scored <= max_share_scored * 100 * 900


def test_prunes_distant_cells_and_splits_skewed_cell(spark, monkeypatch):
    points = make_clustered_points(900)
    points[::3] = points[1]
    pair_masks = []
    original_fn = search._paired_blocks
    monkeypatch.setattr(
        search,
        "_paired_blocks",
        lambda *args: pair_masks.append(args[2]) or original_fn(*args),
    )
    vectors_df = table(spark, EMBEDDING_SCHEMA, enumerate(points.tolist())).coalesce(2)
    result_df = top_k(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, k=5, block_rows=50
    )
    assert rows_of(result_df) == brute_force_knn(points, range(0, 900, 4), 5)
    assert pair_masks[-1].mean() < 0.4


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, []),
        (3, [-1.0, 2.0, 5.0]),
        *invalid_rows,
    ]
    vectors_df = with_clashing_columns(
        table(spark, EMBEDDING_SCHEMA, rows).coalesce(2),
        "id",
        "vector",
        "score",
        "cell",
    )
    result_df = top_k(vectors_df.filter("vec_id IN (0, 5, 6)"), vectors_df)
    assert rows_of(result_df) == [
        (0, 1, 1, 3),
        (0, 2, 1, 3),
        (0, 3, 3, 3),
        (0, 4, 2, 0),
    ]
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            top_inner_products(spark, sample_dir),
            load_sql("top_inner_products"),
            sample_dir,
        )
        > 0
    )
