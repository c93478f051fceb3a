import math
from itertools import islice

import numpy as np
import pytest

from fallwatch.llm.kmeans_tree import KMeansTree
from fallwatch.llm.neighbours import (
    NeighbourIndex,
    embedding_neighbours,
    find_nearest_neighbours,
)
from tests.compare import assert_rows_equal, to_sorted_tuples


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def brute_force_neighbours(rows, query_ids, k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], float)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        similarities = (vectors * vectors[query_idx]).sum(axis=1) / (
            norms * norms[query_idx]
        )
        candidates = (
            idx for idx in np.lexsort((ids, -similarities)) if idx != query_idx
        )
        for rank, idx in enumerate(islice(candidates, k), 1):
            yield int(ids[query_idx]), rank, int(ids[idx]), float(similarities[idx])


def recall(result_df, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs
        & {(query_id, vec_id) for query_id, _, vec_id, _ in to_sorted_tuples(result_df)}
    ) / len(expected_pairs)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 6))
    tree = KMeansTree.fit(points, 3, 10)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves):
        visited_leaves = list(tree.best_bins_first(point))
        assert visited_leaves[0] == leaf and sorted(visited_leaves) == sorted(
            set(leaves)
        )


def test_exhaustive_search_is_exact_with_skewed_leaf_split_into_tiles(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = NeighbourIndex.build(
        make_embeddings_df(spark, rows), branching=4, leaf_rows=8
    )
    result_df = index.search(
        make_embeddings_df(spark, rows[::5]), 5, visits=300, tile_rows=25
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(0, 300, 5)))


def test_calibration_meets_target_recall_on_held_out_queries_with_few_leaves(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 16))[
        rng.integers(40, size=4_000)
    ] + 0.4 * rng.normal(size=(4_000, 16))
    rows = list(enumerate(vectors.tolist()))
    index = NeighbourIndex.build(
        make_embeddings_df(spark, rows),
        branching=8,
        leaf_rows=16,
        sample_values=16 * 1_500,
    )
    assert sum(index.leaf_sizes.values()) == len(rows)
    low_recall, high_recall = (
        index.calibrate(make_embeddings_df(spark, rows[::20]), 5, target)
        for target in (0.5, 0.95)
    )
    assert low_recall.visits < high_recall.visits < len(index.leaf_sizes) / 4
    assert (
        recall(
            index.search(make_embeddings_df(spark, rows[7::20]), 5, high_recall.visits),
            brute_force_neighbours(rows, range(7, 4_000, 20)),
        )
        >= 0.93
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e200, 0.0]),
        (2, [4.0]),
        (1, [0.0, 1.0]),
        (1, [0.0, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [
            *rows,
            (None, [1.0, 0.0]),
            *((50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'x' AS leaf", "'x' AS score", "'x' AS rank", "'x' AS cell"
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0")
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, rows):
    result_df = find_nearest_neighbours(
        make_embeddings_df(spark, rows),
        make_embeddings_df(spark, rows).filter("vec_id = 0"),
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_embedding_neighbours_meets_target_recall_against_brute_force(
    spark, sample_dir, sample
):
    rows = sample("embeddings")[["vec_id", "embedding"]].values.tolist()
    result_df = embedding_neighbours(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df,
            brute_force_neighbours(
                rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
            ),
        )
        >= 0.9
    )
