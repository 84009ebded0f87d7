"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from milepost.llm.dimension_scan import TopKNeighbours, Vectors
from milepost.llm.neighbours import (
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from milepost.llm.vector_lists import VectorLists
from milepost.operators.frames import create_literal_df
from tests.llm.support import exact_neighbours, with_conflicting_columns
from tests.support.rows import values


def table(spark, rows):
    return create_literal_df(spark, list(rows), "vec_id long, embedding array<double>")


def make_clustered_vectors(count, dimensions=40):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((30, dimensions))
    vectors = centroids[rng.integers(30, size=count)] + rng.normal(
        0, 0.4, (count, dimensions)
    )
    return vectors * rng.uniform(0.1, 10, (count, 1))


def test_meets_recall_target_with_small_cells_and_many_duplicates(spark):
    vectors = make_clustered_vectors(1800)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    config = SearchConfig(cell_bytes=100 * 40 * 8, sample_bytes=1200 * 40 * 8)
    actual = find_nearest_neighbours(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, config
    ).collect()
    expected = exact_neighbours(vectors, range(0, 1800, 5))
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        math.isclose(row.score, expected[row.query_id, row.vec_id]) for row in hits
    )
    assert sorted(row[1:3] for row in actual if row.query_id == 15) == list(
        enumerate([0, 3, 6, 9, 12], start=1)
    )


def test_meets_recall_target_on_unclustered_vectors(spark):
    vectors_df = table(
        spark, enumerate(np.random.default_rng(2).standard_normal((1500, 64)).tolist())
    )
    assert measure_recall(vectors_df.where("vec_id % 10 = 0"), vectors_df) >= 0.9


def test_clustered_vectors_need_few_probes():
    ivf_index = VectorLists.fit(
        make_clustered_vectors(4000), rows=4000, k=5, recall=0.97
    )
    assert ivf_index.probes < len(ivf_index.centroids) / 8


def test_scan_prunes_candidate_with_large_first_block_distance():
    query, baseline, nearer = np.zeros((3, 128))
    query[0], baseline[[0, 100]], nearer[[0, 1]] = 1, (0.8, 0.6), (0.9, 0.436)
    identity = np.eye(128, dtype=np.float32)
    queries = Vectors.rotated(np.array([0]), query[None], identity)
    candidates = Vectors.rotated(
        np.array([1, 2]), np.stack([baseline, nearer]), identity
    )
    for confidence, expected_id in [(2.1, 1), (math.inf, 2)]:
        top_k = TopKNeighbours(queries, candidates, 1, confidence)
        for candidate in (0, 1):
            top_k.scan(np.array([0]), np.array([candidate]))
        assert top_k.ids.tolist() == [[expected_id]]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(1, [3.0, 0.0]), (1, [3.0, 0.0]), (2, [0.0, 1e-300]), (3, [-1e300, 0.0])]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid, start=10)]
    vectors_df = with_conflicting_columns(table(spark, rows))
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df)
    assert values(neighbours_df, *neighbours_df.columns) == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]


def test_returns_no_neighbours_without_queries_or_candidates(spark):
    single_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for queries_df, corpus_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert find_nearest_neighbours(queries_df, corpus_df).isEmpty()
