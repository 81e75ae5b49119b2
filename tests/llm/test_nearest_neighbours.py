"""Test graph-based approximate nearest neighbour search against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from matchmart.llm import queries
from matchmart.llm.nearest_neighbours import VectorIndex
from tests.llm.support import table
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, np.ndarray], query_ids, k: int) -> list[tuple]:
    def find_top_k(query_id):
        scores = [
            (-float(vectors[query_id] @ vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]

    return [row for query_id in query_ids for row in find_top_k(query_id)]


def recall(actual, expected) -> float:
    pairs = {(row[0], row[2]) for row in actual}
    return sum((row[0], row[2]) in pairs for row in expected) / len(expected)


def test_query_recall_is_at_least_90_percent(spark, small_dir):
    embeddings = pd.read_parquet(f"{small_dir}/embeddings.parquet")
    vectors = {
        row.vec_id: row.embedding.astype(float) for row in embeddings.itertuples()
    }
    actual = (
        queries.nearest_vectors(spark, small_dir).orderBy("query_id", "rank").collect()
    )
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, abs=1e-12)


def test_sparse_graph_handles_hubs_and_duplicate_vectors(at_scale):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.2, (3_000, 1))
    points[::3] = points[0]
    df = table(at_scale, enumerate(points.tolist()), SCHEMA)
    index = VectorIndex.build(df, degree=10)
    actual = index.search(df.where("vec_id % 50 = 0"), k=10, beam=32).collect()
    assert (
        index.n_nodes
        == index.links.where("size(links) BETWEEN 10 AND 22").count()
        == 2_001
    )
    assert (
        recall(
            actual, brute_force_knn(dict(enumerate(points)), range(0, 3_000, 50), 10)
        )
        >= 0.9
    )


def test_narrow_beam_is_widened_for_uniformly_random_vectors(spark):
    points = np.random.default_rng(6).normal(size=(1_500, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    df = table(spark, enumerate(points.tolist()), SCHEMA)
    neighbours_df = VectorIndex.build(df, degree=4).search(
        df.where("vec_id % 5 = 0"), k=10, beam=128
    )
    expected = brute_force_knn(dict(enumerate(points)), range(0, 1_500, 5), 10)
    assert recall(neighbours_df.collect(), expected) >= 0.95


def test_search_handles_edge_case_vectors_and_ties(spark):
    valid = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [1.0, 5.0], 4: [-2.0, 0.0], 5: [0.0, 1.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    edge_cases = [
        (6, [3.0]),
        (1, [1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid, 10),
    ]
    df = table(spark, [*valid.items(), *edge_cases], SCHEMA)
    vectors = {
        vec_id: np.array(vector) for vec_id, vector in (valid | {6: [3.0, 0.0]}).items()
    }
    assert to_multiset(VectorIndex.build(df).search(df, k=20)) == to_multiset(
        brute_force_knn(vectors, vectors, 20)
    )


@pytest.mark.parametrize("indexed", [[], [(1, [1.0])]])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, indexed):
    index = VectorIndex.build(table(spark, indexed, SCHEMA))
    assert index.search(table(spark, [(1, [1.0])], SCHEMA), k=3).isEmpty()
