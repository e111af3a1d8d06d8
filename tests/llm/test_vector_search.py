"""Tests of top-k vector search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlens.llm.kd_tree import NO_SCORE, KdTree
from tenderlens.llm.vector_search import quantize, top_k
from tests.llm import support

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = {
            id_: sum(map(int.__mul__, query, vector)) for id_, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda id_: (-scores[id_], id_)
        )[:k]
        results += [
            (query_id, rank, id_, scores[id_]) for rank, id_ in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize("largest, dimensions", [(1, 3), (300, 16), (10**9, 4)])
def test_top_k_matches_brute_force_including_ties(spark, largest, dimensions):
    points = np.random.default_rng(7).integers(
        -largest, largest + 1, (1_500, dimensions)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -200))
    vectors_df = support.table(spark, vectors.items(), VECTORS_SCHEMA)
    top_k_df = top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, shard_rows=300, block_rows=12
    )
    queries = {id_: vector for id_, vector in vectors.items() if id_ % 50 == 0}
    assert sorted(top_k_df.collect()) == brute_force(queries, vectors, 5)


def test_handles_small_input_nulls_duplicates_short_vectors_and_conflicting_columns(
    spark,
):
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
    ]
    vectors_df = support.with_conflicting_columns(
        support.table(spark, rows, VECTORS_SCHEMA)
    )
    valid = {1: [1, 2], 2: [3], 3: []}
    assert sorted(top_k(vectors_df, vectors_df).collect()) == brute_force(
        valid, valid, 5
    )
    assert top_k(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k(vectors_df.limit(0), vectors_df).collect() == []


def test_quantize_floors_values_and_returns_null_for_non_finite_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = support.table(
        spark, enumerate(embeddings), "doc_id long, embedding array<float>"
    )
    quantized_df = df.withColumn("vector", quantize(F.col("embedding")))
    assert support.collect_ordered(quantized_df, "vector") == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def test_bounding_boxes_and_propagated_bound_prune_most_pairs():
    points = np.random.default_rng(8).integers(-1_000, 1_000, (20_000, 3))
    tree, (scores, ids) = KdTree(points, np.arange(len(points))), np.full(
        (2, 10, 5), NO_SCORE
    )
    tree.search(points[:10], None, scores, ids)
    assert (scores == np.sort(points[:10] @ points.T)[:, :-6:-1]).all()
    assert tree.scored_pairs < 0.2 * 10 * len(points)
    low_score_tree = KdTree(points // 2, np.arange(len(points)))
    low_score_tree.search(points[:10], None, scores, ids)
    assert low_score_tree.scored_pairs == 0
