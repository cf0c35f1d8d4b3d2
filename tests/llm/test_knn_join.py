"""Test the top-k join against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainroute import expected_sql
from rainroute.llm import knn_join, queries
from tests.comparing import assert_matches_sql, assert_same_rows


def brute_force_knn(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in vectors.items()
            if key != query_id
        ]
        results += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def make_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    ).withColumn("score", F.lit("x"))


def test_top_inner_products_matches_reference_sql(spark, sample_folder):
    statement = expected_sql.statement("top_inner_products")
    assert_matches_sql(
        queries.top_inner_products(spark, sample_folder), sample_folder, statement
    )


def test_routes_each_cluster_only_to_its_own_queries(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centroids = np.vstack([np.eye(4), -np.eye(4)]) * 1000
    vectors = dict(
        enumerate(
            (np.tile(centroids, (100, 1)) + rng.integers(-20, 21, (800, 4)))
            .astype(int)
            .tolist()
        )
    )
    query_vectors = {key: vectors[key] for key in range(80)}
    routing_counts = []
    original_tiles = knn_join._Groups.tiles

    def spy_tiles(groups, located, routed, tile_rows):
        routing_counts.append(
            (len(groups.cells), routed.select(F.explode("groups")).count())
        )
        return original_tiles(groups, located, routed, tile_rows)

    monkeypatch.setattr(knn_join._Groups, "tiles", spy_tiles)
    input_dfs = (
        make_vectors_df(spark, side.items()) for side in (query_vectors, vectors)
    )
    result_df = knn_join.top_k_join(
        *input_dfs, k=3, pivots=48, tile_queries=10, tile_rows=30
    )
    assert_same_rows(result_df, brute_force_knn(query_vectors, vectors, 3))
    assert routing_counts[0][0] >= 8 and routing_counts[0][1] <= len(vectors)


def test_handles_ties_skew_mixed_dimensions_and_large_scores(spark):
    rng = np.random.default_rng(1)
    vectors = {
        key: rng.integers(-3, 4, rng.integers(0, 4)).tolist() for key in range(150)
    }
    vectors |= dict.fromkeys(range(150, 250), [2, 2, 2]) | {
        250: [2**30 + 1, 1],
        251: [2**30 + 1, 2],
        252: [2**30 + 1],
    }
    df = make_vectors_df(spark, vectors.items())
    result_df = knn_join.top_k_join(
        df, df, k=5, pivots=16, tile_queries=40, tile_rows=60
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, vectors, 5
    )


@pytest.mark.parametrize("whole", [True, False])
def test_ignores_invalid_and_duplicate_rows(spark, whole):
    valid_vectors = {1: [0.5, -0.25], 2: [1.0, 0.75], 3: [0.0, 0.0]}
    bad_rows = [
        (2, valid_vectors[2]),
        (2, [0.5, 9.0]),
        (None, [1.0]),
        (4, None),
        (5, [None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    df = make_vectors_df(spark, [*valid_vectors.items(), *bad_rows], "float")
    if whole:
        df = df.withColumn("embedding", knn_join.quantise(F.col("embedding")))
        valid_vectors = {
            key: [math.floor(256 * x) for x in vector]
            for key, vector in valid_vectors.items()
        }
    assert_same_rows(
        knn_join.top_k_join(df, df, k=5),
        brute_force_knn(valid_vectors, valid_vectors, 5),
    )


def test_empty_join_side_returns_no_rows(spark):
    df = make_vectors_df(spark, [(1, [1])])
    assert knn_join.top_k_join(df.limit(0), df, k=1).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    assert knn_join.top_k_join(df, df.limit(0), k=1).isEmpty()
