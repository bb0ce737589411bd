"""Tests for exact and approximate vector search against brute-force inner product ranking."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_matches_sql, with_clashing_columns
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.definitions import LARGEST_INNER_PRODUCTS_SQL
from tillhouse.llm.exact_search import exact_top_k, quantize
from tillhouse.llm.graph_search import build_graph_index, recall, search_graph_index
from tillhouse.llm.pruned_graph import NO_NODE, GraphSettings, robust_prune

VALID_VECTORS = [
    (1, [1.0, 0.0]),
    (-2, [1.0, 0.0]),
    (3, [1.0, 0.0]),
    (4, [-0.5, 2.0]),
    (5, [3.0]),
]
INVALID_VECTORS = [
    (6, None),
    (7, [None, 1.0]),
    (8, [math.nan, 1.0]),
    (9, [-math.inf, 1.0]),
]
INVALID_VECTORS += [(None, [1.0, 1.0])]
DUPLICATE_ID_VECTORS = [VALID_VECTORS[0], (4, [-0.75, 9.0])]
ZERO_VECTORS = [(10, [0.0, -0.0]), (11, []), (12, [])]


def create_vectors_df(spark, rows, element_type: str = "float"):
    df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return with_clashing_columns(df)


def brute_force_top_k(query_rows, rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


@pytest.mark.parametrize(
    "shard_rows", [200, 10**6], ids=["tree of merges", "several tiles"]
)
def test_exact_search_breaks_ties_by_id(spark, shard_rows):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (5000, 3)).tolist(), -100)
    )
    query_rows = rows[::150]
    input_dfs = (
        create_vectors_df(spark, input_rows, "int") for input_rows in (query_rows, rows)
    )
    results = exact_top_k(*input_dfs, k=70, shard_rows=shard_rows, block_rows=20)
    assert_same_rows(results.collect(), brute_force_top_k(query_rows, rows, 70))


def test_exact_search_handles_edge_case_vectors(spark):
    df = create_vectors_df(
        spark, VALID_VECTORS + INVALID_VECTORS + DUPLICATE_ID_VECTORS + ZERO_VECTORS
    )
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(
            VALID_VECTORS + ZERO_VECTORS, VALID_VECTORS + ZERO_VECTORS, 9
        )
    ]
    assert_same_rows(exact_top_k(df, df, 9).collect(), expected)
    quantized_df = df.withColumn("embedding", quantize("embedding", 4))
    expected_scaled = [(*row[:3], int(16 * row[3])) for row in expected]
    assert_same_rows(
        exact_top_k(quantized_df, quantized_df, 9).collect(), expected_scaled
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2]), (4, [-(2**62), 0])]
    df = create_vectors_df(spark, rows, "long")
    results = exact_top_k(df.where("vec_id = 1"), df, 3).collect()
    assert_same_rows(
        results, [(1, 1, 3, 2**60 + 2), (1, 2, 2, 2**60 + 1), (1, 3, 4, -(2**63))]
    )


def test_quantize_rounds_down_and_clamps_on_overflow(spark):
    quantized_df = create_vectors_df(spark, [(1, [-0.001, 0.999, 1e30])]).select(
        quantize("embedding", 256)
    )
    assert quantized_df.first()[0] == [-1, 255, 2**63 - 1]


def test_exact_search_matches_reference_sql(spark, large_dir):
    results = queries.search_exactly(spark, large_dir)
    assert_matches_sql(results, large_dir, "embeddings", LARGEST_INNER_PRODUCTS_SQL)


@pytest.mark.parametrize(("alpha", "kept"), [(1.0, [1, 3, NO_NODE]), (1.2, [1, 3, 4])])
def test_pruning_drops_occluded_edges_and_higher_alpha_keeps_long_edges(alpha, kept):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0]], np.float32)
    candidates = np.array([[4, 0, NO_NODE, 2, 3, 1]])
    settings = GraphSettings(degree=3, alpha=alpha)
    assert robust_prune(points, np.array([0]), candidates, settings).tolist() == [kept]


def test_graph_search_finds_all_candidates_with_edge_case_vectors(spark):
    df = create_vectors_df(
        spark, VALID_VECTORS + INVALID_VECTORS + DUPLICATE_ID_VECTORS + ZERO_VECTORS
    )
    results = search_graph_index(build_graph_index(df), df, 20)
    assert_same_rows(
        results.collect(), brute_force_top_k(VALID_VECTORS, VALID_VECTORS, 20)
    )


def test_recall_with_varying_norms_dense_cluster_and_duplicates(cluster_like):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(9000, 32)) * rng.lognormal(sigma=0.4, size=(9000, 1))
    points[:3000] = points[0]
    points[3000:4000] = points[3000] + rng.normal(scale=0.01, size=(1000, 32))
    df = create_vectors_df(
        cluster_like, enumerate(rng.permutation(points).tolist())
    ).cache()
    query_df = df.where("vec_id % 30 = 0")
    index = build_graph_index(df, shard_rows=5000)
    num_indexed, max_degree = index.agg(
        F.sum(F.size("vec_ids")), F.max(F.size("neighbours"))
    ).first()
    assert (num_indexed, max_degree) == (9000, GraphSettings().degree + 1)
    assert (
        recall(search_graph_index(index, query_df, 20), exact_top_k(query_df, df, 20))
        >= 0.95
    )


def test_graph_search_on_full_table_has_high_recall_and_exact_scores(spark, large_dir):
    df = queries.read_corpus_table(spark, large_dir, "embeddings")
    approximate = queries.search_graphs(spark, large_dir).toPandas()
    exact = exact_top_k(df.where("vec_id % 20 = 0"), df, 20).toPandas()
    matched = exact.merge(approximate, on=["query_id", "vec_id"])
    assert len(approximate) == len(exact) and len(matched) >= 0.95 * len(exact)
    assert matched["score_x"].to_numpy() == pytest.approx(
        matched["score_y"].to_numpy(), abs=1e-14
    )


def test_empty_inputs_return_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    valid_df = create_vectors_df(spark, VALID_VECTORS)
    for query_df, corpus in ((empty_df, valid_df), (valid_df, empty_df)):
        assert exact_top_k(query_df, corpus, 3).collect() == []
        assert (
            search_graph_index(build_graph_index(corpus), query_df, 3).collect() == []
        )
