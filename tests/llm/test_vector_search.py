"""Tests for the permutation index and MaxScore against brute-force search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hearthbook.llm import maxscore, queries, queries_sql
from hearthbook.llm.permutation_index import InvertedFiles, build_index
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows, create_duckdb_views, values

SMALL_MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 40), st.integers(1, 6)),
    elements=st.integers(-4, 4),
)
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def recall(actual, expected):
    exact = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (score, exact[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in exact
    ]
    assert len(actual) == len(exact)
    assert all(
        score == pytest.approx(true_score, rel=1e-12) for score, true_score in hits
    )
    return len(hits) / len(exact)


def build_postings(matrix):
    rows, terms = np.indices(matrix.shape).reshape(2, -1)
    return maxscore.InvertedIndex(len(matrix), rows, terms, matrix.ravel())


def test_inverted_files_compute_footrule_distance():
    permutations = np.argsort(np.random.default_rng(1).random((30, 40)), axis=1)
    ranks = np.minimum(np.argsort(permutations, axis=1), 15)
    distances = InvertedFiles(permutations[:, :15], 40).footrule_distances(
        permutations[:5, :15]
    )
    assert (distances == np.abs(ranks[:5, None] - ranks).sum(axis=2)).all()


@pytest.mark.parametrize("spread_of_lengths", [0, 0.3])
def test_recall_is_high_with_multiple_shards_and_varying_norms(
    spark, spread_of_lengths
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(9000, 48))
    matrix *= rng.lognormal(0, spread_of_lengths, (9000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = build_index(vectors, shard_vectors=3000).search(
        vectors.filter("vec_id % 100 = 0"), 20, block_queries=50
    )
    assert (
        recall(values(result_df), brute_force_top_k(matrix, range(0, 9000, 100), 20))
        >= 0.9
    )


def test_recall_is_high_with_large_dense_cluster(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(6000, 48))
    matrix[:2000] = matrix[0] + 0.05 * matrix[:2000]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), 20)
    assert (
        recall(values(result_df), brute_force_top_k(matrix, range(0, 6000, 20), 20))
        >= 0.9
    )


def test_approximate_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = (
        create_duckdb_views(data_dir).sql(queries_sql.TOP_INNER_PRODUCTS_SQL).fetchall()
    )
    assert (
        recall(values(queries.approximate_neighbours(spark, data_dir)), expected) >= 0.9
    )


def test_permutation_index_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (4, [3.0]),
        (3, [1.0, 1.0, 9.0]),
        (2, [-1.0, 0.0]),
        (5, [0.0]),
        (6, []),
    ]
    vectors = make_vectors_df(spark, rows + INVALID_VECTORS)
    result_df = build_index(vectors).search(
        vectors.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_rows(result_df, None, (1, 1, 3, 3.0), (1, 2, 4, 3.0), (1, 3, 2, -1.0))


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1000)]
    )
    weights = maxscore.quantize(vectors, 256)
    for result_df in (
        build_index(vectors, shard_vectors=400).search(
            vectors.filter("vec_id = 1"), 3, min_reranked=1
        ),
        maxscore.top_k(weights, weights.filter("vec_id = 1"), 3, shard_postings=1500),
    ):
        assert_rows(result_df, "rank vec_id", (1, 0), (2, 2), (3, 3))


@settings(deadline=None, max_examples=300)
@given(SMALL_MATRICES, st.integers(1, 5))
def test_maxscore_is_exact_with_ties_zeros_and_negative_weights(matrix, k):
    rows, scores = build_postings(matrix).best(
        np.arange(matrix.shape[1]), matrix[-1], k
    )
    expected = np.argsort(-(matrix @ matrix[-1]), kind="stable")[:k]
    assert (rows.tolist(), scores.tolist()) == (
        expected.tolist(),
        (matrix[expected] @ matrix[-1]).tolist(),
    )


def test_maxscore_skips_posting_lists_of_low_weight_terms():
    matrix = np.random.default_rng(3).integers(1, 4, (5000, 6))
    matrix[:, 0] = np.where(np.arange(5000) % 100 == 0, 50, 0)
    postings = build_postings(matrix)
    postings.best(np.arange(6), np.ones(6, np.int64), 5)
    assert postings.traversed == 50


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    matrix = np.random.default_rng(4).normal(size=(400, 8))
    weights = maxscore.quantize(
        make_vectors_df(spark, list(enumerate(matrix.tolist()))), 2
    )
    result_df = maxscore.top_k(
        weights,
        weights.filter("vec_id % 10 = 0"),
        5,
        shard_postings=900,
        block_queries=15,
    )
    assert_rows(
        result_df,
        None,
        *brute_force_top_k(np.floor(2 * matrix).astype(int), range(0, 400, 10), 5)
    )


def test_maxscore_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [-1.0]),
        (4, [0.0, 0.0]),
        (3, []),
        (5, [1e300, 1.0]),
    ]
    weights = maxscore.quantize(make_vectors_df(spark, rows + INVALID_VECTORS), 256)
    result_df = maxscore.top_k(weights, weights.filter("vec_id NOT IN (2, 3, 4)"), 5)
    assert_rows(result_df, None, (1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, -65536))


def test_empty_input_returns_no_hits(spark):
    vectors = make_vectors_df(spark, [])
    weights = maxscore.quantize(vectors, 256)
    assert build_index(vectors).search(vectors, 5).isEmpty()
    assert maxscore.top_k(weights, weights, 5).isEmpty()


def test_exact_top_k_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, corpus_dir), queries_sql.EXACT_TOP_K_SQL, corpus_dir
    )
