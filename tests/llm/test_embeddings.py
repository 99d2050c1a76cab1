"""Tests for embedding deduplication and nearest-neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import collect_and_check_passthrough, make_embeddings_df
from tests.support import collect_sorted_rows
from tidemill.llm.embedding_dedup import IndexSettings, group_similar_vectors
from tidemill.llm.neighbours import SearchSettings, nearest_neighbours
from tidemill.llm.quantizer import Quantizer
from tidemill.llm.vantage_tree import VantageTree

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [1.0, None] * 3,
    [math.nan] * 6,
    [-math.inf] + [1.0] * 5,
    [1.0, 2.0],
    [2.0, 4.1],
]


def test_finds_each_similar_pair_once_across_inverted_lists_and_blocks(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 6))
    loose_clusters = centroids[rng.integers(30, size=450)] + 0.2 * rng.normal(
        size=(450, 6)
    )
    dense_cluster = centroids[0] + 0.03 * rng.normal(size=(120, 6))
    vectors = [
        *loose_clusters.tolist(),
        *(7 * dense_cluster).tolist(),
        *[centroids[1].tolist()] * 40,
        *EDGE_CASE_VECTORS * 4,
    ]
    rows = [
        (3 * i - 50, vector, [0, 0, 0, 1, None][i % 5])
        for i, vector in enumerate(vectors)
    ]
    settings = IndexSettings(sample_rows=80, list_rows=10, subspaces=2, block_rows=25)
    result_df = group_similar_vectors(make_embeddings_df(spark, rows), 0.98, settings)
    assert collect_and_check_passthrough(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == brute_force.find_similar_vectors(rows, 0.98)


def test_quantized_bounds_prune_most_distant_vectors_without_false_negatives():
    vectors = np.random.default_rng(1).normal(size=(1_500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors[:1_000], lists=8, subspaces=8)
    list_ids, codes, errors = quantizer.encode(vectors)
    lower_bounds = (
        quantizer.asymmetric_distances(vectors, 0, codes[list_ids == 0])
        - errors[list_ids == 0, None]
    )
    assert (
        lower_bounds
        <= np.linalg.norm(vectors[list_ids == 0, None] - vectors, axis=2) + 1e-3
    ).all()
    assert (lower_bounds <= 0.2).mean() < 0.01


def test_duplicate_rows_match_each_other(spark):
    rows = [
        (5, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (None, [3e200, 1.0], 2),
        (6, [0.0, 1.0], 2),
    ]
    result_df = group_similar_vectors(
        make_embeddings_df(spark, rows), label_column=None
    )
    actual = collect_and_check_passthrough(
        result_df, "vec_id", "n_links", "component_id", "kept"
    )
    assert actual == [
        (5, 2, 5, False),
        (5, 2, 5, True),
        (6, 0, 6, True),
        (None, 2, 5, False),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        group_similar_vectors(empty_df).collect()
        == nearest_neighbours(empty_df, F.lit(True), 3).collect()
        == []
    )


def test_factor_one_is_exact_across_shards_with_ties(spark):
    rng = np.random.default_rng(2)
    scaled_vectors = rng.normal(size=(300, 6)) * rng.lognormal(size=(300, 1))
    vectors = [
        *scaled_vectors.tolist(),
        *rng.integers(-1, 2, (150, 6)).astype(float).tolist(),
        *[[9.0] * 6] * 60,
    ]
    vectors_by_id = dict(
        zip(rng.permutation(2_000).tolist(), [*vectors, *EDGE_CASE_VECTORS * 5])
    )
    df = make_embeddings_df(
        spark, [(vec_id, vector, None) for vec_id, vector in vectors_by_id.items()]
    )
    settings = SearchSettings(factor=1, shard_rows=200, query_rows=50, leaf_rows=8)
    actual = collect_sorted_rows(
        nearest_neighbours(df, F.col("vec_id") % 4 == 0, 7, settings)
    )
    assert actual == brute_force.find_nearest_neighbours(
        vectors_by_id, range(0, 2_000, 4), 7
    )


def test_returns_all_candidates_including_duplicates_when_fewer_than_k(spark):
    df = make_embeddings_df(spark, [(1, [2.0], 0), (1, [2.0], 0), (None, [-1.0], 0)])
    actual = collect_sorted_rows(nearest_neighbours(df, F.col("vec_id") == 1, 20))
    assert actual == [
        (1, 1, 1, 4.0),
        (1, 1, 1, 4.0),
        (1, 2, None, -2.0),
        (1, 2, None, -2.0),
    ]


@pytest.mark.parametrize("width, most_compared", [(4, 0.5), (64, 1.0)])
def test_larger_factor_prunes_more_and_default_keeps_high_recall(width, most_compared):
    vectors = np.random.default_rng(3).normal(size=(8_200, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, corpus = vectors[:200], vectors[200:]
    ground_truth = {
        (query, row)
        for query, rows in enumerate(np.argsort(-queries @ corpus.T)[:, :20])
        for row in rows
    }
    tree = VantageTree(corpus, SearchSettings.leaf_rows)
    exact, default, aggressive = (
        tree.search(queries, 20, factor) for factor in (1, SearchSettings.factor, 20)
    )
    assert set(zip(exact.queries, exact.rows)) == ground_truth
    assert len(set(zip(default.queries, default.rows)) & ground_truth) >= 0.95 * len(
        ground_truth
    )
    assert (
        aggressive.compared
        < default.compared
        <= exact.compared
        <= most_compared * len(queries) * len(corpus)
    )


@pytest.mark.parametrize("spread, outlier", [(0.0, 100), (1.0, 1)])
def test_recall_stays_high_with_skewed_vector_norms(spread, outlier):
    rng = np.random.default_rng(4)
    queries, corpus = rng.normal(size=(100, 16)), rng.normal(size=(4_000, 16))
    corpus *= rng.lognormal(sigma=spread, size=(len(corpus), 1))
    corpus[0] *= outlier
    ground_truth = {
        (query, row)
        for query, rows in enumerate(np.argsort(-queries @ corpus.T)[:, :20])
        for row in rows
    }
    matches = VantageTree(corpus, SearchSettings.leaf_rows).search(
        queries, 20, SearchSettings.factor
    )
    assert len(set(zip(matches.queries, matches.rows)) & ground_truth) >= 0.95 * len(
        ground_truth
    )
