"""Tests for exact top-k inner product search against brute force."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelftrail.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from shelftrail.llm.search import quantize, top_inner_products
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_df


def vectors(spark, records):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, vector array<bigint>", records)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("largest, dimensions", [(1, 3), (50, 16), (2**29, 4)])
def test_results_match_brute_force_across_shards_blocks_and_ties(
    spark, largest, dimensions
):
    embeddings = (
        np.random.default_rng(7)
        .integers(-largest, largest + 1, (400, dimensions))
        .tolist()
    )
    candidates = list(enumerate(embeddings + 200 * embeddings[:1], start=-100))
    queries = candidates[::7]
    search_options = {
        "shard_components": 50 * dimensions,
        "queries_per_block": 16,
        "leaf_size": 4,
    }
    top_k_df = top_inner_products(
        vectors(spark, queries), vectors(spark, candidates), 6, **search_options
    )
    assert_rows_equal(top_k_df, brute_force_top_k(queries, candidates, 6))


def test_bounds_and_shared_score_thresholds_prune_tree():
    rng = np.random.default_rng(8)
    points = np.round(
        rng.normal(0, 100, (20, 8))[rng.integers(0, 20, 4000)]
        + rng.normal(0, 5, (4000, 8))
    )
    ids = np.arange(4000)
    tree = BallTreeNode(np.arange(4000), points, 32)
    cold_search = TopKSearch(
        ids[:100], points[:100], np.full(100, NO_SCORE), 5, skip_own=False
    )
    cold_search.run(tree)
    warm_search = TopKSearch(
        ids[:100], points[:100], cold_search.floors, 5, skip_own=False
    )
    warm_search.run(tree)
    assert (cold_search.scores == -np.sort(-points[:100] @ points.T)[:, :5]).all() and (
        warm_search.ids == cold_search.ids
    ).all()
    assert warm_search.products < cold_search.products < 0.2 * 100 * 4000


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    vectors_df = vectors(
        spark,
        [
            *valid_rows,
            (2, [3]),
            (None, [9, 9]),
            (5, None),
            (6, [1, None]),
            (7, [2**40, 0]),
        ],
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_empty_input_returns_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_inner_products(single_row_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, single_row_df, 3).isEmpty()
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embeddings_df = create_df(
        spark,
        "embedding array<float>",
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
    )
    assert embeddings_df.select(quantize(col("embedding"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
