"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from coopscope.frames import create_local_df
from coopscope.llm.norm_buckets import Vectors, bucket_by_norm, candidate_mask
from coopscope.llm.queries import nearest_embeddings
from coopscope.llm.queries_sql import NEAREST_EMBEDDINGS
from coopscope.llm.top_k import quantize, top_inner_products
from tests.helpers import assert_same_rows, make_distributed_df
from tests.llm.corpus import run_corpus_sql

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    def drop_null_rows(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    def clamped_dot(left: list[int], right: list[int]) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in drop_null_rows(queries):
        ranked = sorted(
            (-clamped_dot(query, item), item_id)
            for item_id, item in drop_null_rows(items)
            if item_id != query_id
        )
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(ranked[:k], start=1)
        ]
    return results


@pytest.mark.parametrize("task_rows", [16_384, 40])
def test_top_k_matches_brute_force(spark, task_rows):
    rng = np.random.default_rng(1)
    random_vectors = (
        (rng.normal(size=(900, 4)) * rng.lognormal(3, 1, (900, 1))).astype(int).tolist()
    )
    edge_cases = [
        None,
        [1, None],
        [],
        [0, 0, 0, 0],
        [5],
        [-3, -3, -3, -3, 900],
        [2**31, 1],
        [2**31, 2],
        [-(2**62), 0, 7],
    ]
    vectors = [*edge_cases, *[[90, 90, 90, 90]] * 300, *random_vectors]
    items = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, [9, 9]),
        *[(5000, [999, 0])] * 2,
    ]
    queries = items[:12] + items[400:460]
    input_dfs = (
        make_distributed_df(spark, rows, SCHEMA) for rows in (queries * 2, items)
    )
    result_df = top_inner_products(*input_dfs, 5, task_rows=task_rows)
    assert_same_rows(result_df, reference_top_k(queries, items, 5))


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-2]), (3, [-2])]])
def test_fewer_items_than_k(spark, rows):
    vectors_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "'mine' AS length"
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5), reference_top_k(rows, rows, 5)
    )


def test_queries_with_same_id_share_one_ranking(spark):
    queries_df = create_local_df(spark, [(0, [1, 0]), (0, [0, 1])], SCHEMA)
    items_df = create_local_df(
        spark, [(1, [9, 1]), (2, [2, 8]), (3, [7, 7]), (4, [0, 0])], SCHEMA
    )
    result_df = top_inner_products(queries_df, items_df, 4, task_rows=2)
    assert_same_rows(
        result_df, [(0, 1, 1, 9), (0, 2, 2, 8), (0, 3, 3, 7), (0, 4, 3, 7)]
    )


def test_coordinate_pruning_is_effective_for_similar_norms():
    vectors = np.random.default_rng(1).normal(size=(1_000, 6))
    vectors = (1_000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        int
    )
    (bucket,) = bucket_by_norm(
        Vectors(np.arange(len(vectors)), vectors, np.linalg.norm(vectors, axis=1))
    )
    mask = candidate_mask(bucket[:50], np.full(50, 950_000), bucket)
    assert mask[bucket.rows[:50] @ bucket.rows.T >= 950_000].all()
    assert mask.mean() < 0.1


def test_quantize_handles_edge_case_values(spark):
    df = create_local_df(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "v array<float>",
    )
    assert df.select(quantize("v", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    assert_same_rows(
        nearest_embeddings(spark, sample_dir),
        run_corpus_sql(sample_dir, NEAREST_EMBEDDINGS),
    )
