import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm.search import BlockIndex, quantize, top_k
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        {name: F.lit(name) for name in ("score", "rank", "shard", "is_query")}
    )


def reference_top_k(queries, vectors, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in queries:
        dot_products = (
            (sum(map(operator.mul, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in dot_products
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


@pytest.mark.parametrize("largest", [1, 10**6, 10**9, 2**62])
def test_matches_brute_force_with_ties_and_large_values(spark, largest):
    values = np.random.default_rng(0).integers(
        -largest, largest, (300, 6), endpoint=True
    )
    rows = list(zip(range(-50, 250), values.tolist()))
    queries_df = make_vectors_df(spark, rows[::10])
    vectors_df = make_vectors_df(spark, rows)
    neighbors_df = top_k(
        queries_df,
        vectors_df,
        7,
        skip_own_id=True,
        block_rows=4,
        shard_rows=90,
        batch_rows=11,
    )
    assert_same_rows(neighbors_df, reference_top_k(rows[::10], rows, 7))


def test_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 32, axis=0)
    vectors += rng.integers(-3, 3, vectors.shape)
    index = BlockIndex.of(np.arange(len(vectors)), vectors.astype(float), 16)
    ids, _ = index.search(vectors[70].astype(float), 10, None)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[70], kind="stable")[:10].tolist()
    )
    assert index.scored_blocks < 10


def test_edge_case_vectors(spark):
    valid_rows = [(1, [2, 3]), (2, [5]), (3, []), (4, [1, 1, 1])]
    edge_case_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (1, [2, 3]),
        (1, [1, 8]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + edge_case_rows)
    assert_same_rows(
        top_k(vectors_df, vectors_df, skip_own_id=True),
        reference_top_k(valid_rows, valid_rows, 10),
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
        ([],),
    ]
    quantized_df = spark.createDataFrame(rows, "x array<float>").select(
        quantize(F.col("x"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_empty_tables(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [])])
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == []
    )
    assert top_k(single_row_df, single_row_df, skip_own_id=True).collect() == []
