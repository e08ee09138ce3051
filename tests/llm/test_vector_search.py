import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from saleslake.llm.vector_search import SegmentIndex, quantize, top_k_inner_products
from tests.comparing import assert_same_rows


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        {name: lit("extra") for name in ("score", "rank", "query_block")}
    )


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("width", "spread"), [(64, 100), (24, 2), (1, 3)])
def test_blockwise_search_matches_brute_force_ranking_with_ties(spark, width, spread):
    rng = np.random.default_rng(1)
    rows = list(enumerate(rng.integers(-spread, spread, (400, width)).tolist()))
    rows += [(1000 + n, rows[0][1]) for n in range(200)]
    result_df = top_k_inner_products(
        vectors(spark, rows[::25]),
        vectors(spark, rows),
        k=5,
        query_block=10,
        candidate_block=150,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::25], rows, 5))


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [4]), (3, []), (4, [2**31, 1])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**40])]
    df = vectors(spark, valid_rows + valid_rows[:1] + invalid_rows)
    assert_same_rows(
        top_k_inner_products(df, df), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert top_k_inner_products(df, df.limit(0)).collect() == []
    assert top_k_inner_products(df.limit(0), df).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_values(spark):
    components = [0.5, -0.001, 0.999, None, math.nan, math.inf, -math.inf, 1e30]
    df = spark.createDataFrame([(components,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [128, -1, 255, *[None] * 5]


def test_bounds_prune_most_candidates():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-60, 60, (100, 64))
    index = SegmentIndex(
        np.arange(2000), centroids.repeat(20, 0) + rng.integers(-3, 3, (2000, 64))
    )
    assert all(
        5 <= len(index.survivors(index, query, 5)) < 100 for query in range(0, 2000, 97)
    )
