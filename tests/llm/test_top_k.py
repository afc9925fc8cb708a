"""Top-k search stays exact with pruning and blocking."""

import random

import pytest

from farewind.llm.top_k import top_inner_products
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("largest", "rows", "k"),
    [(1, 300, 7), (200, 300, 3), (2**29, 60, 3), (2**40, 60, 4), (5, 3, 5)],
)
def test_blocked_search_matches_brute_force_with_ties_and_large_values(
    spark, largest, rows, k
):
    rng = random.Random(largest)
    vectors = [
        [rng.randint(-largest, largest) // (1 + dim // 16) for dim in range(50)]
        for _ in range(rows)
    ]
    expected = []
    for query_id in range(0, rows, 5):
        scores = [
            sum(x * y for x, y in zip(vectors[query_id], vector)) for vector in vectors
        ]
        scores = [min(max(score, -(2**63)), 2**63 - 1) for score in scores]
        top_ids = sorted(
            set(range(rows)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, vector array<long>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, block_rows=40
    )
    assert_rows_equal(result_df, expected)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
        if operator in get_physical_plan(result_df)
    ]
