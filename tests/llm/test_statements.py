"""Compare each corpus query that has a SQL equivalent with DuckDB's brute-force result."""

import pytest

from farewind.llm import queries
from tests.support import assert_matches_statement

QUERIES_WITH_SQL = [
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_matches_statement(query(spark, corpus), query.__name__, corpus)
