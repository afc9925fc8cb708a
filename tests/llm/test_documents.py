"""The document anti join is exact at any Bloom filter size and does not shuffle rows that the filter rules out."""

import pytest

from farewind.llm.support.documents import select_texts, anti_join_findings
from tests.support import assert_rows_equal, get_physical_plan, settings

SCHEMA = "doc_id int, text string, word string, bit string"
ROWS = [
    (doc_id, text, "own", "own")
    for doc_id in (None, *range(60))
    for text in (None, "a", "b")
]


@pytest.mark.parametrize("filter_words", [1, 4, 1 << 18])
def test_anti_join_is_exact_with_disabled_saturated_or_sparse_filter(
    spark, filter_words
):
    docs = spark.createDataFrame(2 * ROWS, SCHEMA)
    flagged_rows = ROWS[::4]
    result_df = anti_join_findings(
        docs, select_texts(spark.createDataFrame(flagged_rows, SCHEMA)), filter_words
    )
    assert_rows_equal(result_df, [row for row in 2 * ROWS if row not in flagged_rows])


def test_bloom_filter_is_applied_before_anti_join_shuffle(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    flagged_df = spark.createDataFrame(ROWS[:5], SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(anti_join_findings(docs, select_texts(flagged_df)))
    assert (
        "getbit"
        in plan.partition("LeftAnti")[2].partition("Exchange hashpartitioning")[2]
    )
