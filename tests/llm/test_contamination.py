"""Tests for detecting benchmark contamination by n-gram overlap."""

import random

import pytest

from farewind.llm.contamination import find_contamination
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal


def test_matches_only_complete_ngrams_in_order(spark):
    items = [("long", "A b, c d e f"), ("short", "x-y"), (None, "é")]
    texts = [
        "b c d e",
        "z A.B C_D z x y",
        "d c b a",
        "a b c",
        "c d e",
        "f y x",
        "É é",
        None,
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        spark.createDataFrame(items, ["item_id", "text"]),
        window=4,
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "spans.start", "item_ids"),
        [
            (0, 4, 4, [0], ["long"]),
            (1, 8, 6, [1, 6], ["long", "short"]),
            (2, 4, 0, [], []),
            (3, 3, 0, [], []),
            (4, 3, 0, [], []),
            (5, 3, 0, [], []),
            (6, 2, 1, [1], []),
            (7, 0, 0, [], []),
        ],
    )


@pytest.mark.parametrize(("changed_words", "filter_bits"), [(0, 6), (1, 24)])
def test_random_texts_match_brute_force_even_with_a_saturated_filter(
    spark, changed_words, filter_bits
):
    rng = random.Random(3)
    texts = [rng.choices("abcd", k=rng.randint(0, 200)) for _ in range(60)]
    items = [rng.choices("abcd", k=size) for size in (4, 5, 6, 7, 20, 30)]
    expected = []
    for doc_id, words in enumerate(texts):
        matched_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            size = min(len(item), 7)
            for ngram in (item[i : i + size] for i in range(len(item) - size + 1)):
                for start in range(len(words) - size + 1):
                    if sum(map(str.__ne__, words[start:], ngram)) <= (
                        changed_words if size >= 6 else 0
                    ):
                        matched_positions.update(range(start, start + size))
                        matched_item_ids.add(item_id)
        expected.append((doc_id, len(matched_positions), sorted(matched_item_ids)))
    benchmark_df = make_documents(spark, [" ".join(item) for item in items]).toDF(
        "item_id", "text"
    )
    result_df = find_contamination(
        make_documents(spark, [" ".join(words) for words in texts]),
        benchmark_df,
        7,
        changed_words,
        filter_bits,
    )
    assert_rows_equal(result_df.select("doc_id", "n_hit", "item_ids"), expected)
