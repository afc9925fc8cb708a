"""Span deduplication removes exactly the words covered by a repeated n-gram."""

import random
from collections import Counter

import pytest

from farewind.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal


def expected_deduplicated_texts(texts: list[str], window: int) -> list[str]:
    tokenized = [text.split() for text in texts]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized
        for i in range(len(words) - window + 1)
    )
    deduplicated = []
    for words in tokenized:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        deduplicated.append(
            " ".join(word for i, word in enumerate(words) if i not in removed)
        )
    return deduplicated


def test_removes_all_occurrences_without_rescanning_remaining_text(spark):
    texts = [
        "p a b c q r",
        "a\tb\n c",
        "p q r",
        "x y z - x y z",
        "A b c",
        "k k k k",
        "m m m",
    ]
    cleaned_df = remove_repeated_spans(make_documents(spark, texts), window=3)
    assert_rows_equal(
        cleaned_df.selectExpr(
            "doc_id",
            "n_words",
            "n_removed",
            "removed.start",
            "removed.end",
            "kept_text",
        ),
        [
            (0, 6, 3, [1], [4], "p q r"),
            (1, 3, 3, [0], [3], ""),
            (2, 3, 0, [], [], "p q r"),
            (3, 7, 6, [0, 4], [3, 7], "-"),
            (4, 3, 0, [], [], "A b c"),
            (5, 4, 4, [0], [4], ""),
            (6, 3, 0, [], [], "m m m"),
        ],
    )


@pytest.mark.parametrize(("letters", "window"), [("ab", 14), ("abcdef", 5)])
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, letters, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(60)]
    texts += [" ".join(rng.choices(letters, k=period) * 9) for period in range(1, 8)]
    texts += [
        f"{left[:40]} {right[20:]}" for left, right in zip(texts[:10], texts[10:])
    ]
    expected = expected_deduplicated_texts(texts, window)
    assert 0.1 < sum(map(len, expected)) / sum(map(len, texts)) < 0.9
    assert_rows_equal(
        remove_repeated_spans(make_documents(spark, texts), window).select(
            "doc_id", "kept_text"
        ),
        enumerate(expected),
    )
