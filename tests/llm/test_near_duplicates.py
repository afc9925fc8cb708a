"""Tests for sketch accuracy and for exact near-duplicate grouping regardless of block boundaries."""

import random
from itertools import combinations

import numpy as np
import pytest

from farewind.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from farewind.llm.set_sketch import (
    NUM_REGISTERS,
    JointLikelihood,
    band_width,
    compute_set_sketches,
)
from farewind.llm.support.arrays import mix64
from tests.llm.corpus import make_documents, replace_words, generate_text
from tests.support import assert_rows_equal


def compute_sketches(*sets: range) -> np.ndarray:
    elements = np.concatenate([np.array(members, np.uint64) for members in sets])
    return compute_set_sketches(
        mix64(elements), np.array([len(members) for members in sets])
    )


def find_connected_components(texts: list[str]) -> list[int]:
    shingles = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j]):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return groups


def test_union_sketch_is_elementwise_max_of_sketches():
    small, large, union, empty = compute_sketches(
        range(3), range(2, 5000), range(5000), range(0)
    )
    assert np.array_equal(np.maximum(small, large), union)
    assert small.all() and not empty.any()


@pytest.mark.parametrize(
    ("shift", "could_reach"),
    [(0, True), (60, True), (100, True), (500, False), (900, False)],
)
def test_likelihood_estimates_similarity_and_rejects_only_dissimilar_sets(
    shift, could_reach
):
    left, right = compute_sketches(range(900), range(shift, 900 + shift))
    likelihood = JointLikelihood(left, 900, right[None], np.array([900]))
    assert likelihood.estimate()[0] == pytest.approx(
        (900 - shift) / (900 + shift), abs=0.08
    )
    assert likelihood.could_reach(0.8, 1e-6)[0] == could_reach


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85])
def test_band_width_is_largest_within_false_negative_rate(similarity):
    width = band_width(similarity, 1e-6)
    miss_rates = [
        (1 - similarity**size) ** (NUM_REGISTERS // size) for size in (width, width + 1)
    ]
    assert miss_rates[0] <= 1e-6 < miss_rates[1]


def test_groups_skewed_buckets_chains_and_threshold_pairs_exactly_with_small_blocks(
    spark,
):
    rng = random.Random(1)
    template = generate_text(1, 150)
    chain_words = generate_text(2, 600).split()
    base = generate_text(3, 104).split()
    texts = [
        replace_words(template, *rng.sample(range(150), rng.randint(1, 4)), tag=variant)
        for variant in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 480, 10)]
    # The second text shares 80 of the first text's 100 shingles, and the third shares 79.
    texts += [" ".join(base), " ".join(base[:84]), " ".join(base[21:])]
    rng.shuffle(texts)
    expected = find_connected_components(texts)
    assert 5 < len(set(expected)) < 100
    groups = group_near_duplicates(make_documents(spark, texts), block_bytes=20_000)
    expected_rows = [
        (doc_id, group, doc_id == group) for doc_id, group in enumerate(expected)
    ]
    assert_rows_equal(
        groups.select("doc_id", "component_id", "is_first"), expected_rows
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_removes_exact_duplicates(
    spark,
):
    first, second, third, fourth = (generate_text(seed, 200) for seed in range(4))
    unique_rows = [
        (1, first),
        (3, second),
        (3, third),
        (None, fourth),
        (7, None),
        (7, ""),
        (8, None),
    ]
    duplicates = [
        (1, first),
        (2, first),
        (2, first),
        (4, replace_words(second, 77)),
        (None, fourth),
        (None, third),
        (7, None),
    ]
    docs = spark.createDataFrame(
        [(*row, "own", "own") for row in duplicates + unique_rows],
        "doc_id long, text string, is_kept string, text_hash string",
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, "own", "own") for row in unique_rows]
    )
