"""Select documents that resemble a target sample, by importance resampling with hashed n-gram models.

Two generative bag-of-hashed-n-grams models are fitted: a target model on the documents labelled good and a raw model
on the whole corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the
log weights and taking the top k samples k documents without replacement, in proportion to those weights.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from farewind.llm.support.arrays import mix64
from farewind.llm.support.documents import DOC_KEY, select_texts, anti_join_findings
from farewind.llm.support.running import add_running_totals
from farewind.llm.support.staging import store_result, workspace
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.words import Words
from farewind.operators.joins import lookup_join

# Smoothing pseudocounts per bucket of the target model, scaled proportionally for the raw model, so that a bucket with
# too little target data gets a ratio near 1. Words need a much stronger prior than word shapes because they also
# reflect the language and topic of the few documents that happen to be labelled.
_WORD_PRIOR, _SHAPE_PRIOR = 512, 8
_MAX_SHAPE_LENGTH = 8


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    label: str = "quality",
    buckets: int = 1 << 14,
    max_target_docs: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``log_weight``, 1-based sampling ``rank`` and ``selected`` for each document.

    ``labels`` marks some ids as good (1) or bad (0) in the column ``label``. The target model is fitted on at most
    ``max_target_docs`` good ids, sampled by hash; the raw model is fitted on every document. ``k`` defaults to the
    largest sample size that maximises agreement with the labels, so every text is selected if there are no labels.

    Null labels are ignored, and an id with conflicting labels is treated as bad. A document without words has a null
    weight, ranks last and is never selected. The noise is a hash of the seed, id and text, so sampling is
    deterministic across retries and reruns.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), (col(label).cast("int") > 0).alias("good")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(bool_and("good").alias("good"))
    target_ids = _sample_ids(doc_labels.where("good"), max_target_docs, seed)
    texts = select_texts(docs)
    log_ratios = _compute_log_ratios(
        texts.join(broadcast(target_ids), "doc_id", "left").select("text", "good"),
        buckets,
    )

    with workspace(docs.sparkSession) as stage:
        weighted_docs = lookup_join(
            stage(_compute_log_weights(texts, log_ratios)),
            doc_labels,
            ["doc_id"],
            "left",
        )
        order = [(col("log_weight") + _gumbel_noise(seed)).desc_nulls_last(), *DOC_KEY]
        label_sign = coalesce(2 * col("good").cast("int") - 1, lit(0))
        ranked_docs = store_result(
            add_running_totals(
                weighted_docs, order, {"rank": lit(1), "agreement": label_sign}, stage
            )
        )
    has_weight = col("log_weight").isNotNull()
    if k is None:
        best_cutoff = ranked_docs.where(has_weight & (col("agreement") >= 0)).select(
            F.max(struct("agreement", "rank"))["rank"]
        )
        k = best_cutoff.first()[0] or 0
    return ranked_docs.select(
        *DOC_KEY,
        "log_weight",
        "rank",
        (has_weight & (col("rank") <= k)).alias("selected"),
    )


def filter_by_importance(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the documents selected by :func:`resample_by_importance`, including duplicates of a selected row."""
    by_key = resample_by_importance(docs, labels, **options).groupBy(*DOC_KEY)
    return anti_join_findings(
        docs,
        store_result(
            by_key.agg(bool_or("selected").alias("selected")).where("NOT selected")
        ),
    )


def _sample_ids(ids: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return up to ``sample_size`` ids with the lowest hashes. Only about twice that many are ever shuffled."""
    id_hash = pmod(xxhash64("doc_id", lit(seed)), lit(max(ids.count(), 1)))
    return (
        ids.where(id_hash < 2 * sample_size)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )


def _compute_log_ratios(texts: DataFrame, num_buckets: int) -> np.ndarray:
    """Return the log ratio of target-model to raw-model probability for each bucket."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            text_idx, bucket_idx = _extract_hashed_features(batch["text"], num_buckets)
            is_good = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
            raw_counts += np.bincount(bucket_idx, minlength=num_buckets)
            target_counts += np.bincount(
                bucket_idx[is_good[text_idx]], minlength=num_buckets
            )
        nonzero_buckets = np.flatnonzero(raw_counts)
        yield {
            "bucket": nonzero_buckets,
            "raw": raw_counts[nonzero_buckets],
            "target": target_counts[nonzero_buckets],
        }

    partial_counts = map_batches(
        texts, count_features, "bucket int, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = np.zeros((2, num_buckets))
    (
        raw_counts[totals["bucket"].to_numpy()],
        target_counts[totals["bucket"].to_numpy()],
    ) = (totals["raw"], totals["target"])
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    prior = np.where(
        np.arange(num_buckets) < num_buckets // 2, _WORD_PRIOR, _SHAPE_PRIOR
    )
    return np.log((target_counts + prior) / (expected_counts + prior))


def _compute_log_weights(texts: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            text_idx, bucket_idx = _extract_hashed_features(
                batch["text"], len(log_ratios)
            )
            weights = np.bincount(text_idx, log_ratios[bucket_idx], len(batch)).astype(
                float
            )
            log_weight = pa.array(
                weights, mask=np.bincount(text_idx, minlength=len(batch)) == 0
            )
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "log_weight": log_weight,
            }

    return map_batches(
        texts, score_batches, "doc_id long, text_hash long, log_weight double"
    )


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram, bigram and word-shape trigram.

    Shapes use the upper half of the buckets. A shape encodes a word's length, the classes of its first and last
    characters, and whether the bigram it starts occurred earlier in the text. Shapes capture all-caps text, lists and
    repetition even for words that neither model has seen.
    """
    words = Words.split(texts)
    bigram_starts = words.gram_starts(2)
    trigram_starts = words.gram_starts(3)
    bigram_hashes = words.gram_hashes(2)
    is_repeat = np.zeros(len(bigram_hashes), bool)
    is_repeat[bigram_starts] = (
        pd.Series((bigram_hashes + words.text_of.view(np.uint64))[bigram_starts])
        .duplicated()
        .to_numpy()
    )
    first_class, last_class = (
        _CHARACTER_CLASSES[words.content[offsets]]
        for offsets in (words.starts[:-1], words.starts[1:] - 2)
    )
    shapes = (
        np.minimum(words.lengths, _MAX_SHAPE_LENGTH) << 7
        | first_class << 4
        | last_class << 1
        | is_repeat
    )
    shape_hashes = mix64(
        (
            shapes[trigram_starts] << 32
            | shapes[trigram_starts + 1] << 16
            | shapes[trigram_starts + 2]
        ).view(np.uint64)
    )
    hashes = np.concatenate([words.hashes, bigram_hashes[bigram_starts], shape_hashes])
    text_idx = np.concatenate(
        [words.text_of, words.text_of[bigram_starts], words.text_of[trigram_starts]]
    )
    bucket_idx = (hashes >> np.uint64(33)).view(np.int64) * (num_buckets // 2) >> 31
    bucket_idx[len(bucket_idx) - len(trigram_starts) :] += num_buckets // 2
    return text_idx, bucket_idx


def _classify_character(byte: int) -> int:
    char = bytes([byte])
    return [
        byte >= 128 or char.islower(),
        char.isupper(),
        char.isdigit(),
        char in b".,",
        True,
    ].index(True)


_CHARACTER_CLASSES = np.array([_classify_character(byte) for byte in range(256)])


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))
