"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets, ordered by ascending corpus frequency. A match
must contain one of the first few shingles (the prefix), so only those are joined to the documents. Each joined shingle
determines a candidate position for the window. Candidates are pruned by length and position, then verified word by word.

The corpus is scanned twice and never shuffled. Scan tasks receive only a fixed-size bit filter of the benchmark, so the
benchmark can be of any size. False positives add a few candidate rows but never affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    split,
    when,
    zip_with,
)

from farewind.llm.support.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from farewind.llm.support.bit_filter import BitFilter
from farewind.llm.support.documents import (
    DOC_KEY,
    merge_spans,
    select_texts,
    text_or_empty,
    anti_join_findings,
)
from farewind.llm.support.staging import store_result, workspace
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.words import ASCII_NON_ALPHANUMERIC, Words
from farewind.operators.joins import lookup_join

_SHINGLE_WORDS = 3
_PROBES_TYPE = (
    "array<struct<shingle: long, position: int, context_start: int, context: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    changed_words: int = 0,
    filter_bits: int = 24,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans``, sorted ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item
    (``item_id``, ``text``) is split into sliding windows of ``window`` words; a shorter item forms a single window. A
    word counts as a hit if it lies within a match of a window. Matching is exact by default. ``changed_words`` allows
    that many words to differ, capped per window so that at least one of its shingles stays intact.

    Spans are zero-based, end-exclusive word offsets. A null or empty text or item has no words and matches nothing.
    Items with a null id produce hits but are omitted from ``item_ids``, and duplicate items are listed once. The filter
    has ``2 ** filter_bits`` bits, which should be well above the number of words in the benchmark.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        windows = materialize(_build_benchmark_windows(benchmark, window))
        shingles = materialize(
            _build_window_shingles(windows.select("text").distinct(), changed_words)
        )
        frequencies = _count_corpus_frequencies(
            texts, _ShingleFilter.of(shingles, filter_bits)
        )
        prefixes = materialize(
            _select_prefix_shingles(
                lookup_join(shingles, frequencies, ["shingle"], "left")
            )
        )
        doc_probes = _extract_probes(
            texts, _ShingleFilter.of(prefixes, filter_bits), window
        )
        doc_probes = materialize(
            doc_probes.withColumn("row", monotonically_increasing_id())
        )
        matches = materialize(
            _verify_candidates(
                doc_probes.select("row", "n_words", inline("probes")).join(
                    prefixes, "shingle"
                )
            )
        )

        matched_items = matches.select("row", "text").distinct().join(windows, "text")
        item_ids = matched_items.groupBy("row").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        report = doc_probes.join(merge_spans(matches, ["row"]), "row", "left").join(
            item_ids, "row", "left"
        )
        report = report.withColumns(
            {name: coalesce(name, array()) for name in ("spans", "item_ids")}
        )
        n_hit = aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return store_result(
            report.select(
                *DOC_KEY, "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents for which :func:`find_contamination` reports any hits."""
    return anti_join_findings(
        docs, find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Approximate membership filter for a set of shingles: their widths in words and a bit filter of their hashes."""

    widths: list[int]
    hashes: BitFilter

    @classmethod
    def of(cls, shingles: DataFrame, filter_bits: int) -> "_ShingleFilter":
        widths = shingles.select(collect_set("width")).first()[0] or [_SHINGLE_WORDS]
        return cls(widths, BitFilter.of(shingles, "shingle", filter_bits))

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, hash and width of each shingle that passes the filter, sorted by start index."""
        hits = []
        for width in self.widths:
            hashes = words.gram_hashes(width).view(np.int64)
            starts = self.hashes.passing(hashes)
            starts = starts[
                starts + width
                <= words.firsts[np.searchsorted(words.firsts, starts, "right")]
            ]
            hits.append([starts, hashes[starts], np.full_like(starts, width)])
        hits = np.concatenate(hits, axis=1)
        return tuple(hits[:, np.argsort(hits[0])])


def _split_words(texts: pa.Array) -> Words:
    return Words.split(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split benchmark items into sliding windows and return the distinct (``item_id``, ``text``) pairs."""

    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = _split_words(batch["text"])
            sizes = np.minimum(words.counts, window)
            window_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
            item_idx = lengths_to_segment_ids(window_counts)
            starts = concat_ranges(words.firsts[:-1], window_counts)
            yield {
                "item_id": batch["item_id"].take(item_idx),
                "text": words.phrases(starts, starts + sizes[item_idx]),
            }

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    return map_batches(
        items, generate_windows, f"item_id {items.dtypes[0][1]}, text string"
    ).distinct()


def _build_window_shingles(windows: DataFrame, changed_words: int) -> DataFrame:
    """Return a row per ``shingle`` and ``offset`` with its window's ``text``, ``size`` and ``slack`` (max mismatches)."""

    def generate_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = _split_words(batch["text"])
            widths = np.minimum(words.counts, _SHINGLE_WORDS)
            for width in np.unique(widths).tolist():
                starts = words.gram_starts(width)
                starts = starts[widths[words.text_of[starts]] == width]
                text_idx = words.text_of[starts]
                yield {
                    "text": batch["text"].take(text_idx),
                    "size": words.counts[text_idx],
                    "width": widths[text_idx],
                    "offset": starts - words.firsts[text_idx],
                    "shingle": words.gram_hashes(width)[starts].view(np.int64),
                }

    shingles = map_batches(
        windows,
        generate_shingles,
        "text string, size int, width int, offset int, shingle long",
    )
    return shingles.withColumn(
        "slack", least(lit(changed_words), expr("size div width - 1"))
    )


def _count_corpus_frequencies(
    texts: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingles, counts = np.unique(
                shingle_filter.matches(_split_words(batch["text"]))[1],
                return_counts=True,
            )
            yield {"shingle": shingles, "frequency": counts}

    partial_counts = map_batches(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame) -> DataFrame:
    """Select the rarest shingles of each window, then drop those that never occur in the corpus.

    The prefix has one more shingle than the allowed mismatches can affect, so every match contains at least one.
    """
    rarity_window = Window.partitionBy("text").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.withColumn("rarity", row_number().over(rarity_window))
    return ranked.filter("rarity <= slack * width + 1 AND frequency > 0").drop(
        "rarity", "frequency"
    )


def _extract_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, window: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes``: candidate prefix shingles with the context to verify them."""

    def probe_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = _split_words(batch["text"])
            starts, shingles, widths = shingle_filter.matches(words)
            text_idx = np.searchsorted(words.firsts, starts, "right") - 1
            margins = np.where(widths < _SHINGLE_WORDS, 0, window - widths)
            text_starts = words.firsts[text_idx]
            context_starts = np.maximum(starts - margins, text_starts)
            context_ends = np.minimum(
                starts + widths + margins, words.firsts[text_idx + 1]
            )
            fields = (
                shingles,
                starts - text_starts,
                context_starts - text_starts,
                words.phrases(context_starts, context_ends),
            )
            probes = pa.StructArray.from_arrays(
                fields, ["shingle", "position", "context_start", "context"]
            )
            probes_by_text = to_list_array(
                probes, lengths_to_offsets(np.bincount(text_idx, minlength=len(batch)))
            )
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_words": words.counts,
                "probes": probes_by_text,
            }

    return map_batches(
        texts,
        probe_batches,
        f"doc_id long, text_hash long, n_words long, probes {_PROBES_TYPE}",
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the ``row``, window ``text``, ``start`` and ``end`` of each match."""

    def tokenize(col_name: str) -> Column:
        return split(col_name, " ")

    start = col("position") - col("offset")
    aligned = candidates.withColumns({"start": start, "end": start + col("size")})
    in_bounds = (
        (col("size") <= col("n_words"))
        & (col("start") >= 0)
        & (col("end") <= col("n_words"))
    )
    doc_words = F.slice(
        tokenize("context"), col("start") - col("context_start") + 1, col("size")
    )
    n_mismatches = size(
        array_remove(zip_with(doc_words, tokenize("text"), lambda x, y: x == y), True)
    )
    return aligned.filter(when(in_bounds, n_mismatches <= col("slack"))).select(
        "row", "text", "start", "end"
    )
