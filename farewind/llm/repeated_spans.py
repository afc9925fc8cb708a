"""Remove long passages that occur more than once, using a compacted De Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, identified by a 64-bit hash.

1. Identical windows share a minimizer, so only excerpts around repeated minimizers can contain repeated edges.
2. Repeated edges are joined to their predecessors. Two edges that always occur together lie on the same
   non-branching path; the rest are the heads and tails of those paths.
3. A path always occurs in full, so the nth head and nth tail in an excerpt delimit one occurrence (a walk).
4. Each occurrence is verified against the text and counts only if another has the same words, so an edge hash
   collision cannot cause a false removal.
"""

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    when,
)

from farewind.llm.support.arrays import (
    flatten_lists,
    get_list_lengths,
    lengths_to_segment_ids,
)
from farewind.llm.support.bit_filter import BitFilter
from farewind.llm.support.documents import (
    DOC_KEY,
    merge_spans,
    select_texts,
    join_texts_to_findings,
)
from farewind.llm.support.staging import store_result, workspace
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.words import Words
from farewind.operators.joins import lookup_join, disable_broadcast

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, filter_bits: int = 25
) -> DataFrame:
    """Remove repeated passages and return one row per document.

    The output columns are ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the spans) and ``kept_text``.

    Text is split into words on ASCII whitespace. A word is removed if it is part of ``window`` consecutive words that
    also occur elsewhere in the input, including in the same document or a duplicate row. All occurrences are removed.
    Spans are zero-based, end-exclusive word offsets. The remaining words are joined with single spaces, and null text
    is treated as empty.

    A filter of ``2 ** filter_bits`` bits drops interior path edges before a shuffle. It never affects the result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    with workspace(docs.sparkSession) as stage:
        candidates = _filter_repeated_spans(
            stage(_find_minimizer_runs(docs, window)), "minimizer"
        )
        excerpts = _extract_excerpts(
            join_texts_to_findings(
                docs, disable_broadcast(stage(merge_spans(candidates, DOC_KEY)))
            )
        )
        excerpts = stage(excerpts.withColumn("excerpt", monotonically_increasing_id()))
        endpoints = stage(
            _find_path_endpoints(
                stage(_find_repeated_edges(_extract_edges(excerpts, window)))
            )
        )
        walks = stage(
            _build_walks(
                _extract_edges(
                    excerpts, window, BitFilter.of(endpoints, "edge", filter_bits)
                ),
                endpoints,
            )
        )
        verified_spans = _filter_repeated_spans(
            stage(_walks_to_spans(excerpts.join(walks, "excerpt"), window)), "digest"
        )
        repeated_spans = store_result(merge_spans(verified_spans, DOC_KEY))
    return _remove_spans(
        join_texts_to_findings(docs, disable_broadcast(repeated_spans), "left")
    )


def _filter_repeated_spans(spans: DataFrame, key_col: str) -> DataFrame:
    """Keep spans whose ``key_col`` value occurs at least twice, weighting each row by ``times``."""
    repeated_keys = (
        spans.groupBy(key_col)
        .agg(F.sum("times").alias("seen"))
        .filter("seen > 1")
        .select(key_col)
    )
    return lookup_join(spans, repeated_keys, [key_col]).select(*DOC_KEY, "start", "end")


def _find_minimizer_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return the span of each run of consecutive windows with the same ``minimizer`` (minimum n-gram hash).

    ``times`` is the number of positions at which the run's minimizer was found. It exceeds 1 for nearby repeats.
    """
    ngram_size = ceil(window / 3)

    def find_minimizers(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words.split(batch["text"])
            window_starts = words.gram_starts(window)
            if not len(window_starts):
                continue
            hashes = words.gram_hashes(ngram_size)
            sort_keys = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            positions = (
                _sliding_minimum(sort_keys, window - ngram_size + 1)[window_starts]
                & _POSITION_MASK
            ).view(np.int64)
            change_idx = np.flatnonzero(np.diff(positions, prepend=-1))
            minimizers = hashes[positions[change_idx]].view(np.int64)
            row_idx = words.text_of[window_starts[change_idx]]
            run_starts = np.flatnonzero(
                np.diff(minimizers, prepend=0) | np.diff(row_idx, prepend=-1)
            )
            bounds = np.append(change_idx[run_starts], len(window_starts))
            row_idx = row_idx[run_starts]
            yield {
                **_take_key_columns(batch, row_idx),
                "minimizer": minimizers[run_starts],
                "times": np.diff(run_starts, append=len(change_idx)),
                "start": window_starts[bounds[:-1]] - words.firsts[row_idx],
                "end": window_starts[bounds[1:] - 1] + window - words.firsts[row_idx],
            }

    schema = (
        "doc_id long, text_hash long, minimizer long, times int, start int, end int"
    )
    return map_batches(select_texts(docs), find_minimizers, schema)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_excerpts(candidates: DataFrame) -> DataFrame:
    """Extract the ``text`` of each span along with its word ``offset`` in the document."""

    def slice_excerpts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words.split(batch["text"])
            spans = batch["spans"]
            row_idx = lengths_to_segment_ids(get_list_lengths(spans))
            starts = flatten_lists(spans, "start")
            ends = flatten_lists(spans, "end")
            phrases = words.phrases(
                words.firsts[row_idx] + starts, words.firsts[row_idx] + ends
            )
            yield {
                **_take_key_columns(batch, row_idx),
                "offset": starts,
                "text": phrases,
            }

    return map_batches(
        candidates,
        slice_excerpts,
        "doc_id long, text_hash long, offset int, text string",
    )


def _extract_edges(
    excerpts: DataFrame, window: int, edge_filter: BitFilter | None = None
) -> DataFrame:
    """Return one row per ``edge`` occurrence, limited to edges that pass ``edge_filter`` if one is given.

    ``before`` is the preceding edge in the excerpt, or 0 for the first edge.
    """

    def emit_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words.split(batch["text"])
            starts = words.gram_starts(window)
            edges = words.gram_hashes(window)[starts].view(np.int64)
            row_idx = words.text_of[starts]
            positions = starts - words.firsts[row_idx]
            prev_edges = np.where(positions > 0, np.roll(edges, 1), 0)
            keep_idx = edge_filter.passing(edges) if edge_filter else slice(None)
            excerpt_ids = batch["excerpt"].take(row_idx[keep_idx])
            yield {
                "excerpt": excerpt_ids,
                "position": positions[keep_idx],
                "edge": edges[keep_idx],
                "before": prev_edges[keep_idx],
            }

    schema = "excerpt long, position int, edge long, before long"
    return map_batches(excerpts.select("excerpt", "text"), emit_edges, schema)


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return repeated edges with their count (``times``) and unique predecessor (``before``), if they have one."""
    predecessor = when(
        F.min("before") == F.max("before"), nullif(F.min("before"), lit(0))
    )
    return (
        edges.groupBy("edge")
        .agg(count("*").alias("times"), predecessor.alias("before"))
        .filter("times > 1")
    )


def _find_path_endpoints(repeated_edges: DataFrame) -> DataFrame:
    """Compact the graph to the first and last ``edge`` of each non-branching path, distinguished by ``is_head``.

    An edge extends a path if it has a unique predecessor with the same occurrence count.
    """
    successors = repeated_edges.dropna().select(
        col("before").alias("edge"), "times", col("edge").alias("successor")
    )
    joined = repeated_edges.select("edge", "times", col("edge").alias("own")).join(
        successors, ["edge", "times"], "full"
    )
    unmatched = joined.filter(col("own").isNull() | col("successor").isNull())
    endpoints = unmatched.select(
        coalesce("own", "successor").alias("edge"), col("own").isNull().alias("is_head")
    )
    return endpoints.union(
        repeated_edges.filter(col("before").isNull()).select("edge", lit(True))
    )


def _build_walks(edges: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Collect the sorted positions of the path ``heads`` and ``tails`` in each excerpt."""
    heads, tails = (
        collect_list(when(col("is_head") == is_head, col("position")))
        for is_head in (True, False)
    )
    by_excerpt = edges.join(endpoints, "edge").groupBy("excerpt")
    return by_excerpt.agg(
        sort_array(heads).alias("heads"), sort_array(tails).alias("tails")
    )


def _walks_to_spans(walks: DataFrame, window: int) -> DataFrame:
    """Convert each path occurrence to a document span with a ``digest`` of its actual text."""

    def digest_walks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words, row_idx = Words.split(batch["text"]), lengths_to_segment_ids(
                get_list_lengths(batch["heads"])
            )
            starts, ends = (
                flatten_lists(batch["heads"]),
                flatten_lists(batch["tails"]) + window,
            )
            content = memoryview(words.content)
            byte_ranges = zip(
                *(
                    words.starts[words.firsts[row_idx] + bound].tolist()
                    for bound in (starts, ends)
                )
            )
            digests = [
                sha256(content[start:end]).digest()[:16] for start, end in byte_ranges
            ]
            offsets = batch["offset"].to_numpy()[row_idx]
            yield {
                **_take_key_columns(batch, row_idx),
                "start": offsets + starts,
                "end": offsets + ends,
                "digest": digests,
            }

    schema = "doc_id long, text_hash long, start int, end int, digest binary"
    return map_batches(walks, digest_walks, schema).withColumn("times", lit(1))


def _remove_spans(texts: DataFrame) -> DataFrame:
    def drop_span_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = Words.split(batch["text"])
            spans = batch["spans"]
            doc_offsets = words.firsts[lengths_to_segment_ids(get_list_lengths(spans))]
            deltas = np.zeros(len(words.starts), np.int8)
            deltas[doc_offsets + flatten_lists(spans, "start")] += 1
            deltas[doc_offsets + flatten_lists(spans, "end")] -= 1
            kept_words = words.filter(np.cumsum(deltas[:-1]) == 0)
            yield {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_words.counts,
                "removed": spans,
                "kept_text": kept_words.phrases(
                    kept_words.firsts[:-1], kept_words.firsts[1:]
                ),
            }

    spans = coalesce(col("spans").cast(_SPANS_TYPE), array()).alias("spans")
    schema = f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, kept_text string"
    return map_batches(texts.select("doc_id", "text", spans), drop_span_words, schema)


def _take_key_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_idx) for name in DOC_KEY}
