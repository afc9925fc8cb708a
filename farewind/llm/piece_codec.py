"""SentencePiece encoding as the shortest path through a weighted finite-state transducer, and decoding as its inverse.

The transducer composes the normaliser, the closure of the piece trie with a byte-fallback arc, and a grammar. A
piece's weight is its negated score. The BPE grammar assigns infinite weight to pairs of pieces that merging would
never leave adjacent; the unigram grammar adds no weight. Composing with a text gives an acyclic lattice, in which a
single pass in the tropical semiring finds the shortest path.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farewind.llm.piece_model import PieceModel, compile_model
from farewind.llm.support.arrays import (
    to_byte_buffer,
    get_list_lengths,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from farewind.llm.support.documents import select_texts
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.vocabulary import WordCache, read_tokenizer
from farewind.llm.support.worker_memory import kept_while_used

_SPACE, _CODE_POINTS = ord(" "), 0x110000
_BATCH_BYTES = 4 << 20
# One vectorised step costs about as much as relaxing the arcs of this many lattice segments in a scalar loop.
_MIN_PARTS_PER_STEP = 16
_STRAY_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_file: str, folder: str | None = None
) -> DataFrame:
    """Tokenize each document and return ``doc_id``, token ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` indicates whether decoding reproduces the text. It is false only when normalisation is lossy, for
    example when the text contains the whitespace marker U+2581. No BOS or EOS token is added, and a null or empty
    text has no ids. Does not trigger a shuffle.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        compile_model(read_tokenizer(model_file, folder))
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            transducer = _build_transducer(model.value)
            ids = transducer.encode(batch["text"])
            round_trip = pc.equal(transducer.decode(ids), batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": get_list_lengths(ids),
                "round_trip": round_trip,
            }

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(
        select_texts(docs).drop("text_hash"),
        encode_batches,
        schema,
        batch_bytes=_BATCH_BYTES,
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, folder: str | None = None
) -> DataFrame:
    """Decode the ``ids`` column and return ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Control tokens produce no output, a null or out-of-vocabulary id
    is treated as the unknown token, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = encoded.sparkSession.sparkContext.broadcast(
        compile_model(read_tokenizer(model_file, folder))
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": _build_transducer(model.value).decode(batch["ids"]),
            }

    token_ids = encoded.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return map_batches(
        token_ids, decode_batches, "doc_id long, text string", sized_by="ids"
    )


class PieceTransducer:
    """Array-backed transducer that vectorises composition and shortest-path search over all words in a batch."""

    def __init__(self, model: PieceModel):
        self._model = model
        # Label of the byte-fallback arc, which encodes a character as its bytes. Any piece may follow it.
        self._fallback = len(model.pieces)
        self._weights = np.append(model.costs, 0)
        self._outputs = np.append(model.ids, np.int32(-1))
        prefix_to_state = {prefix: state for state, prefix in enumerate(model.prefixes)}
        self._trie = pd.Index(
            [
                (
                    prefix_to_state[text[:-1]] * _CODE_POINTS + ord(text[-1])
                    if text
                    else -1
                )
                for text in prefix_to_state
            ]
        )
        self._accepts = np.full(len(prefix_to_state), -1, np.int32)
        self._accepts[[prefix_to_state[piece] for piece in model.pieces]] = np.arange(
            len(model.pieces)
        )
        # Grammar row 0 allows every transition. A BPE piece's row is added lazily, when a path first ends in it.
        self._grammar = np.full((256, len(model.pieces) // 8 + 1), 255, np.uint8)
        self._grammar_row = np.append(
            np.full(len(model.pieces), -1 if model.is_bpe else 0), 0
        )
        self._splits_at_spaces = not any(
            " " in piece.lstrip(" ") for piece in model.pieces
        )
        self._words = WordCache(self._encode_words)
        self._surfaces = pa.array(
            model.surfaces + _get_initial_surfaces(model), pa.binary()
        )
        self._is_visible = pc.binary_length(self._surfaces).to_numpy() > 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. If no piece crosses a word boundary, each distinct word is encoded once."""
        buffer, offsets = to_byte_buffer(self._model.normalise(texts))
        is_space = (buffer == _SPACE) & self._splits_at_spaces
        return self._words.encode(buffer, offsets, is_space & ~np.roll(is_space, 1))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. The inverse transducer is deterministic, with a start and a main state."""
        vocab_size = len(self._model.surfaces)
        offsets = lengths_to_offsets(get_list_lengths(ids))
        arcs = ids.flatten().fill_null(-1).to_numpy()
        arcs = np.where((arcs >= 0) & (arcs < vocab_size), arcs, self._model.unknown_id)
        visible = np.flatnonzero(
            self._is_visible[arcs + vocab_size * self._model.squeezes_spaces]
        )
        first_visible = np.append(visible, len(arcs))[
            np.searchsorted(visible, offsets[:-1])
        ]
        arcs[
            concat_ranges(
                offsets[:-1], np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
            )
        ] += vocab_size
        decoded_bytes = pc.binary_join(
            to_list_array(self._surfaces.take(arcs), offsets), b""
        )
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array(
                [_STRAY_BYTE.sub("\ufffd", text) for text in texts], pa.string()
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        buffer, _ = to_byte_buffer(words)
        chars = np.frombuffer(buffer.tobytes().decode().encode("utf-32-le"), np.int32)
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        labels = self._shortest_paths(len(chars), *self._compose(chars, offsets))
        is_fallback = labels == self._fallback
        utf8_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], chars, "right")
        token_counts = np.where(is_fallback, utf8_widths, labels >= 0)
        ids = np.repeat(self._outputs[labels], token_counts)
        ids[ids < 0] = self._model.byte_ids[buffer[np.repeat(is_fallback, utf8_widths)]]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])

    def _compose(self, chars: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Build the lattice for the words and return each arc's start position, inclusive end position and label."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(chars), dtype=np.int32)
        states = np.zeros(len(chars), np.int64)
        arcs = []
        for step in count():
            states = self._trie.get_indexer(
                states * _CODE_POINTS + chars[starts + step]
            )
            labels = np.where(
                states >= 0, self._accepts[states], -1 if step else self._fallback
            )
            accepted = np.flatnonzero(labels >= 0)
            arcs.append((starts[accepted], starts[accepted] + step, labels[accepted]))
            active = np.flatnonzero(
                (states >= 0) & (starts + step + 1 < word_ends[starts])
            )
            if not len(active):
                break
            starts, states = starts[active], states[active]
        return [np.concatenate(column) for column in zip(*arcs)]

    def _shortest_paths(
        self,
        size: int,
        arc_starts: np.ndarray,
        arc_ends: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return, for each character, the label of the shortest-path arc that ends there, or -1 if there is none.

        The lattice splits into segments at boundaries that no arc spans, and step n relaxes the arcs that start at the
        nth character of every segment. One state per character is enough: under BPE only one path to it has a finite
        weight, and unigram weights do not depend on the previous piece. The last few long segments are finished in a
        scalar loop.
        """
        max_ends = np.zeros(size, np.int32)
        np.maximum.at(max_ends, arc_starts, arc_ends)
        segment_ends = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(size)
        )
        depths = concat_ranges(0, np.diff(segment_ends, prepend=-1))
        arc_depths = depths[arc_starts].astype(np.min_scalar_type(depths.max()))
        order = np.argsort(arc_depths, kind="stable")
        arc_starts = arc_starts[order]
        arc_ends = arc_ends[order]
        labels = labels[order]

        distances = np.full(size, np.inf)
        best_arcs = np.zeros(size, np.int64)
        vectorised_steps = max(
            np.count_nonzero(np.bincount(depths) >= _MIN_PARTS_PER_STEP), 1
        )
        bounds = lengths_to_offsets(np.bincount(arc_depths)[:vectorised_steps]).tolist()
        for low, high in pairwise(bounds):
            sources = arc_starts[low:high] - 1
            targets = arc_ends[low:high]
            new_distances = self._weights[labels[low:high]]
            if low:
                new_distances += distances[sources] + self._grammar_weights(
                    labels[best_arcs[sources]], labels[low:high]
                )
            improved = np.flatnonzero(new_distances < distances[targets])
            distances[targets[improved]], best_arcs[targets[improved]] = (
                new_distances[improved],
                low + improved,
            )
        self._relax_singly(
            bounds[-1],
            *map(memoryview, (arc_starts, arc_ends, labels, distances, best_arcs))
        )

        path, positions = np.full(size, -1), segment_ends
        while len(positions):
            path[positions], starts = (
                labels[best_arcs[positions]],
                arc_starts[best_arcs[positions]],
            )
            positions = starts[depths[starts] > 0] - 1
        return path

    def _relax_singly(
        self,
        first_arc: int,
        arc_starts: memoryview,
        arc_ends: memoryview,
        labels: memoryview,
        distances: memoryview,
        best_arcs: memoryview,
    ) -> None:
        """Relax arcs sequentially from ``first_arc``, updating ``distances`` and ``best_arcs`` in place."""

        @cache
        def get_follower_mask(piece: int) -> bytes:
            (row,) = self._grammar_rows(np.array([piece]))
            return self._grammar[row].tobytes()

        weights = memoryview(self._weights)
        for arc in range(first_arc, len(labels)):
            source = arc_starts[arc] - 1
            target = arc_ends[arc]
            label = labels[arc]
            new_distance = distances[source] + weights[label]
            if (
                new_distance < distances[target]
                and get_follower_mask(labels[best_arcs[source]])[label >> 3]
                >> (label & 7)
                & 1
            ):
                distances[target], best_arcs[target] = new_distance, arc

    def _grammar_weights(self, previous: np.ndarray, labels: np.ndarray) -> np.ndarray:
        rows = self._grammar_rows(previous)
        return np.where(self._grammar[rows, labels >> 3] >> (labels & 7) & 1, 0, np.inf)

    def _grammar_rows(self, previous: np.ndarray) -> np.ndarray:
        rows = self._grammar_row[previous]
        if rows.min() < 0:
            for row, piece in enumerate(
                np.unique(previous[rows < 0]), self._grammar_row.max() + 1
            ):
                if row == len(self._grammar):
                    self._grammar = np.pad(
                        self._grammar, ((0, row // 2), (0, 0)), constant_values=255
                    )
                follower_mask = self._model.followers(piece)
                self._grammar[row, : len(follower_mask)], self._grammar_row[piece] = (
                    follower_mask,
                    row,
                )
            rows = self._grammar_row[previous]
        return rows


@kept_while_used
def _build_transducer(model: PieceModel) -> PieceTransducer:
    return PieceTransducer(model)


def _get_initial_surfaces(model: PieceModel) -> list[bytes]:
    """Return each token's surface form at the start of a text, where the normaliser's dummy prefix is stripped."""
    verbatim_ids = {model.unknown_id, *model.byte_ids.tolist()}
    prefix = b" " if model.adds_prefix or model.squeezes_spaces else b""
    return [
        surface if token_id in verbatim_ids else surface.removeprefix(prefix)
        for token_id, surface in enumerate(model.surfaces)
    ]
