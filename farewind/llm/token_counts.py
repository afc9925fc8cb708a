"""Count SentencePiece tokens with a deterministic transducer, without materializing the tokens.

Each transition consumes one character and emits the number of tokens it finalizes. Texts are split into chunks that
are processed in parallel. Each chunk yields a map from its possible entry states to an exit state and a token count,
and a parallel prefix scan composes these maps. One very long text therefore takes no more steps than many short ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from farewind.llm.piece_model import PieceModel, compile_model
from farewind.llm.support.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from farewind.llm.support.documents import select_texts
from farewind.llm.support.tasks import Batches, Columns, map_batches
from farewind.llm.support.vocabulary import read_tokenizer
from farewind.llm.support.worker_memory import kept_while_used

# Prime, so that chunk boundaries cover every phase of a long single-character run within a few iterations.
_CHUNK_CHARS = 127
_WARM_UP_CHARS = 12
# The transducer is reset between batches once its transition table exceeds this size.
_MAX_TABLE_BYTES = 96 << 20

_START, _PADDING, _COUNT_BITS = 0, 0, 8

# The prefix of an incomplete token, and a bitmask of the pieces with that prefix that are still candidates.
Hypothesis = tuple[str, int]
# Active hypothesis ids, each with its count of preceding tokens not yet emitted. The last has an empty prefix.
State = tuple[tuple[int, int], ...]


def count_tokens(
    docs_df: DataFrame, model_file: str, folder: str | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and their names are treated as ordinary text in the input. Both counts are 0
    for a null or empty text. No shuffle is required.
    """
    model = compile_model(read_tokenizer(model_file, folder))
    if not model.is_bpe:
        raise ValueError(
            "only a BPE model has a deterministic transducer; encode_pieces also counts unigram tokens"
        )
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def count_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            texts = batch["text"]
            counts = _build_transducer(broadcast_model.value).count(texts)
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts),
                "n_tokens": counts,
            }

    return map_batches(
        select_texts(docs_df).drop("text_hash"),
        count_batches,
        "doc_id long, n_bytes long, n_tokens long",
    )


class CountingTransducer:
    """A lazy subset construction over tokenization hypotheses, with each transition computed on first use."""

    def __init__(self, model: PieceModel):
        self._model = model
        # Characters that appear in no multi-character piece differ only in their token count, so that count (1 to 4)
        # is their symbol. Every other character is assigned its own symbol when first seen.
        self._characters = [""] * 5
        self._symbol_of = np.repeat(
            np.arange(1, 5, dtype=np.int32),
            np.diff([0, 0x80, 0x800, 0x10000, 0x110000]),
        )
        self._symbol_of[[ord(piece) for piece in model.pieces if len(piece) == 1]] = 1
        self._symbol_of[
            [
                ord(char)
                for char in set(
                    "".join(piece for piece in model.pieces if len(piece) > 1)
                )
            ]
        ] = -1
        self._reset()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._arcs.nbytes > _MAX_TABLE_BYTES:
            self._reset()
        chunks, positions = self._cut(self._model.normalise(texts))
        entries, exits, emitted = self._state_maps(chunks, positions)
        entry_idx, prefix_counts = _prefix_scan(entries, exits, emitted, positions)
        last_chunks = np.flatnonzero(np.append(positions[1:], 0) == 0)
        pending_counts = [
            self._states[state][-1][1]
            for state in exits[entry_idx[last_chunks]].tolist()
        ]
        return (
            prefix_counts[last_chunks]
            + emitted[entry_idx[last_chunks]]
            + pending_counts
        )

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks of symbols, one per row, and return them with each chunk's position in its text."""
        code_points = np.frombuffer(
            to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        symbols = self._symbol_of.take(code_points)
        if unseen := np.unique(code_points[symbols < 0]).tolist():
            self._symbol_of[unseen] = len(self._characters) + np.arange(len(unseen))
            self._characters += map(chr, unseen)
            self._arcs = np.pad(
                self._arcs, ((0, 0), (0, len(unseen))), constant_values=-1
            )
            symbols = self._symbol_of.take(code_points)
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        chunk_counts = np.diff(offsets) // _CHUNK_CHARS + 1
        text_idx = lengths_to_segment_ids(chunk_counts)
        positions = concat_ranges(0, chunk_counts)
        starts = offsets[text_idx] + positions * _CHUNK_CHARS
        chunks = sliding_window_view(np.pad(symbols, (0, _CHUNK_CHARS)), _CHUNK_CHARS)[
            starts
        ]
        chunks[np.arange(_CHUNK_CHARS) >= (offsets[text_idx + 1] - starts)[:, None]] = (
            _PADDING
        )
        return chunks, positions

    def _state_maps(self, chunks: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the sorted entry keys ``chunk << 32 | state``, with the exit state and emitted token count for each.

        A chunk's first entry state is guessed from the preceding characters. Exit states are then added as entries
        of the next chunk until a fixed point is reached, so the maps contain the correct path even if a guess is wrong.
        """
        guesses, _ = self._run(
            np.roll(chunks[:, -_WARM_UP_CHARS:], 1, axis=0),
            np.full(len(chunks), _START),
        )
        pending = np.arange(len(chunks)) << 32 | np.where(
            positions == 0, _START, guesses
        )
        has_next = np.append(positions[1:], 0) > 0
        visited = set()
        maps = []
        while len(pending):
            chunk_idx = pending >> 32
            exits, emitted = self._run(chunks[chunk_idx], pending & 0xFFFFFFFF)
            maps.append(np.stack([pending, exits, emitted]))
            visited.update(pending.tolist())
            pending = np.fromiter(
                set(((chunk_idx + 1) << 32 | exits)[has_next[chunk_idx]].tolist())
                - visited,
                np.int64,
            )
        maps = np.concatenate(maps, axis=1)
        return maps[:, np.argsort(maps[0])]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states, emitted = states.astype(np.int32), np.zeros(len(states), np.int32)
        for symbols in np.ascontiguousarray(chunks.T):
            cells = states * len(self._characters) + symbols
            arcs = self._arcs.take(cells)
            if arcs.min() < 0:
                for cell in np.unique(cells[arcs < 0]).tolist():
                    self._add_arc(*divmod(cell, len(self._characters)))
                arcs = self._arcs.take(cells)
            states = arcs >> _COUNT_BITS
            emitted += arcs & (1 << _COUNT_BITS) - 1
        return states, emitted

    def _add_arc(self, source: int, symbol: int) -> None:
        state = self._states[source]
        if char := self._characters[symbol]:
            state = self._read(state, char)
        elif symbol != _PADDING:
            state = ((_START, state[-1][1] + symbol),)
        emitted = min(token_count for _, token_count in state)
        state = tuple(
            (hypothesis_id, token_count - emitted)
            for hypothesis_id, token_count in state
        )
        target = _get_or_assign_id(state, self._states, self._state_numbers)
        if target == len(self._arcs):
            self._arcs = np.pad(
                self._arcs, ((0, target // 2), (0, 0)), constant_values=-1
            )
        self._arcs[source, symbol] = target << _COUNT_BITS | emitted

    def _read(self, state: State, char: str) -> State:
        """Extend each hypothesis by ``char``. Exactly one completes a token, as the text so far has one encoding."""
        prefixes = self._model.prefixes
        active = []
        completed = []
        for hypothesis_id, token_count in state:
            prefix, piece_mask = self._readings[hypothesis_id]
            if (extended := prefix + char) not in prefixes:
                continue
            start, end = prefixes[extended]
            piece_mask = (
                piece_mask >> start - prefixes[prefix][0] & (1 << end - start) - 1
            )
            if piece_mask & 1 and self._model.pieces[start] == extended:
                completed.append((self._reading_after(start), token_count + 1))
                piece_mask -= 1
            if piece_mask:
                active.append(
                    (
                        _get_or_assign_id(
                            (extended, piece_mask),
                            self._readings,
                            self._reading_numbers,
                        ),
                        token_count,
                    )
                )
        return (*active, *completed)

    def _reading_after(self, piece: int) -> int:
        if piece not in self._after:
            successor_mask = int.from_bytes(self._model.followers(piece), "little")
            self._after[piece] = _get_or_assign_id(
                ("", successor_mask), self._readings, self._reading_numbers
            )
        return self._after[piece]

    def _reset(self) -> None:
        self._readings: list[Hypothesis] = [("", (1 << len(self._model.pieces)) - 1)]
        self._states: list[State] = [((_START, 0),)]
        self._reading_numbers, self._state_numbers = {self._readings[0]: _START}, {
            self._states[0]: _START
        }
        self._after: dict[int, int] = {}
        self._arcs = np.full((1024, len(self._characters)), -1, np.int32)


@kept_while_used
def _build_transducer(model: PieceModel) -> CountingTransducer:
    return CountingTransducer(model)


def _get_or_assign_id(item: tuple, items: list, id_by_item: dict) -> int:
    item_id = id_by_item.setdefault(item, len(items))
    if item_id == len(items):
        items.append(item)
    return item_id


def _prefix_scan(
    entries: np.ndarray, exits: np.ndarray, emitted: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each chunk's actual entry and the number of tokens its text emits before that chunk.

    ``next_entry`` and ``stride_counts`` represent the composition of ``stride`` consecutive maps. Each iteration
    applies it to the resolved chunks, doubling their number, and then composes it with itself (pointer jumping).
    """
    next_entry = np.searchsorted(entries, ((entries >> 32) + 1) << 32 | exits).clip(
        max=len(entries) - 1
    )
    entry_idx = np.searchsorted(entries, np.arange(len(positions)) << 32)
    prefix_counts = np.zeros(len(positions), np.int64)
    stride, stride_counts = 1, emitted
    while stride <= positions.max():
        targets = np.flatnonzero((positions >= stride) & (positions < 2 * stride))
        sources = entry_idx[targets - stride]
        entry_idx[targets], prefix_counts[targets] = (
            next_entry[sources],
            prefix_counts[targets - stride] + stride_counts[sources],
        )
        stride = 2 * stride
        stride_counts = stride_counts + stride_counts[next_entry]
        next_entry = next_entry[next_entry]
    return entry_idx, prefix_counts
