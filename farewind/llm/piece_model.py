"""Compile a SentencePiece model file into the lookup tables used to build the counting and encoding transducers.

Byte-pair encoding is defined by a merge loop, but its outputs form a regular language: a sequence of pieces is the
encoding of its text if and only if every adjacent pair, encoded in isolation, yields those same two pieces.
:meth:`PieceModel.followers` computes that relation, so the transducers never run the merge loop on a document.
"""

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farewind.llm.support.arrays import lengths_to_offsets

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_SPACE_MARK = "\u2581"


class PieceModel:
    """A BPE or unigram model with byte fallback and without a character map; others raise ``ValueError``.

    ``pieces`` lists in sorted order the pieces that encoding can yield, with a plain space for the space mark, and
    "piece" numbers refer to that list. ``ids`` and ``costs`` give their token ids and negated scores. ``prefixes`` is
    their trie: the range of pieces that begin with each prefix. ``surfaces`` holds the bytes that each token id spells.
    """

    def __init__(self, content: bytes):
        self.digest = hashlib.sha256(content).digest()
        trainer_spec = _parse_submessage(content, _TRAINER)
        normaliser_spec = _parse_submessage(content, _NORMALISER)
        entries = [
            {_TYPE: _NORMAL, **dict(_iter_proto_fields(entry))}
            for field, entry in _iter_proto_fields(content)
            if field == _PIECES
        ]
        _validate_model(
            trainer_spec,
            normaliser_spec,
            _parse_submessage(content, _DENORMALISER),
            {entry[_TYPE] for entry in entries},
        )
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self.adds_prefix = bool(normaliser_spec.get(_DUMMY_PREFIX, 1))
        self.squeezes_spaces = bool(normaliser_spec.get(_SQUEEZE_SPACES, 1))

        self.surfaces = []
        self.byte_ids = np.zeros(256, np.int32)
        piece_to_id = {}
        piece_to_cost = {}
        for token_id, entry in enumerate(entries):
            text = entry[_TEXT].decode().replace(_SPACE_MARK, " ")
            surface = b""
            if entry[_TYPE] == _NORMAL:
                surface, piece_to_id[text] = text.encode(), token_id
                piece_to_cost[text] = -struct.unpack("<f", entry.get(_SCORE, bytes(4)))[
                    0
                ]
            elif entry[_TYPE] == _BYTE:
                surface = bytes.fromhex(text[3:5])
                self.byte_ids[surface[0]] = token_id
            elif entry[_TYPE] == _UNKNOWN:
                surface = trainer_spec.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
                self.unknown_id = token_id
            self.surfaces.append(surface)
        if not set("".join(piece_to_cost)) <= piece_to_cost.keys():
            raise ValueError("every character of a piece must be a piece itself")

        merge_traces = (
            {piece: _trace_merges(piece, piece_to_cost) for piece in piece_to_cost}
            if self.is_bpe
            else {}
        )
        self.pieces = sorted(
            piece
            for piece in piece_to_cost
            if not self.is_bpe or merge_traces[piece][-1][0] == piece
        )
        self.ids = np.array([piece_to_id[piece] for piece in self.pieces], np.int32)
        self.costs = np.array([piece_to_cost[piece] for piece in self.pieces])
        self.prefixes: dict[str, tuple[int, int]] = {}
        for index, piece in enumerate(self.pieces):
            for prefix in (piece[:length] for length in range(len(piece) + 1)):
                self.prefixes[prefix] = (
                    self.prefixes.get(prefix, (index,))[0],
                    index + 1,
                )
        if self.is_bpe:
            self._index_merges([merge_traces[piece] for piece in self.pieces])

    def __hash__(self) -> int:
        return hash(self.digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModel) and self.digest == other.digest

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the normaliser, which is deterministic and so produces exactly one string per text."""
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.utf8_rtrim(texts, " ") if self.squeezes_spaces else texts

    def followers(self, piece: int) -> np.ndarray:
        """Return a little-endian packed bitmask of the pieces that BPE can emit directly after ``piece``.

        The merges that build ``piece`` are replayed against those of all other pieces at once, ordered by cost and then
        left to right. A piece cannot follow if a merge across the boundary ever precedes the next merge on both sides.
        """
        piece_steps = slice(self._first_step[piece], self._first_step[piece + 1])
        piece_step_costs = self._step_costs[piece_steps]
        boundary_symbols, step_to_row = np.unique(
            self._last_symbols[piece_steps], return_inverse=True
        )
        boundary_costs = np.full(
            (len(boundary_symbols), len(self.pieces)), inf, np.float32
        )
        for row, symbol in enumerate(boundary_symbols):
            merges = slice(*np.searchsorted(self._merges[0], [symbol, symbol + 1]))
            boundary_costs[row, self._merges[1, merges]] = self.costs[
                self._merges[2, merges]
            ]
        first_chars = self._first_symbols[self._first_step[:-1]]
        pending = np.flatnonzero(
            np.isin(
                first_chars,
                first_chars[np.isfinite(boundary_costs).any(axis=0)],
                kind="table",
            )
        )
        can_follow = np.ones(len(self.pieces), bool)
        left_step = np.zeros_like(pending)
        right_step = self._first_step[pending]
        while len(pending):
            left_cost = piece_step_costs[left_step]
            right_cost = self._step_costs[right_step]
            boundary_cost = boundary_costs[
                step_to_row[left_step], self._first_symbols[right_step]
            ]
            is_merged = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            can_follow[pending[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.minimum(left_cost, right_cost) < inf)
            )
            left_step = left_step + (left_cost <= right_cost)
            right_step = right_step + (left_cost > right_cost)
            pending = pending[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return np.packbits(can_follow, bitorder="little")

    def _index_merges(self, merge_traces: list[list[tuple[str, str, float]]]) -> None:
        piece_to_index = {piece: index for index, piece in enumerate(self.pieces)}
        first_symbols, last_symbols, costs = zip(
            *(step for trace in merge_traces for step in trace)
        )
        self._first_step = lengths_to_offsets(
            np.array([len(trace) for trace in merge_traces])
        )
        self._first_symbols = np.array(
            [piece_to_index[symbol] for symbol in first_symbols], np.int32
        )
        self._last_symbols = np.array(
            [piece_to_index[symbol] for symbol in last_symbols], np.int32
        )
        self._step_costs = np.array(costs, np.float32)
        merges = sorted(
            (piece_to_index[piece[:split]], piece_to_index[piece[split:]], index)
            for piece, index in piece_to_index.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_index and piece[split:] in piece_to_index
        )
        self._merges = np.array(merges, np.int64).reshape(-1, 3).T.copy()


@lru_cache(maxsize=2)
def compile_model(content: bytes) -> PieceModel:
    """Compile a serialised model. The result's size depends only on the vocabulary, so it is safe to broadcast."""
    return PieceModel(content)


def _trace_merges(
    piece: str, piece_to_cost: dict[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on ``piece`` in isolation and return the first symbol, last symbol and next merge cost at each step."""
    symbols, trace = list(piece), []
    while True:
        costs = [
            piece_to_cost.get(left + right, inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        min_cost = min(costs, default=inf)
        trace.append((symbols[0], symbols[-1], min_cost))
        if min_cost == inf:
            return trace
        index = costs.index(min_cost)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _validate_model(
    trainer_spec: dict,
    normaliser_spec: dict,
    denormaliser_spec: dict,
    piece_types: set[int],
) -> None:
    requirements = {
        "the BPE or unigram type": trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        in (_UNIGRAM, _BPE),
        "byte fallback": trainer_spec.get(_BYTE_FALLBACK),
        "no character map": not normaliser_spec.get(_CHARACTER_MAP)
        and not denormaliser_spec.get(_CHARACTER_MAP),
        "space marks in front of words": normaliser_spec.get(_ESCAPE_SPACES, 1)
        and not trainer_spec.get(_SPACE_AS_SUFFIX),
        "no user-defined or unused pieces": piece_types
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must have {' and '.join(unmet)}")


def _parse_submessage(content: bytes, field_number: int) -> dict:
    return dict(
        _iter_proto_fields(
            b"".join(
                value
                for field, value in _iter_proto_fields(content)
                if field == field_number
            )
        )
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message, with varints as ints and other values as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field, message[offset : offset + size]
            offset += size
