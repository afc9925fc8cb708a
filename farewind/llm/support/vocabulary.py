"""Load tokenizer files and cache token ids to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farewind.llm.support.arrays import (
    split_offsets_by_weight,
    to_list_array,
    to_string_array,
)

_MAX_WORDS = 600_000
_MAX_BYTES = 32 << 20
_PORTION_BYTES = 64 << 10


def read_tokenizer(name: str, base_dir: str | None = None) -> bytes:
    """Read a tokenizer file. Relative names are resolved against ``base_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(name)
    return (
        path
        if path.is_absolute()
        else Path(base_dir or os.environ["TOKENIZER_DIR"], path)
    ).read_bytes()


class WordCache:
    """A memory-bounded LFU cache of token ids per word. The cache contents never affect the results."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(
        self, content: np.ndarray, text_offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in ``content``. Tokens must not cross ``is_word_start`` boundaries."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, to_string_array(content, word_offsets)]
        ).dictionary_encode()
        self._words, word_indices = (
            dict_array.dictionary,
            dict_array.indices[num_cached:],
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_words, _chunk_words(self._words[num_cached:])),
            ]
        )
        ids_by_word = self._ids.take(word_indices)
        self._count_uses(word_indices.to_numpy())
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _count_uses(self, word_indices: np.ndarray) -> None:
        counts = np.bincount(word_indices, minlength=len(self._words))
        counts[: len(self._uses)] += self._uses
        while (
            len(counts) > _MAX_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_BYTES
        ):
            keep_idx = np.sort(np.argsort(-counts)[: len(counts) * 3 // 4])
            self._words, self._ids, counts = (
                self._words.take(keep_idx),
                self._ids.take(keep_idx),
                counts[keep_idx],
            )
        self._uses = counts


def _chunk_words(words: pa.Array) -> list[pa.Array]:
    offsets = split_offsets_by_weight(
        pc.binary_length(words).to_numpy(), _PORTION_BYTES
    )
    return [words[start:end] for start, end in pairwise(offsets)]
