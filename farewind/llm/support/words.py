"""Words and word n-grams for a batch of texts, stored as flat arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from farewind.llm.support.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    to_string_array,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed from 0 across the whole batch.

    ``content`` holds each word followed by one space, ``starts`` holds the words' byte offsets into ``content``, and
    ``firsts`` holds the texts' offsets into the word sequence.
    """

    content: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Split texts on runs of the ASCII ``separators``. ``lower`` lowercases A-Z only."""
        table = bytes(_SPACE if byte in separators else byte for byte in range(256))
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
        raw, text_offsets = to_byte_buffer(terminated)
        content = np.frombuffer(
            raw.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        keep_mask = content != _SPACE
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        return cls(
            content[keep_mask],
            lengths_to_offsets(ends - starts + 1),
            np.searchsorted(starts, text_offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.starts) - 1

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        hashes = mix64(
            (chunks[self.starts[:-1]] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])
            + GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        extra_chunks = (
            chunks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(extra_chunks + GOLDEN_GAMMA * byte_offsets.view(np.uint64)),
        )
        return hashes + GOLDEN_GAMMA * self.lengths.view(np.uint64)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - size + 1, 0))

    def gram_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word. Only values at :meth:`gram_starts` are valid."""
        word_hashes = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        hashes, width = word_hashes, 1
        for bit in f"{size:b}"[1:]:
            hashes = mix64(hashes[:-width]) + hashes[width:]
            width = 2 * width
            if bit == "1":
                hashes = mix64(hashes[:-1]) + word_hashes[width:]
                width = width + 1
        return mix64(hashes[:-1])

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each text's distinct shingles of ``size`` words. A shorter text with any words is a single shingle.

        Returns the size of each text's set, the concatenated shingle ids of all sets, and the hash for each id.
        Ids come from exact word comparison and are local to this batch; hashes are stable across batches.
        """
        shingle_counts = np.where(
            self.counts > 0, np.maximum(self.counts - size + 1, 1), 0
        )
        starts = concat_ranges(self.firsts[:-1], shingle_counts)
        text_idx = lengths_to_segment_ids(shingle_counts)
        ends = self.firsts[1:][text_idx]
        sentinel = len(self.lengths)
        word_ids = np.append(
            to_string_array(self.content, self.starts).dictionary_encode().indices,
            sentinel,
        )
        word_hashes = np.append(self.hashes, np.uint64(0))
        shingle_ids = np.zeros(len(starts), np.int64)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(size):
            word_idx = np.where(starts + offset < ends, starts + offset, sentinel)
            shingle_ids = pd.factorize(
                shingle_ids * (sentinel + 1) + word_ids[word_idx]
            )[0]
            hashes = mix64(hashes + word_hashes[word_idx])
        hash_by_id = np.zeros(shingle_ids.max(initial=0) + 1, np.uint64)
        hash_by_id[shingle_ids] = hashes
        distinct_pairs = pd.unique(text_idx * len(hash_by_id) + shingle_ids)
        text_idx, shingle_ids = np.divmod(distinct_pairs, len(hash_by_id))
        return (
            np.bincount(text_idx, minlength=len(self.counts)),
            shingle_ids,
            hash_by_id,
        )

    def phrases(self, word_starts: np.ndarray, word_ends: np.ndarray) -> pa.Array:
        """Return the words in each half-open index range, joined by single spaces."""
        content = self.content.tobytes()
        bounds = zip(self.starts[word_starts].tolist(), self.starts[word_ends].tolist())
        return pa.array(
            [content[start : max(start, end - 1)] for start, end in bounds], pa.string()
        )

    def filter(self, mask: np.ndarray) -> "Words":
        """Return the same texts with only the words selected by ``mask``."""
        spans = self.lengths + 1
        content = self.content[np.repeat(mask, spans)]
        return Words(
            content,
            lengths_to_offsets(spans[mask]),
            lengths_to_offsets(mask)[self.firsts],
        )
