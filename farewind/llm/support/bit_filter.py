"""A fixed-size, single-hash Bloom filter that lets tasks drop non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright


@dataclass(frozen=True)
class BitFilter:
    """A bitmap indexed by the low bits of each hash. It has no false negatives; false positives grow as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str, size_bits: int) -> "BitFilter":
        """Build a filter of ``2 ** size_bits`` bits from the 64-bit hashes in ``hash_col``, regardless of row count."""
        bitmap = np.zeros(max(2**size_bits // 64, 1), "<i8")
        word_idx = shiftright(hash_col, 6).bitwiseAND(len(bitmap) - 1).alias("word")
        nonzero_words = (
            df.groupBy(word_idx)
            .agg(expr(f"bit_or(shiftleft(1L, int({hash_col} & 63))) AS bits"))
            .toArrow()
        )
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"]
        return cls(bitmap.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed 64-bit ``hashes`` that may be in the filter."""
        byte_idx = (hashes >> 3) & (len(self.bits) - 1)
        bit_idx = hashes.astype(np.uint8) & 7
        return np.flatnonzero((self.bits.take(byte_idx) >> bit_idx) & 1)
