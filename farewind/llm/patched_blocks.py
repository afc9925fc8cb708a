"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

A block stores each value as a delta from the block's minimum, in the following little-endian layout:

    4 bytes          the minimum
    1 byte           w, the bit width that fits a chosen percentile of the deltas
    1 byte           e, the number of exceptions: deltas that need more than w bits
    1 byte           h, the bytes needed for the largest exception without its low w bits
    w x 16 bytes     the low w bits of all deltas, stored as consecutive bit planes
    e bytes          the positions of the exceptions in the block
    e x h bytes      the exceptions without their low w bits

The last block is padded with its last value. An index of block offsets lets a reader decode any block independently.
"""

import numpy as np

from farewind.llm.support.arrays import lengths_to_offsets, concat_ranges

VALUES_PER_BLOCK = 128

_BIT_PLANE_BYTES = VALUES_PER_BLOCK // 8
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: int = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the packed bytes and the start offset of each block."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % VALUES_PER_BLOCK), "edge"
    ).reshape(-1, VALUES_PER_BLOCK)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    cutoffs = sorted_blocks[:, (VALUES_PER_BLOCK - 1) * percentile // 100]
    deltas = blocks - minima[:, None]
    widths = _bit_lengths(cutoffs - minima)
    block_idx, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minima, widths
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minima) - widths + 7
    ) // 8
    layout = _BlockLayout(headers)
    for bit in range(widths.max()):
        layout.planes[:, bit] = np.packbits(
            deltas & 1 << bit != 0, bitorder="little"
        ).reshape(-1, _BIT_PLANE_BYTES)
    exception_idx = concat_ranges(0, headers["exceptions"])
    layout.places[block_idx, exception_idx] = positions
    layout.highs[block_idx, exception_idx] = (
        (deltas[block_idx, positions] >> widths[block_idx])
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
    )
    return layout.cells[layout.is_stored], lengths_to_offsets(layout.sizes)[:-1]


def unpack(packed: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks that start at ``block_offsets``. The result includes any padding."""
    headers = (
        packed[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    layout = _BlockLayout(headers)
    layout.cells[layout.is_stored] = packed[
        block_offsets[0] : block_offsets[-1] + layout.sizes[-1]
    ]
    deltas = np.zeros((len(block_offsets), VALUES_PER_BLOCK), np.uint32)
    for bit in reversed(range(headers["width"].max())):
        deltas <<= 1
        deltas |= np.unpackbits(layout.planes[:, bit], bitorder="little").reshape(
            -1, VALUES_PER_BLOCK
        )
    block_idx, exception_idx = np.nonzero(
        np.arange(layout.places.shape[1]) < headers["exceptions"][:, None]
    )
    deltas[block_idx, layout.places[block_idx, exception_idx]] |= (
        layout.highs[block_idx, exception_idx].view("<u4").ravel()
        << headers["width"][block_idx]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


class _BlockLayout:
    """One row per block, with each section padded to its maximum width; ``is_stored`` marks the non-padding bytes."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        widths, exception_counts, high_bytes = (
            headers[name].astype(np.int32)[:, None] for name in _HEADER_DTYPE.names[1:]
        )
        has_exception = np.arange(exception_counts.max()) < exception_counts
        section_masks = [
            np.ones((num_blocks, _HEADER_DTYPE.itemsize), bool),
            np.arange(widths.max() * _BIT_PLANE_BYTES) < widths * _BIT_PLANE_BYTES,
            has_exception,
            (has_exception[:, :, None] & (np.arange(4) < high_bytes)[:, None]).reshape(
                num_blocks, -1
            ),
        ]
        self.is_stored = np.hstack(section_masks)
        self.sizes = (
            _HEADER_DTYPE.itemsize
            + widths * _BIT_PLANE_BYTES
            + exception_counts * (1 + high_bytes)
        ).ravel()
        self.cells = np.zeros(self.is_stored.shape, np.uint8)
        split_points = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
        header_bytes, planes, self.places, high_bits = np.hsplit(
            self.cells, split_points
        )
        header_bytes[:] = headers.view(np.uint8).reshape(num_blocks, -1)
        self.planes = planes.reshape(num_blocks, -1, _BIT_PLANE_BYTES)
        self.highs = high_bits.reshape(num_blocks, -1, 4)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)
