"""Helpers for ragged arrays, represented as a flat array plus segment offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_offsets_by_weight(weights: np.ndarray, limit: int) -> list[int]:
    """Return offsets that split a sequence into chunks weighing at most ``limit``, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [*starts.tolist(), len(weights)]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray, field: str | None = None) -> np.ndarray:
    """Flatten a list array to a NumPy array, optionally selecting one ``field`` of its struct elements."""
    values = lists.flatten()
    return (values.field(field) if field else values).to_numpy()


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()
