"""Array helpers for executor-side code.

A ragged array is stored as flat values plus offsets: item ``i`` is
``values[offsets[i]:offsets[i+1]]``. This matches Arrow's layout, so batches can be unpacked and
rebuilt without looping over rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


class UniqueValues(NamedTuple):
    """Sorted unique ``values``, an input index for each (``at``), and inverse indices (``of``)."""

    values: np.ndarray
    at: np.ndarray
    of: np.ndarray


def distinct(values: np.ndarray) -> UniqueValues:
    order = np.argsort(values)
    is_first = changes(values[order])
    inverse = np.empty(len(values), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    indices = order[is_first]
    return UniqueValues(values[indices], indices, inverse)


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> shift)
        values *= multiplier
    values ^= values >> 31
    return values


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of ``width`` tokens."""
    num_windows = max(0, len(tokens) - width + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[offset : offset + num_windows]
    return mix64(hashes)


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each byte slice as two 64-bit columns."""
    view = memoryview(data)
    digest = xxhash.xxh3_128_digest
    joined = b"".join(
        [digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    )
    return np.frombuffer(joined, "<i8").reshape(-1, 2)


def pack_binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array of fixed-width rows into one binary value per item."""
    row_bytes = rows.itemsize * int(np.prod(rows.shape[1:]))
    byte_offsets = (offsets * row_bytes).astype(np.int32)
    data = np.ascontiguousarray(rows).reshape(-1)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(-1, width)


class Words:
    """Word spans for a batch of texts, split on ASCII whitespace.

    ``starts`` and ``ends`` are byte offsets into ``data``. ``text_bounds`` holds the byte offsets
    of the texts, and ``bounds`` holds their word offsets.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.text_bounds = unpack_binary(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(next_in_word & is_boundary)
        self.ends = np.flatnonzero(prev_in_word & is_boundary)
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(first_chunk + sizes.astype(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        hashes[pending] = digests(self.data, self.starts[pending], self.ends[pending])[
            :, 0
        ]
        return hashes

    def digests(self, start_words: np.ndarray, end_words: np.ndarray) -> np.ndarray:
        """Return a 128-bit digest of each word range, with whitespace normalised."""
        sizes = self.ends - self.starts + 1
        offsets = sizes_to_offsets(sizes)
        normalised = self.data.take(concat_ranges(self.starts, sizes), mode="clip")
        normalised[offsets[1:] - 1] = 0x20
        return digests(normalised, offsets[start_words], offsets[end_words])
