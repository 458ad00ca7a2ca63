"""Vectorized word splitting, line splitting and hashing on a text batch's Arrow buffers within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Process texts in slices of roughly this size to bound a task's temporary arrays.
SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 48


class RaggedArray:
    """One variable-length numeric list per text: list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds = values, bounds

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split `values` into consecutive lists of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def positions(self) -> np.ndarray:
        """Return the position of each value within its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes())

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same bounds and the given values."""
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select the lists at the given row indices."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[rows], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each list to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each list."""
        is_nonempty = self.sizes() > 0
        totals = np.zeros(len(self), dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def windows(self, width: int) -> RaggedArray:
        """Hash each sliding window of `width` hashes within each list."""
        sizes = np.maximum(self.sizes() - width + 1, 0)
        return RaggedArray.of_sizes(
            rolling_hashes(self.values, width)[concat_ranges(self.bounds[:-1], sizes)],
            sizes,
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes are reinterpreted as signed because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


class TextBatch:
    """Texts stored in one UTF-8 byte array, each followed by a newline. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        self.bytes = unpack_lists(
            pc.binary_join_element_wise(
                column.cast(pa.string()).fill_null(""), "", "\n"
            ),
            np.uint8,
        )

    def words(self) -> Spans:
        """Return word spans, splitting on ASCII whitespace."""
        data = self.bytes.values
        in_word = (data != ord(" ")) & (
            data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return Spans(self.bytes, boundaries[0::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return line spans, splitting on line feeds and keeping empty lines."""
        ends = np.flatnonzero(self.bytes.values == ord("\n"))
        return Spans(self.bytes, np.concatenate([[0], ends + 1])[:-1], ends)

    def wholes(self) -> Spans:
        """Return each text as a single span."""
        return Spans(self.bytes, self.bytes.bounds[:-1], self.bytes.bounds[1:] - 1)

    def without(self, drop_mask: np.ndarray) -> pa.StringArray:
        """Return the texts without the bytes where `drop_mask` is true."""
        keep_mask = ~drop_mask
        keep_mask[self.bytes.bounds[1:] - 1] = False
        return pack_lists(self.bytes.where(keep_mask)).view(pa.string())


class Spans:
    """Ordered byte ranges within a text batch; `bounds` groups them by text."""

    def __init__(self, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray):
        self.data = texts.values
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)

    def hashes(self) -> RaggedArray:
        """Hash each span. Short spans use a vectorized hash that reads eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending_indices = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        long_indices = np.flatnonzero(lengths > _LONG_SPAN_BYTES)
        byte_view = memoryview(padded)
        byte_ranges = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(byte_view[start:end])
                for start, end in byte_ranges
            ),
            np.uint64,
        )
        return RaggedArray(hashes, self.bounds)

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the text of the spans at the given indices."""
        lengths = self.ends[indices] - self.starts[indices]
        return pack_lists(
            RaggedArray.of_sizes(
                self.data[concat_ranges(self.starts[indices], lengths)], lengths
            )
        ).view(pa.string())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes."""
    return sliding_reduce(
        hashes,
        width,
        lambda left, right: (left ^ (left >> np.uint64(29))) * _HASH_MULTIPLIER + right,
    )


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. `combine` merges two windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the codes and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def pack_lists(lists: RaggedArray) -> pa.BinaryArray:
    """Serialize each list as raw bytes, the most compact representation Spark supports."""
    offsets = (lists.bounds * lists.values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lists),
        [None, pa.py_buffer(offsets), pa.py_buffer(lists.values)],
    )


def unpack_lists(column: pa.Array, dtype: type | str) -> RaggedArray:
    """Deserialize a non-null column produced by `pack_lists`, or read a string column as raw bytes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return RaggedArray(values, (bounds - bounds[0]) // values.itemsize)


def iter_batch_slices(column: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of roughly `SLICE_BYTES` for a column of strings, bytes or lists of either."""
    lengths = _byte_lengths(column)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(column)])
        if stop > start
    )


def _byte_lengths(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return RaggedArray.of_sizes(
            _byte_lengths(column.flatten()), column.value_lengths().fill_null(0)
        ).sums()
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
