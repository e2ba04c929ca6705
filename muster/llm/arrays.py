"""Executor-side NumPy helpers for ragged arrays, hashing and compact encodings.

A ragged array is a flat array of values with ``offsets``: row ``i`` holds the values from
``offsets[i]`` up to ``offsets[i + 1]``. Arrow uses the same layout for lists and strings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Unsigned 64-bit sums wrap around."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``. An oversized item gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers bijectively to 64 bits with SplitMix64. Each seed gives a different hash."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_GOLDEN * (seed + 1) % 2**64)
    hashes ^= hashes >> 30
    hashes *= _MIX_FIRST
    hashes ^= hashes >> 27
    hashes *= _MIX_SECOND
    hashes ^= hashes >> 31
    return hashes


class HashIndex:
    """A linear-probing hash table with vectorized lookup of unsigned 64-bit keys."""

    def __init__(self, keys: np.ndarray):
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(2**self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def __reduce__(self) -> tuple:
        """Pickle only the keys; the slot array is much larger and cheap to rebuild in each task."""
        return HashIndex, (self._keys[:-1],)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array the table was built from, or -1 if absent."""
        slots = self._home(keys)
        indices = self._slots[slots]
        probing = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._slots)
            indices[probing] = candidates = self._slots[slots[probing]]
            probing = probing[
                (candidates >= 0) & (self._keys[candidates] != keys[probing])
            ]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(_GOLDEN) >> (64 - self._bits)).view(np.int64)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric Arrow lists to values and offsets. Null lists are treated as empty."""
    lists = _combine_chunks(lists)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to bytes and offsets. Values must not be null."""
    strings = _combine_chunks(strings.cast(pa.large_binary()))
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode rows of non-negative integers (7 data bits and a continuation bit per byte)."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 2**bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary(data, byte_offsets[offsets])


def from_varints(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_varints`` into values and offsets."""
    data, byte_offsets = from_binary(rows)
    last_byte_positions = np.flatnonzero(data < 128)
    values = data[last_byte_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_byte_positions - 1] > 127)
    positions = last_byte_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values, np.searchsorted(last_byte_positions, byte_offsets)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
