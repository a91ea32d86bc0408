"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Fibonacci hashing constant: 2^64 divided by the golden ratio. It is odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Update each running unsigned 64-bit hash with one more value."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += values
    mixed *= _HASH_MULTIPLIER
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of each ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(data.itemsize)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_strings(values: pa.Array) -> list[str]:
    """Decode to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    encoded = values.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in encoded]


def matrices_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and float64 matrix."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(
            -1, dim
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` so that no key spans two batches.

    Each key's rows are buffered in memory, so the caller must bound the number of rows per key.
    """
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        buffered = [batch[last_group_start:]]
    yield from buffered


class HashIndex:
    """Open-addressing hash table of distinct 64-bit keys, with vectorized lookups."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._bits = len(keys).bit_length() + 2
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self._keys[:-1])
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if absent."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        positions = self._slots[slots]
        probing = np.flatnonzero((positions >= 0) & (self._keys[positions] != keys))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._slots)
            positions[probing] = entries = self._slots[slots[probing]]
            probing = probing[(entries >= 0) & (self._keys[entries] != keys[probing])]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _HASH_MULTIPLIER) >> np.uint64(64 - self._bits)).view(np.int64)


class UnionFind:
    """Union-find over one task's rows. Reduces any number of edges to fewer than one per row."""

    def __init__(self, size: int) -> None:
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root rows and their roots. A root is the lowest row in its component."""
        rows = np.flatnonzero(self._root != np.arange(len(self._root)))
        return rows, self._root[rows]
