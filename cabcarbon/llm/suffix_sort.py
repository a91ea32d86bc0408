"""Sort suffixes by bucket-pointer refinement, based on Schürmann and Stoye (2007).

Suffixes are initially bucketed by their first q bytes, and each has a pointer to its bucket. A
bucket with a common prefix of d bytes is refined by sorting on the pointers of the suffixes d bytes
later. Each pass reuses the refined pointers, doubling the sort depth. Suffixes in singleton buckets
are already in their final position and are not sorted again.
"""

from __future__ import annotations

import numpy as np

from cabcarbon.llm.arrays import run_bounds

# Bits per field of a packed sort key: bucket pointer, lookahead pointer and suffix index.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1


def bucket_pointers(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes of at least that length share a pointer if and only if their first ``depth`` bytes
    match. The text may contain wider integer codes instead of bytes, up to ``MAX_BYTES`` in value.
    """
    if len(text) > MAX_BYTES:
        raise ValueError(f"cannot sort more than {MAX_BYTES} suffixes at once")
    symbol_bits = min(8 * text.itemsize, _BITS)
    gram_length = min(2 * _BITS // symbol_bits, depth)
    padded = np.pad(text, (0, gram_length))
    grams = np.zeros(len(text), np.int64)
    for offset in range(gram_length):
        grams = (grams << symbol_bits) | padded[offset : offset + len(text)]
    # Slots are 1-based, reserving pointer 0 as a sentinel for suffixes past the end of the text.
    pointers = np.zeros(len(text) + depth, np.int64)
    suffixes = np.arange(len(text))
    _refine(pointers, suffixes + 1, suffixes, grams, gram_length, depth)
    return pointers[: len(text)] - 1


def _refine(
    pointers: np.ndarray,
    slots: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    key_depth: int,
    depth: int,
) -> None:
    """Sort the suffixes in ``slots`` by key, update ``pointers`` in place and recurse on ties."""
    sorted_keys = np.sort((keys << _BITS) | suffixes)
    suffixes = sorted_keys & MAX_BYTES
    bounds = run_bounds(sorted_keys >> _BITS)
    sizes = np.diff(bounds)
    pointers[suffixes] = bucket_starts = np.repeat(slots[bounds[:-1]], sizes)
    tied = np.repeat(sizes > 1, sizes)
    if key_depth < depth and tied.any():
        offset = min(key_depth, depth - key_depth)
        suffixes = suffixes[tied]
        keys = (bucket_starts[tied] << _BITS) | pointers[suffixes + offset]
        _refine(pointers, slots[tied], suffixes, keys, key_depth + offset, depth)
