"""Represent a batch of texts as a flat array of byte-level or word-level symbols."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from cabcarbon.llm.arrays import binary_array, byte_view, lengths_to_offsets


class Bytes:
    """Byte-level symbols. ``offsets`` holds each text's start index in the symbol array."""

    # Q-grams of this length rarely repeat by chance.
    RARE_GRAM = 64

    def __init__(self, texts: pa.Array) -> None:
        self.codes, self.offsets = byte_view(texts)

    def hashes(self) -> np.ndarray:
        return self.codes

    def in_bytes(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class Words:
    """Word-level symbols, split on ASCII whitespace. Each distinct word has a unique code."""

    RARE_GRAM = 10

    def __init__(self, texts: pa.Array) -> None:
        data, self._text_starts = byte_view(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self._text_starts] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = binary_array(
            data[in_word], lengths_to_offsets(self._ends - self._starts)
        )
        encoded = words.dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self._distinct = encoded.dictionary
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def hashes(self) -> np.ndarray:
        """Return a hash for each symbol. Unlike codes, hashes are stable across batches."""
        word_hashes = map(xxhash.xxh64_intdigest, self._distinct.to_pylist())
        return np.fromiter(word_hashes, np.uint64)[self.codes]

    def in_bytes(
        self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol ranges to byte ranges within the texts indexed by ``texts``."""
        word_base = self.offsets[texts]
        byte_base = self._text_starts[texts]
        return (
            self._starts[word_base + starts] - byte_base,
            self._ends[word_base + ends - 1] - byte_base,
        )


Unit = type[Bytes] | type[Words]
