"""Tokenize batches of text within a task, producing the same ids as the ``tokenizers`` library.

The library spends most of its time on normalization and pre-tokenization. For tokenizers that
lowercase and split into words, those steps are known, so each distinct word is encoded once and its
alphabetic prefix is passed directly to the model. Other tokenizers fall back to full-text encoding.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cabcarbon.llm.arrays import binary_array, byte_view, to_strings

# Pipeline required for the per-word fast path. It drops whitespace and never matches across it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Leading Latin-1 letters up to the word's end or an ASCII digit or symbol form one pre-token.
_PLAIN_START = r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<rest>(?:[!-@\[-`{-~].*)?)$"

_ID_BYTES = 4
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 1024


class TextEncoder:
    """Per-task tokenizer that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(token["special"] for token in config["added_tokens"])
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
            distinct = words.flatten().dictionary_encode()
            ids, offsets = byte_view(
                self._recall(distinct.dictionary).take(distinct.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            ids, offsets = byte_view(self._encode_whole(texts))
        return ids.view("<u4"), offsets // _ID_BYTES

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(cache_misses)])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, cache_misses])[:_WORD_CACHE_SIZE]
        self._word_ids = word_ids[:_WORD_CACHE_SIZE]
        return word_ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        prefixes, suffixes = pc.extract_regex(words, _PLAIN_START).flatten()
        prefixes = pc.utf8_lower(prefixes.fill_null("")).dictionary_encode()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        return pc.binary_join_element_wise(
            self._encode_letters(prefixes.dictionary).take(prefixes.indices),
            self._encode_whole(suffixes.dictionary).take(suffixes.indices),
            b"",
        )

    def _encode_letters(self, prefixes: pa.Array) -> pa.Array:
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        pieces = prefixes.to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for start in range(0, len(pieces), _WORDS_PER_CALL):
            [(encoded, _)] = pre_tokenize(
                ",".join(pieces[start : start + _WORDS_PER_CALL]) + ","
            )
            for piece in encoded.split(",")[:-1]:
                ids += [token.id for token in tokenize(piece)]
                offsets.append(len(ids))
        return binary_array(np.array(ids, "<u4"), np.array(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in to_strings(texts)
        )
        return pa.array(
            [np.array(enc.ids, "<u4").tobytes() for enc in encodings], pa.binary()
        )
