"""Byte-level BPE: encode texts to token ids, and decode ids to bytes.

Texts are pre-tokenized with a regex, and each distinct piece in a batch is encoded once. Pieces are
bucketed by length into padded matrices. Each iteration merges the leftmost lowest-rank pair in
every row, looking ranks up in a hash table, and drops the rows that have no merges left.

Ids are stored in the training shard format, as little-endian unsigned 32-bit integers packed into
one binary value. Read them with ``numpy.frombuffer(token_ids, "<u4")``. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    HashIndex,
    binary_array,
    byte_view,
    code_points,
    lengths_to_offsets,
    to_strings,
)
from cabcarbon.llm.frames import limit_arrow_batch_size, apply_arrow_udf

# Matches contractions; letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Length bucket boundaries. Iterations grow with matrix width, so longer pieces use a heap instead.
_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256)
_PIECES_PER_BATCH = 500_000

# Sentinel used for matrix padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max

_REPLACEMENT_CODE_POINT = ord("\N{REPLACEMENT CHARACTER}")


def encode_texts(
    df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing it if it exists.

    Null or empty texts produce no ids. Special tokens are treated as ordinary text, texts are never
    truncated, and duplicate rows are preserved.
    """
    token_ids = apply_arrow_udf(
        vocabulary.encode, F.col(text_column).cast("string"), "binary"
    )
    return limit_arrow_batch_size(df).withColumn("token_ids", token_ids)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing it if it exists.

    Null ids decode to empty bytes. An id outside the vocabulary's range fails the job.
    """
    decoded = apply_arrow_udf(vocabulary.decode, F.col(ids_column), "binary")
    return limit_arrow_batch_size(df).withColumn("decoded", decoded)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary lacks {len(missing)} of the 256 single bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._newer_letters = _newer_letters()
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = HashIndex(_pair_keys(left, right))
        self._merged = np.append(merged, np.int32(_NO_RANK))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = chain.from_iterable(self._split(to_strings(texts)))
        encoded = [np.empty(0, np.uint8)]
        text_ends = [np.zeros(1, np.int64)]
        bytes_written = 0
        while len(
            batch := pa.array(list(islice(pieces, _PIECES_PER_BATCH)), pa.string())
        ):
            distinct = batch.cast(pa.binary()).dictionary_encode()
            distinct_ids = self._encode_pieces(distinct.dictionary)
            ids, offsets = byte_view(distinct_ids.take(distinct.indices))
            encoded.append(ids)
            text_ends.append(
                bytes_written
                + offsets[:-1][batch.is_null().to_numpy(zero_copy_only=False)]
            )
            bytes_written += len(ids)
        return binary_array(np.concatenate(encoded), np.concatenate(text_ends))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = byte_view(token_ids)
        if (offsets % 4).any():
            raise ValueError("token ids must have four bytes each")
        decoded, token_offsets = byte_view(self._tokens.take(ids.view("<u4")))
        return binary_array(decoded, token_offsets[offsets // 4])

    def _split(self, texts: list[str]) -> Iterator[Iterable[str | None]]:
        """Yield each text's pieces, then a null delimiter. Stream long texts to bound memory."""
        is_newer = np.zeros(sys.maxunicode + 1, bool)
        is_newer[self._newer_letters] = True
        for text in texts:
            if not text.isascii() and (newer_mask := is_newer[code_points(text)]).any():
                masked_text = _decode_code_points(
                    np.where(newer_mask, _REPLACEMENT_CODE_POINT, code_points(text))
                )
                yield (
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked_text)
                )
            elif len(text) <= _PIECES_PER_BATCH:
                yield self._pattern.findall(text)
            else:
                yield (match[0] for match in self._pattern.finditer(text))
            yield [None]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Pieces already in the vocabulary bypass merging."""
        data, offsets = byte_view(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        exact_ids = np.array(
            [self._ranks.get(piece, _NO_RANK) for piece in piece_bytes], np.int32
        )

        # A piece never has more ids than bytes, so its ids can be written at its byte offset.
        ids = np.full(len(data), _NO_RANK, np.int32)
        ids[starts[exact_ids != _NO_RANK]] = exact_ids[exact_ids != _NO_RANK]
        lengths[exact_ids != _NO_RANK] = 0
        for prev_width, width in pairwise(_WIDTHS):
            rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            columns = np.arange(width + 1)
            data_mask = columns < lengths[rows, None]
            positions = (starts[rows, None] + columns)[data_mask]
            matrix = np.full(data_mask.shape, _NO_RANK, np.int32)
            matrix[data_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[data_mask]
        for row in np.flatnonzero(lengths > _WIDTHS[-1]):
            merged = self._merge_long(piece_bytes[row])
            ids[starts[row] : starts[row] + len(merged)] = merged
        is_token = ids != _NO_RANK
        return binary_array(
            ids[is_token].astype("<u4"), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to every row until none remain. The last column must be padding."""
        result, source_rows = np.full_like(ids, _NO_RANK), np.arange(len(ids))
        ranks = self._rank(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
        while len(ids):
            column = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), column]
            active, width = merged != _NO_RANK, ids.shape[1]
            result[source_rows[~active], :width] = ids[~active]

            keep_mask = active[:, None] & (np.arange(width) != column[:, None] + 1)
            source_rows, column, merged = (
                source_rows[active],
                column[active],
                merged[active],
            )
            ids, ranks = (
                arr[keep_mask].reshape(len(source_rows), width - 1)
                for arr in (ids, ranks)
            )

            rows = np.arange(len(ids))
            ids[rows, column] = merged
            ranks[rows, column] = self._rank(merged, ids[rows, column + 1])
            ranks[rows, column - 1] = self._rank(ids[rows, column - 1], merged)
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(_pair_keys(left, right))]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge in the same order as ``_merge_rows``, using a heap: O(n log n), not O(n^2)."""
        end_of = {start: start + 1 for start in range(len(piece))}
        start_of = {end: start for start, end in end_of.items()}
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start, end = start_of[boundary], end_of[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, boundary, end = heapq.heappop(candidates)
            if end_of.get(start) == boundary and end_of.get(boundary) == end:
                del end_of[boundary]
                end_of[start], start_of[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_of.items()]


@cache
def _newer_letters() -> np.ndarray:
    """Return code points that are letters or digits in ``regex`` but symbols in ``tokenizers``."""
    letters = "".join(
        regex.findall(
            r"[\p{L}\p{N}]+", _decode_code_points(np.arange(sys.maxunicode + 1))
        )
    )
    drop_known = tokenizers.normalizers.Replace(tokenizers.Regex(r"[\p{L}\p{N}]+"), "")
    return code_points(drop_known.normalize_str(letters))


def _decode_code_points(points: np.ndarray) -> str:
    return points.astype("<u4").tobytes().decode("utf-32-le", errors="replace")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
