"""Pack tokenized documents into fixed-length sequences using sum-of-squares bin packing.

A document is split only if it is longer than a sequence. Each piece is placed to minimize the sum,
over all gap sizes, of (open sequences with that gap)^2, where a gap is a sequence's remaining
capacity. See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). This keeps
many gap sizes available, so most pieces get an exact fit.

The algorithm is sequential, so pieces are hash-partitioned into pools of bounded size, each with a
representative length distribution, and the pools are packed in parallel. Only piece lengths, not
payloads, are sent to the packing tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import binary_array, lengths_to_offsets
from cabcarbon.llm.frames import limit_arrow_batch_size, checkpoint_and_cleanup
from cabcarbon.llm.text_encoder import TextEncoder

SEQUENCE_TOKENS = 2048
POOL_PIECES = 100_000

# The algorithm is online, so input order matters. Pieces longer than half a sequence go first, the
# shortest go last, and the rest are shuffled. Each trial places one of these fractions last.
_SHORTEST_SHARES = (1.0, 0.2, 0.05)

# Sequences below this fill ratio are repacked in the next pass, for _PASSES passes in total.
_WELL_FILLED = 0.999
_PASSES = 3

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long"


class Payload(NamedTuple):
    """A piece's payload column: its name, Spark type and the function deriving it from token ids."""

    name: str
    type: str
    of_ids: Callable[[pa.Array], pa.Array]


TOKEN_IDS = Payload("token_ids", "binary", lambda ids: ids)


def cut_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    payload: Payload = TOKEN_IDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the ids every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit integers); other columns are ignored. A null or
    empty text yields one piece containing only ``eos_token_id``. Special tokens in the input are
    encoded as plain text. Rows with a null or duplicate id are processed normally. If only the
    packing plan is needed, a smaller ``payload`` can replace the token ids.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - lengths_to_offsets(piece_counts)[row_indices]
            )
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    payload.name: payload.of_ids(binary_array(ids, bounds)),
                }
            )

    texts = limit_arrow_batch_size(documents).select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_split, f"{_PIECES_SCHEMA}, {payload.name} {payload.type}"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Every row is packed, including duplicates, and pieces within a sequence are contiguous. The job
    fails if a ``length`` is null or not between 1 and ``capacity``. Ties go to the tightest fit.
    ``pool_pieces`` is the approximate maximum pool size.
    """
    keyed_pieces = checkpoint_and_cleanup(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"), F.struct("*").alias("row")
        )
    )
    num_pools = max(1, math.ceil(keyed_pieces.count() / pool_pieces))

    def pack(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("serial")
        sequences, offsets = pack_pool(pool["length"].fill_null(0).to_numpy(), capacity)
        sequence_ids = sequences * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        keyed_pieces.select(
            "serial",
            "row.length",
            F.pmod(F.xxhash64("serial"), num_pools).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(pack, "serial long, sequence_id long, offset long")
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return (
        keyed_pieces.join(assignments, "serial")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_ids`` and list its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_pool(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence ids and offsets from the best of several ``pack_sum_of_squares`` trials."""
    sequences = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), int)
    to_repack = np.argsort(-lengths, kind="stable")
    rng = np.random.default_rng(0)
    for _ in range(_PASSES):
        for fraction in _SHORTEST_SHARES:
            order = to_repack.copy()
            num_long_pieces = np.count_nonzero(2 * lengths[to_repack] > capacity)
            rng.shuffle(order[num_long_pieces : int((1 - fraction) * len(order))])
            trial_sequences, trial_offsets = pack_sum_of_squares(
                lengths[order], capacity
            )
            if len(np.unique(trial_sequences)) < len(np.unique(sequences[to_repack])):
                sequences[order], offsets[order] = (
                    trial_sequences + sequences.max() + 1,
                    trial_offsets,
                )
        to_repack = to_repack[
            np.bincount(sequences, lengths)[sequences[to_repack]]
            < _WELL_FILLED * capacity
        ]
    return np.unique(sequences, return_inverse=True)[1], offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's sequence id and offset."""
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"a piece must have between 1 and {capacity} tokens")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]

    # Change in the sum of squares when a sequence is removed from or added to each gap bucket.
    # Empty and full sequences do not contribute.
    infeasible_cost = 4 * len(lengths) + 4
    remove_cost = np.full(capacity + 1, infeasible_cost)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else infeasible_cost
        ), 2 * count + 1

    sequences = np.empty(len(lengths), int)
    offsets = np.empty(len(lengths), int)
    num_sequences = 0
    for piece_index, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = new_gap + length
        if gap == capacity:
            sequence = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence = sequences_by_gap[gap].pop()
            update_costs(gap)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence)
            update_costs(new_gap)
        sequences[piece_index], offsets[piece_index] = sequence, capacity - gap
    return sequences, offsets
