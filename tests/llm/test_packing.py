"""Tests for chunking against the tokenizers library and packing against a brute-force reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabcarbon.llm import packing
from cabcarbon.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)


def pack_brute_force(lengths, capacity):
    """Run sum-of-squares bin packing and return each chosen bin's free space before insertion."""
    gaps, chosen_gaps = [capacity], []
    for length in lengths:

        def cost(bin_idx):
            counts = Counter(
                gap - length * (i == bin_idx) for i, gap in enumerate(gaps)
            )
            return (
                sum(n**2 for gap, n in counts.items() if 0 < gap < capacity),
                gaps[bin_idx],
            )

        best_bin = min((i for i, gap in enumerate(gaps) if gap >= length), key=cost)
        chosen_gaps.append(gaps[best_bin])
        gaps[best_bin] -= length
        gaps.append(capacity)
    return chosen_gaps


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_sum_of_squares_packing_matches_brute_force(lengths):
    _, offsets = packing.pack_sum_of_squares(np.array(lengths, int), 12)
    assert (12 - offsets).tolist() == pack_brute_force(lengths, 12)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    alphabet = [
        *"aB'st 1.^\n\t\x0b\x1c\x85\xa0Σİé語😀",
        "\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
    ]
    rows = [
        *(
            (seed, "".join(random.Random(seed).choices(alphabet, k=30)))
            for seed in range(200)
        ),
        *[
            (200, None),
            (201, ""),
            (202, " \n"),
            (None, "no id"),
            (203, "twice"),
            (203, "twice"),
        ],
        (207, " ".join(f"{char} J{char} é{char}s" for char in map(chr, range(0x400)))),
        *[(204, "a " * 63), (205, "a " * 64), (206, generate_text(1, 30_000))],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, start // 64, start, len(piece), np.array(piece, "<u4").tobytes())
        for doc_id, text in rows
        for ids in [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]]
        for start in range(0, len(ids), 64)
        for piece in [ids[start : start + 64]]
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows), "length", "piece")
    assert_same_rows(
        packing.cut_pieces(df, tokenizer_file(name), 64).collect(), expected
    )


def test_packing_across_pools_is_contiguous_and_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(256, int(rng.lognormvariate(4, 1)) + 1) for _ in range(6000)]
    rows = [(rng.choice([None, 7]), length) for length in lengths]
    pieces_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, length long"), "offset", "pool"
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=256, pool_pieces=2000)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert_same_rows(packed_df.select("doc_id", "length").collect(), rows)
    assert (
        assert_contiguous_packing(packed_df.collect(), 256) < 1.01 * sum(lengths) / 256
    )


def test_assembled_sequences_contain_every_piece(spark):
    df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(30)]
    )
    pieces_df = packing.cut_pieces(df, tokenizer_file(PACKING_TOKENIZER), 100)
    packed_df = packing.pack_pieces(pieces_df, 100)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    assert packing.pack_pieces(pieces_df.limit(0)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="between 1 and 8"):
        packing.pack_pieces(
            create_df(spark, [(length,)], "length long"), capacity=8
        ).collect()
