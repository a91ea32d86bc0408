"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cabcarbon.llm import bpe
from cabcarbon.llm.queries import BYTE_VOCABULARY, bpe_round_trip, tokenizer_file
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(tokenizer_file(BYTE_VOCABULARY)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options)


def encode_to_token_ids(vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert vocabulary.decode(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


@settings(deadline=None)
@given(st.lists(st.text("ab 's\n\t\x1c\x85\xa0\x00.-7٣éß語😀"), max_size=5))
def test_token_ids_match_tiktoken(vocabulary, library, texts):
    assert encode_to_token_ids(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, library):
    # An apostrophe groups with a preceding symbol but starts a contraction after a letter or digit.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    chunks = (
        code_points[start : start + 500] for start in range(0, len(code_points), 500)
    )
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk) for chunk in chunks
    ]
    actual = zip(texts, encode_to_token_ids(vocabulary, texts))
    assert [
        text[0] for text, ids in actual if ids != library.encode_ordinary(text)
    ] == []


def test_long_texts_and_varied_pretoken_lengths_match_tiktoken(vocabulary, library):
    long_word = generate_text(1, 400).replace(" ", "")
    texts = [
        *(long_word[:length] for length in range(0, 300)),
        *(char * count for char in "a =\n" for count in (255, 256, 257, 30_001)),
        generate_text(2, 600_000),
        "<|endoftext|>",
    ]
    assert encode_to_token_ids(vocabulary, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    custom_vocab = bpe.Vocabulary(
        SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    expected = [[97, 256], [258, 97], [259], [120, 121, 122, 122]]
    assert encode_to_token_ids(custom_vocab, ["abc", "aaa", "xyz", "xyzz"]) == expected


def test_rejects_incomplete_vocabulary_and_invalid_token_ids(vocabulary):
    with pytest.raises(ValueError, match="lacks 255"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="four bytes"):
        vocabulary.decode(pa.array([b"abc"]))
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([b"\xff\xff\xff\x00"]))


def test_round_trip_handles_edge_case_rows(spark, vocabulary):
    rows = [(1, None), (2, ""), (None, "no id"), (3, "twice é"), (3, "twice é")]
    df = with_conflicting_columns(
        create_documents_df(spark, rows), "token_ids", "decoded"
    )
    decoded_df = bpe.decode_ids(bpe.encode_texts(df, vocabulary), vocabulary)
    assert decoded_df.columns == df.columns
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(decoded_df.select("doc_id", "decoded").collect(), expected)
    assert bpe.encode_texts(df.limit(0), vocabulary).collect() == []


def test_round_trip_encodes_once_in_one_python_operator_without_shuffle(
    spark, sample_data
):
    plan = get_executed_plan(bpe_round_trip(spark, sample_data))
    assert (plan.count("apply(text"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan
