"""Tests for suffix sorting and repeated-span detection against brute-force window counts."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon.llm import repeats
from cabcarbon.llm.frames import row_key
from cabcarbon.llm.suffix_sort import bucket_pointers
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(0, 90)


def reference_spans(texts, width):
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(text) - width + 1) for text in encoded]
    counts = Counter(
        text[i : i + width] for text, offsets in zip(encoded, starts) for i in offsets
    )
    for text, offsets in zip(encoded, starts):
        covered = np.zeros(len(text), bool)
        for i in offsets:
            if counts[text[i : i + width]] > 1:
                covered[i : i + width] = True
        runs = [
            list(run)
            for repeated, run in groupby(range(len(text)), covered.item)
            if repeated
        ]
        yield tuple((run[0], run[-1] + 1) for run in runs)


def assert_spans_match_reference(rows, actual, width):
    expected_spans = reference_spans([text for _, text in rows], width)
    actual = [
        (*row[:2], tuple(map(tuple, row.repeated_spans))) for row in actual.collect()
    ]
    assert Counter(actual) == Counter(
        (*row, spans) for row, spans in zip(rows, expected_spans)
    )


@settings(deadline=None)
@given(st.text("ab\0é", max_size=80), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(text, depth):
    data = text.encode() * 2
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    windows = sorted(
        (data[i : i + depth], pointers[i]) for i in range(len(data) - depth + 1)
    )
    for (prefix, pointer), (next_prefix, next_pointer) in zip(windows, windows[1:]):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


def test_find_repeats_handles_edge_cases(spark):
    min_length_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = [
        *[
            (1, f"{generate_text(1, 50)} {PASSAGE} {generate_text(2, 50)}"),
            (2, PASSAGE),
            (None, f"({PASSAGE})"),
        ],
        *[
            (3, f"1{min_length_text}2"),
            (4, f"3{min_length_text}4"),
            (5, f"5{min_length_text[::-1][:399]}"),
            (6, min_length_text[::-1]),
        ],
        *[
            (7, min_length_text[:200]),
            (8, min_length_text[200:]),
            (9, "z" * 400),
            (10, "y" * 401),
            (11, "xw" * 40_000),
        ],
        *[
            (
                12,
                f"{generate_text(3, 80)} | {generate_text(4, 30_000)} | {generate_text(3, 80)}",
            ),
            (13, None),
            (14, ""),
        ],
        *[
            (15, generate_text(5, 80)),
            (15, generate_text(5, 80)),
            (15, generate_text(6, 80)),
            (16, "short"),
            (17, "short"),
        ],
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "repeated_spans", "passage"
    )
    result_df = repeats.find_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert_spans_match_reference(rows, result_df, 400)
    assert repeats.find_repeats(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(1, 9), (13, 13), (17, 10_000), (40, 100)]
)
def test_small_alphabet_spans_match_reference_across_shard_sizes(
    spark, width, shard_bytes
):
    rng = random.Random(width)
    fragments = ["a", "b", "a" * (width // 4), "ab" * (width // 6), "é"]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(150)))) for i in range(60)
    ]
    result_df = repeats.find_repeats(
        create_documents_df(spark, rows), width, shard_bytes
    )
    assert_spans_match_reference(rows, result_df, width)


def test_passage_shared_by_all_documents_does_not_skew_slices(spark):
    rows = [
        (i, f"{generate_text(i, 40)} {PASSAGE} {generate_text(-i, 40)[::-1]}")
        for i in range(1, 300)
    ]
    docs_df = create_documents_df(spark, rows)
    texts_df = docs_df.select(
        *row_key("doc_id", "text"), F.col("text").cast("binary").alias("passage")
    )
    passages_df = repeats._shared_passages(texts_df, 400)
    slices = repeats._assign_slices(
        passages_df, repeats._oversized_shards(passages_df, 5000)
    ).groupBy("slice")
    assert (
        max(row[1] for row in slices.agg(F.sum(F.length("passage"))).collect())
        < 3 * 5000
    )
    assert_spans_match_reference(
        rows, repeats.find_repeats(docs_df, shard_bytes=5000), 400
    )


def test_remove_repeats_preserves_utf8_boundaries_and_unaffected_rows(spark):
    # The characters around the passage differ between rows but share the UTF-8 bytes next to it.
    rows = [(1, f"one é{PASSAGE}語 two"), (2, f"three ĩ{PASSAGE}誠 four"), (3, PASSAGE)]
    unchanged = [(4, None), (5, ""), (None, generate_text(1, 200))]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + unchanged), "repeated_spans"
    )
    deduped_df = repeats.remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, "one  two"), (2, "three  four"), *unchanged]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def reference_spans_with_words(texts, min_bytes, min_words):
    def iter_ngrams(text):
        words = list(re.finditer(rb"\S+", (text or "").encode()))
        for i in range(len(words) - min_words + 1):
            window = words[i : i + min_words]
            yield tuple(word[0] for word in window), (
                window[0].start(),
                window[-1].end(),
            )

    counts = Counter(ngram for text in texts for ngram, _ in iter_ngrams(text))
    for text, byte_spans in zip(texts, reference_spans(texts, min_bytes)):
        word_spans = [span for ngram, span in iter_ngrams(text) if counts[ngram] > 1]
        merged = []
        for start, end in sorted([*byte_spans, *word_spans]):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        yield tuple(merged)


@pytest.mark.parametrize(("min_words", "shard_bytes"), [(2, 100_000), (51, 400)])
def test_word_spans_are_merged_with_byte_spans(spark, min_words, shard_bytes):
    rng = random.Random(min_words)
    words = ["a"] * (1 + min_words // 4) + ["é\u00a0b"]
    separators = [" ", " ", "\n", "\t \r"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words)
            for _ in range(rng.randrange(150))
        )
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        " \n",
        "語" * 140,
        "ha " * 2000,
        PASSAGE,
        PASSAGE.replace(" ", "\n"),
    ]
    texts += [
        generate_text(1, 51),
        generate_text(1, 51),
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 40_000),
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    result_df = repeats.find_repeats(
        docs_df, shard_bytes=shard_bytes, min_words=min_words
    )
    spans = [
        tuple(map(tuple, row.repeated_spans)) for row in sorted(result_df.collect())
    ]
    assert spans == list(reference_spans_with_words(texts, 400, min_words))


def test_min_words_of_one_is_rejected(spark):
    with pytest.raises(ValueError, match="min_words"):
        repeats.find_repeats(
            create_documents_df(spark, [(1, "word word")]), min_words=1
        )


def test_word_spans_can_be_reported_separately_from_byte_spans(spark):
    texts = [
        None,
        "語" * 140,
        "ha " * 60,
        f"({PASSAGE})",
        PASSAGE,
        PASSAGE.replace(" ", "\n"),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(1, 51)),
        (None, generate_text(1, 51)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "repeated_spans", "repeated_word_spans"
    )
    result_df = repeats.find_repeats(docs_df, min_words=51, words_apart=True)
    assert result_df.columns == docs_df.columns
    assert_spans_match_reference(rows, result_df, 400)
    unreachable_min_bytes = 10_000
    word_spans = reference_spans_with_words(
        [text for _, text in rows], unreachable_min_bytes, 51
    )
    actual = [
        (*row[:2], tuple(map(tuple, row.repeated_word_spans)))
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        (*row, spans) for row, spans in zip(rows, word_spans)
    )
    with pytest.raises(ValueError, match="min_words"):
        repeats.find_repeats(docs_df, words_apart=True)
