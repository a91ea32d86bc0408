"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from cabcarbon.llm import simhash
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    connected_components,
    create_documents_df,
    get_min_id,
    generate_text,
    create_df,
    with_conflicting_columns,
)

ORIGINAL = generate_text(1, 2000)
ROWS = [
    *[
        (5, ORIGINAL),
        (6, f"{ORIGINAL} postscript"),
        (4, ORIGINAL.replace(" ", " \t\r\n\v\f")),
    ],
    *[
        (7, None),
        (8, ""),
        (9, " \n"),
        (10, "Few WORDS"),
        (11, "few  words"),
        (12, "few\xa0words"),
    ],
    *[
        (13, "É"),
        (14, "é"),
        (15, "a b c d e"),
        (16, "same " * 50),
        (17, generate_text(2, 100_000)),
    ],
    *[
        (None, ORIGINAL),
        (None, "only without an id"),
        (18, "twice"),
        (18, "twice"),
        (18, "other"),
    ],
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_components(ids, fingerprints, radius):
    edges = (
        (i, j)
        for i, j in combinations(range(len(ids)), 2)
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    )
    components = connected_components(len(ids), edges)
    return [
        (*row, get_min_id(ids, component))
        for *row, component in zip(ids, fingerprints, components)
    ]


def test_simhash_components_handles_edge_cases(spark):
    ids, texts = zip(*ROWS)
    expected = reference_components(
        ids, [reference_fingerprint(text) for text in texts], 4
    )
    assert [row[2] for row in expected[:6]] == [4, 4, 4, 7, 7, 7]
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS), "fingerprint")
    assert_same_rows(simhash.simhash_components(docs_df).collect(), expected)
    assert simhash.simhash_components(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("radius", "bucket_rows"), [(0, 2048), (3, 70), (4, 2048), (4, 9), (7, 4)]
)
def test_components_match_reference_for_chains_and_skewed_buckets(
    spark, radius, bucket_rows
):
    rng = random.Random(radius)

    def flip_bits(bits, count, bit_width=64):
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    chain = [2**64 - 1]
    for _ in range(100):
        chain.append(flip_bits(chain[-1], radius))
    unsigned = [
        *[0, 1, *centres, *chain],
        *(
            flip_bits(centre, radius + extra_bits)
            for centre in centres
            for extra_bits in (0, 1)
        ),
        *(flip_bits(centres[0], radius + 3, bit_width=30) for _ in range(300)),
    ]
    fingerprints = list(map(signed, unsigned))
    ids = rng.sample(range(5000), len(unsigned))
    fingerprints_df = create_df(
        spark, zip(ids, fingerprints), "doc_id long, fingerprint long"
    )
    actual = simhash.fingerprint_components(fingerprints_df, radius, bucket_rows)
    actual = actual.select("doc_id", "fingerprint", "component_id").collect()
    assert_same_rows(actual, reference_components(ids, fingerprints, radius))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [ROWS[i] for i in (2, 3, 6, 8, 9, 10, 11, 12, 13, 15, 16, 18)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []
