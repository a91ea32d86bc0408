"""Tests for the grid order similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.llm import embedding_dedup
from cabcarbon.llm.embedding_dedup import embedding_components
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    connected_components,
    create_embeddings_df,
    create_df,
    with_conflicting_columns,
)


def reference_dedup(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    roots = map(
        min, connected_components(len(vectors), np.argwhere(adjacency).tolist())
    )
    return [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]


@pytest.mark.parametrize(
    ("length", "block_rows"), [(3, 10), (5, 300), (40, 2048), (1100, 64)]
)
def test_matches_reference_on_chains_dense_clusters_and_duplicates(
    spark, length, block_rows
):
    rng = np.random.default_rng(length)
    vectors = rng.standard_normal((900, length))
    for i in range(1, 100):
        vectors[i] = vectors[i - 1] + 0.18 * rng.standard_normal(length)
    vectors[300:600] = vectors[300] + 0.13 * rng.standard_normal((300, length))
    vectors[600:700] = vectors[300:305].repeat(20, axis=0) * rng.choice(
        [1, 4], (100, 1)
    )
    vectors = rng.permutation(vectors.astype(np.float32))
    labels = rng.choice([1, 1, 1, 2], 900)
    df = create_embeddings_df(spark, zip(range(900), vectors.tolist(), labels.tolist()))
    actual = embedding_components(df, block_rows=block_rows).collect()
    assert_same_rows(actual, reference_dedup(vectors, labels))


def test_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 2 * math.pi, 2000, endpoint=False)
    circle = [
        (i, [0.0, math.cos(angle), math.sin(angle)]) for i, angle in enumerate(angles)
    ]
    df = create_df(spark, circle, "vec_id long, vector array<double>").withColumn(
        "group", F.lit("")
    )
    sorted_df = embedding_dedup._sort_by_grid(
        df, embedding_dedup._principal_axes(df, 2), 0.2
    )
    assert (
        100
        <= embedding_dedup._candidate_block_pairs(sorted_df, 2, 20, 0.2).count()
        < 0.2 * 100 * 101 / 2
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, start=10)
    ]
    singletons += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0], 1),
    ]
    duplicates = [
        (2, [1e30, 0.0], 1),
        (1, [1e-30, -0.0], 1),
        (1, [1e-30, 0.0], 1),
        (None, [9, 1.0], 1),
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, singletons + duplicates), "n_links", "copies"
    )
    expected = [(2, 3, 1, False), (1, 3, 1, True), (1, 3, 1, True), (None, 3, 1, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert_same_rows(embedding_components(df).collect(), expected)
    assert embedding_components(df.limit(0)).collect() == []
