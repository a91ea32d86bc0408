"""Tests for the kd-tree and nearest neighbour search against brute-force distances."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cabcarbon.llm import neighbours
from cabcarbon.llm.kd_tree import KdTree
from cabcarbon.llm.neighbours import (
    SearchOptions,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.made_up import create_embeddings_df, with_conflicting_columns


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = 10 * rng.standard_normal((60, 32))
    return centres[rng.integers(60, size=count)] + 0.1 * rng.standard_normal(
        (count, 32)
    )


@pytest.mark.parametrize(("degrees", "value"), [(1, 6.635), (6, 16.812), (12, 26.217)])
def test_chi_square_quantiles_match_reference_values(degrees, value):
    assert chi_square_quantile(0.99, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_kd_tree_yields_each_point_once_in_distance_order(count):
    points = np.random.default_rng(1).integers(-4, 5, (count, 3)).astype(float)
    query = np.ones(3)
    batches = list(KdTree(points, leaves=64).nearest_first(query))
    indices, distances = (
        np.concatenate([batch[i] for batch in batches]) for i in (0, 1)
    )
    assert sorted(indices) == list(range(count))
    assert distances.tolist() == ((points[indices] - query) ** 2).sum(axis=1).tolist()
    assert distances.tolist() == sorted(distances)


@pytest.mark.parametrize("shape", ["even", "clustered", "one third alike"])
def test_recall_across_shards(spark, shape):
    vectors = np.random.default_rng(2).standard_normal((3000, 32))
    vectors = (
        generate_clustered_vectors(3000) if shape == "clustered" else vectors
    ).astype(np.float32)
    if shape == "one third alike":
        vectors[::3] = vectors[0]
    df = create_embeddings_df(
        spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    )
    queries_df = df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(df, queries_df, 10, SearchOptions(shard_rows=300))
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, 3000, 20))
    for query_id, top_k in neighbours_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id], ids = math.inf, [row.vec_id for row in top_k]
        assert [row["rank"] for row in top_k] == list(range(1, 11))
        assert [row.distance for row in top_k] == pytest.approx(
            distances[ids], rel=1e-12
        )
        assert ids == sorted(ids, key=lambda vec_id: (distances[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits >= 0.97 * 10 * len(neighbours_by_query)


def test_deduplication_reduces_search_inputs_and_keeps_results_exact(
    spark, monkeypatch
):
    input_counts = []
    original_search = neighbours._ranked_neighbours

    def search_spy(index_df, queries_df, *args):
        input_counts.extend([index_df.count(), queries_df.count()])
        return original_search(index_df, queries_df, *args)

    monkeypatch.setattr(neighbours, "_ranked_neighbours", search_spy)
    duplicates = [(vec_id, [1.0, 0.0]) for vec_id in range(500)]
    df = create_embeddings_df(
        spark, [*duplicates, (500, [1.0, 2.0]), (400, [1.0, 5.0])]
    )
    expected = [
        (query_id, rank, vec_id, 2.0 * (query_id == 500))
        for query_id in range(501)
        for rank, vec_id in enumerate(sorted({0, 1, 2} - {query_id})[:2], start=1)
    ]
    assert_same_rows(nearest_neighbours(df, df, k=2).collect(), expected)
    assert input_counts == [5, 6]


def test_limits_duplicate_vectors_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id", "array(float(id % 2)) AS vector")
    assert (
        "Partial"
        in get_executed_plan(neighbours._limit_duplicate_vectors(df, 3)).rpartition(
            "Exchange"
        )[2]
    )


def test_stopping_criterion_prunes_most_shards():
    options = SearchOptions(shard_rows=100)
    vectors = pa.array(list(generate_clustered_vectors(6400)))
    shards = neighbours._Shards(options.project(vectors), 6400, options)
    fields = [vectors[:50], np.full(50, -1), np.ones(50)]
    candidates = shards.within_reach(
        pa.StructArray.from_arrays(fields, ["vector", "shard", "bound"])
    )
    assert 1 <= len(candidates.flatten()) / 50 < 0.1 * 128


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *[
            (1, [1.0, 0.0]),
            (3, [1.0, 3.0]),
            (2, [1.0, -3.0]),
            (2, [1.0, -3.0]),
            (4, [1.0]),
        ],
        *[(None, [1.0, 0.5]), *enumerate(invalid_vectors, start=5)],
    ]
    df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "rank", "distance", "bound"
    )
    expected = [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (2, 1, 1, 3.0), (2, 2, 3, 6.0)]
    assert_same_rows(
        nearest_neighbours(df, df.filter("vec_id <> 3")).collect(), expected
    )
    assert nearest_neighbours(df.limit(0), df).collect() == []
    assert nearest_neighbours(df, df.limit(0)).collect() == []
