"""Approximate nearest neighbour search using a kd-tree over Gaussian random projections.

Implements Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under m Gaussian projections, a pair's squared distance
is multiplied by a chi-square variable with m degrees of freedom. The search visits candidates in
order of projected distance and computes their exact distances. It stops once any vector closer
than the current k-th neighbour would have been found with the configured confidence.

The top levels of the tree are fitted on a bounded sample and partition the vectors into shards;
oversized cells are salted across several. Each query first searches one shard of its own cell, then
probes only the shards that the stopping condition cannot prune.

Duplicates add no search cost. Ties go to the smaller id, so only the k + 1 smallest ids of each
distinct vector need to be indexed, and queries guaranteed to have the same result share one search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import (
    matrices_by_dimension,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from cabcarbon.llm.frames import (
    limit_arrow_batch_size,
    bounded_sample,
    checkpoint_and_cleanup,
    apply_arrow_udf,
    is_valid_vector,
)
from cabcarbon.llm.kd_tree import KdTree
from cabcarbon.operators.joins import join_salted

_LEAF_ROWS = 128
_SAMPLE_ROWS_PER_CELL = 16
_MOST_VERIFIED_AT_ONCE = 1024


@dataclass(frozen=True)
class SearchOptions:
    """Configuration for nearest neighbour search.

    ``confidence`` is the probability of finding a true neighbour, i.e. the expected recall. Each
    task holds one shard of about ``shard_rows`` vectors in memory at a time. The top levels of the
    tree are fitted on the projections of at most ``sample_rows`` vectors.
    """

    projections: int = 12
    confidence: float = 0.99
    shard_rows: int = 16_384
    sample_rows: int = 65_536
    seed: int = 0

    def project(self, vectors: pa.Array) -> np.ndarray:
        points = np.empty((len(vectors), self.projections))
        for rows, matrix in matrices_by_dimension(vectors):
            shape = (matrix.shape[1], self.projections)
            points[rows] = matrix @ np.random.default_rng(self.seed).standard_normal(
                shape
            )
        return points


DEFAULT_OPTIONS = SearchOptions()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    options: SearchOptions = DEFAULT_OPTIONS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and Euclidean ``distance``. Distances are computed on
    the original vectors in double precision, and ties go to the smaller id. A query never matches
    its own id or a vector of a different dimension, and returns fewer than k rows only if there are
    fewer candidates. Rows with a null id or a null, zero or non-finite vector are dropped.
    Duplicate rows count once, and a query id with several vectors uses the smallest in sort order.
    Other columns are ignored.
    """
    if k < 1 or not 0 < options.confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("long"), vector_column).toDF(
            "id", "vector"
        )
        return df.filter(F.isnotnull("id") & is_valid_vector(F.col("vector")))

    indexed = checkpoint_and_cleanup(
        _limit_duplicate_vectors(
            select_valid_vectors(limit_arrow_batch_size(vectors)).distinct(), k + 1
        )
    )
    valid_queries = (
        select_valid_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )

    # A query's id affects its result only if it is indexed. The struct makes the join null-safe.
    indexed_ids = indexed.select("id", F.col("id").alias("own")).distinct()
    valid_queries = checkpoint_and_cleanup(
        valid_queries.join(indexed_ids, "id", "left").withColumn("own", F.struct("own"))
    )
    query_groups = valid_queries.groupBy("vector", "own")
    unique_queries = checkpoint_and_cleanup(
        query_groups.agg(F.min("id").alias("query_id"), F.count("*").alias("count"))
    )
    neighbours = _ranked_neighbours(
        indexed, unique_queries.selectExpr("query_id AS id", "vector"), k, options
    )

    query_mapping = join_salted(
        valid_queries,
        unique_queries.drop("count"),
        ["vector", "own"],
        counts=unique_queries,
    )
    results = join_salted(
        query_mapping.select("id", "query_id"),
        neighbours,
        ["query_id"],
        counts=unique_queries,
    )
    return results.select(F.col("id").alias("query_id"), "rank", "vec_id", "distance")


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per vector. Spark also applies the limit map-side."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= count)
        .drop("place")
    )


def _ranked_neighbours(
    indexed: DataFrame, asked: DataFrame, k: int, options: SearchOptions
) -> DataFrame:
    shards = _fit_shards(indexed, options)
    home_shard = apply_arrow_udf(shards.home, F.struct("id", "vector"), "int")
    indexed = indexed.withColumn("shard", home_shard)
    asked = asked.withColumns({"shard": home_shard, "bound": F.lit(math.inf)})

    home_results = checkpoint_and_cleanup(_search(indexed, asked, k, options))
    kth_distance = F.when(F.count("*") == k, F.max("distance"))
    bounds = home_results.groupBy(F.col("query_id").alias("id")).agg(
        kth_distance.alias("kth")
    )
    asked = asked.join(bounds, "id", "left").withColumn(
        "bound", F.coalesce("kth", "bound")
    )
    candidate_shards = apply_arrow_udf(
        shards.within_reach, F.struct("vector", "shard", "bound"), "array<int>"
    )
    fanout_queries = asked.select(
        "id", "vector", F.explode(candidate_shards).alias("shard"), "bound"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        home_results.unionByName(_search(indexed, fanout_queries, k, options))
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(F.col("rank") <= k)
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        half, shape = value / 2, degrees / 2
        powers = (shape + term for term in range(int(2 * value) + 60))
        return sum(
            math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _fit_shards(vectors: DataFrame, options: SearchOptions) -> _Shards:
    def project(batch: pa.Array) -> pa.Array:
        return pa.array(list(options.project(batch)), pa.list_(pa.float64()))

    total_rows = vectors.count()
    projection = apply_arrow_udf(project, F.col("vector"), "array<double>")
    sample = bounded_sample(
        vectors, total_rows, options.sample_rows, "id", "vector", keep=projection
    )
    points = sample.toArrow().column(0).combine_chunks().flatten().to_numpy()
    return _Shards(points.reshape(-1, options.projections), total_rows, options)


class _Shards:
    """Top-level kd-tree partitioner. Each cell's shard count is estimated from the sample."""

    def __init__(
        self, sample: np.ndarray, total_rows: int, options: SearchOptions
    ) -> None:
        self._options = options
        self._stretch = chi_square_quantile(options.confidence, options.projections)
        target_cells = 2 * total_rows // options.shard_rows
        self._tree = KdTree(
            sample, min(target_cells, len(sample) // _SAMPLE_ROWS_PER_CELL)
        )
        sample_counts = np.bincount(
            self._tree.leaf_of(sample), minlength=self._tree.leaves
        )
        estimated_rows = sample_counts * (total_rows / max(1, len(sample)))
        self._counts = np.maximum(
            1, np.ceil(estimated_rows / options.shard_rows)
        ).astype(np.int64)
        self._first = lengths_to_offsets(self._counts)

    def home(self, rows: pa.Array) -> pa.Array:
        cells = self._tree.leaf_of(self._options.project(rows.field("vector")))
        salts = combine_hashes(
            rows.field("id").to_numpy().view(np.uint64), 0
        ) >> np.uint64(32)
        return pa.array(
            self._first[cells] + salts.view(np.int64) % self._counts[cells], pa.int32()
        )

    def within_reach(self, queries: pa.Array) -> pa.Array:
        """Return each query's non-home shards that may contain a vector within its ``bound``."""
        points = self._options.project(queries.field("vector"))
        radii = self._stretch * queries.field("bound").to_numpy() ** 2
        candidate_shards = []
        for point, radius, home_shard in zip(
            points, radii, queries.field("shard").to_numpy()
        ):
            cells = self._tree.leaves_within(
                point, radius + _squared_rounding_tolerance(point)
            )
            shards = concat_ranges(self._first[cells], self._counts[cells])
            candidate_shards.append(shards[shards != home_shard])
        return pa.array(candidate_shards, pa.list_(pa.int32()))


def _squared_rounding_tolerance(point: np.ndarray) -> float:
    """Return an upper bound on the squared rounding error between projections of equal vectors."""
    return 1e-20 * float(point @ point)


def _search(
    indexed: DataFrame, queries: DataFrame, k: int, options: SearchOptions
) -> DataFrame:
    """Partition by shard and search, loading each shard's vectors before streaming its queries."""
    return (
        indexed.unionByName(queries, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.isnotnull("bound"), "id")
        .mapInArrow(
            partial(_search_shards, k=k, options=options),
            "query_id long, vec_id long, distance double",
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, options: SearchOptions
) -> Iterator[pa.RecordBatch]:
    shard, vector_batches, indexes = None, [], {}
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(2 * shards + is_query)):
            if shards[start] != shard:
                shard = shards[start]
                vector_batches = []
                indexes = {}
            if not is_query[start]:
                vector_batches.append(batch[start:end])
                continue
            if vector_batches:
                indexes = _Index.by_length(pa.concat_batches(vector_batches), options)
                vector_batches = []
            yield from _search_query_batch(batch[start:end], indexes, k, options)


def _search_query_batch(
    queries: pa.RecordBatch, indexes: dict[int, _Index], k: int, options: SearchOptions
) -> Iterator[pa.RecordBatch]:
    ids = queries["id"].to_numpy()
    bounds = queries["bound"].to_numpy()
    points = options.project(queries["vector"])
    for rows, vectors in matrices_by_dimension(queries["vector"]):
        if index := indexes.get(vectors.shape[1]):
            query_args = zip(ids[rows], vectors, points[rows], bounds[rows])
            neighbour_ids, distances = zip(
                *(index.search(*query, k) for query in query_args)
            )
            yield pa.record_batch(
                {
                    "query_id": np.repeat(
                        ids[rows], [len(matches) for matches in neighbour_ids]
                    ),
                    "vec_id": np.concatenate(neighbour_ids),
                    "distance": np.concatenate(distances),
                }
            )


@dataclass(frozen=True)
class _Index:
    """In-memory index of a shard's vectors that have the same dimension."""

    ids: np.ndarray
    vectors: np.ndarray
    tree: KdTree
    stretch: float

    @classmethod
    def by_length(
        cls, shard: pa.RecordBatch, options: SearchOptions
    ) -> dict[int, _Index]:
        ids = shard["id"].to_numpy()
        points = options.project(shard["vector"])
        quantile = chi_square_quantile(options.confidence, options.projections)
        indexes = {}
        for rows, vectors in matrices_by_dimension(shard["vector"]):
            tree = KdTree(points[rows], len(rows) // _LEAF_ROWS)
            indexes[vectors.shape[1]] = cls(ids[rows], vectors, tree, quantile)
        return indexes

    def search(
        self, query_id: int, vector: np.ndarray, point: np.ndarray, bound: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and distances of up to k approximate nearest neighbours within ``bound``."""
        best_ids = np.empty(0, np.int64)
        best_distances = np.empty(0)
        batch_size = 4 * k
        tolerance = _squared_rounding_tolerance(point)
        for rows, projected, searched_radius in self.tree.nearest_first(point):
            while len(rows) and not projected[0] > self.stretch * bound**2 + tolerance:
                ids = self.ids[rows[:batch_size]]
                deltas = self.vectors[rows[:batch_size]]
                deltas -= vector
                distances = np.sqrt(np.square(deltas, out=deltas).sum(axis=1))
                if (is_candidate := (distances <= bound) & (ids != query_id)).any():
                    best_ids = np.concatenate([best_ids, ids[is_candidate]])
                    best_distances = np.concatenate(
                        [best_distances, distances[is_candidate]]
                    )
                    order = np.lexsort((best_ids, best_distances))[:k]
                    best_ids = best_ids[order]
                    best_distances = best_distances[order]
                    bound = best_distances[-1] if len(best_distances) == k else bound
                rows = rows[batch_size:]
                projected = projected[batch_size:]
                batch_size = min(2 * batch_size, _MOST_VERIFIED_AT_ONCE)
            if searched_radius > self.stretch * bound**2 + tolerance:
                break
        return best_ids, best_distances
