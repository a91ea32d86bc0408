"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and projection never increases that distance. Distinct vectors are sorted by cell in a grid of width
epsilon over the leading principal axes. Intervals of the sorted data are joined recursively,
pruning pairs whose bounding boxes are more than epsilon apart. There are no false negatives.

Spark runs the recursion down to blocks of bounded size, and tasks continue it within each block
pair. Tasks return link counts and a spanning forest rather than every matching pair. Pruning
efficiency depends on how much of the variance the leading axes explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.llm.arrays import UnionFind, matrices_by_dimension
from cabcarbon.llm.frames import (
    limit_arrow_batch_size,
    checkpoint_and_cleanup,
    apply_arrow_udf,
    is_valid_vector,
    with_component_ids,
)
from cabcarbon.operators.joins import join_salted

MIN_COSINE = 0.98
GRID_AXES = 8
BLOCK_ROWS = 2048

# PCA uses only this many leading dimensions, to bound the size of the covariance matrix. Similarity
# is always computed on the full vectors.
_AXIS_COMPONENTS = 1024
_PARTS_PER_INTERVAL = 32
_LEAF_ROWS = 128

# The low bits of a monotonically increasing id hold the row number within its partition.
_ROW_BITS = 33


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_axes: int = GRID_AXES,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension and cosine similarity >= ``min_cosine``.

    Returns, for each input row, ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether the two ids are
    equal). Rows with a null label or a null, zero or non-finite vector have no links. Duplicate
    rows are preserved and link to each other. Rows with a null id link normally, but are marked
    ``kept`` only if every id in their component is null. Other columns are ignored; ``grid_axes``
    and ``block_rows`` affect only performance.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1")
    label = F.col(label_column) if label_column else F.lit("")
    vector = F.col(vector_column)
    group = F.when(
        is_valid_vector(vector),
        F.concat(F.size(vector), F.lit(":"), label.cast("string")),
    )
    df = (
        limit_arrow_batch_size(vectors)
        .select(id_column, group, vector)
        .toDF("vec_id", "group", "vector")
    )
    valid_df = df.filter(F.isnotnull("group"))

    epsilon = math.sqrt(2 - 2 * min_cosine + 1e-12)
    sorted_df = _sort_by_grid(valid_df, _principal_axes(valid_df, grid_axes), epsilon)
    edges = checkpoint_and_cleanup(
        _candidate_block_pairs(sorted_df, grid_axes, block_rows, epsilon).mapInArrow(
            partial(_join_blocks, min_cosine=min_cosine, epsilon=epsilon),
            "source long, target long, links long",
        )
    )
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = with_component_ids(sorted_df.select("node", "first_id"), edges)
    nodes = sorted_df.join(components, "node").join(degrees, "node", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    key_counts = sorted_df.withColumnRenamed("copies", "count")
    linked_df = join_salted(valid_df, nodes, ["group", "vector"], counts=key_counts)
    linked_df = linked_df.select("vec_id", n_links, "component_id")
    invalid_df = df.filter(F.isnull("group")).select("vec_id", F.lit(0), "vec_id")
    result = linked_df.union(invalid_df).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms, scaled exactly by powers of two to avoid overflow when squared."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _leading_components(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for rows, matrix in matrices_by_dimension(vectors):
        matrix, norms = _rescale_vectors(matrix)
        yield rows, matrix[:, :_AXIS_COMPONENTS] / norms[:, None]


def _principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as columns, zero-padded to ``n_axes``."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend a 1 to each vector so the first row holds the count and per-dimension sums.
        sums = np.zeros((_AXIS_COMPONENTS + 1,) * 2)
        for batch in batches:
            for _, unit_vectors in _leading_components(batch["vector"]):
                padded = np.pad(unit_vectors, ((0, 0), (1, 0)), constant_values=1)
                sums[: padded.shape[1], : padded.shape[1]] += padded.T @ padded
        rows, columns = np.nonzero(np.tril(sums))
        yield pa.record_batch(
            {"row": rows, "column": columns, "sum": sums[rows, columns]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_moments, "row long, column long, sum double"
    )
    totals = partial_sums.groupBy("row", "column").sum("sum").toArrow()
    axes = np.zeros((_AXIS_COMPONENTS, n_axes))
    if len(totals):
        rows, columns, values = (column.to_numpy() for column in totals.columns)
        sums = np.zeros((rows.max() + 1,) * 2)
        sums[rows, columns] = values
        scatter = sums[1:, 1:] - np.outer(sums[1:, 0], sums[1:, 0]) / sums[0, 0]
        top_axes = np.linalg.eigh(scatter, UPLO="L")[1][:, ::-1][:, :n_axes]
        axes[: top_axes.shape[0], : top_axes.shape[1]] = top_axes
    return axes


def _sort_by_grid(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Deduplicate vectors, adding a projected ``point`` and a ``node`` id in grid order."""

    def project(batch: pa.Array) -> pa.Array:
        points = np.empty((len(batch), axes.shape[1]))
        for rows, unit_vectors in _leading_components(batch):
            points[rows] = unit_vectors @ axes[: unit_vectors.shape[1]]
        return pa.array(list(points), pa.list_(pa.float64()))

    cells = [F.floor(F.col("point")[axis] / epsilon) for axis in range(axes.shape[1])]
    sort_keys = ["group", *cells, F.xxhash64("vector")]
    return checkpoint_and_cleanup(
        vectors.groupBy("group", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("point", apply_arrow_udf(project, F.col("vector"), "array<double>"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("node", F.monotonically_increasing_id())
    )


def _candidate_block_pairs(
    sorted_df: DataFrame, n_axes: int, block_rows: int, epsilon: float
) -> DataFrame:
    """Return the ``left`` and ``right`` block pairs that remain after bounding-box pruning."""
    partition_id = F.shiftright("node", _ROW_BITS)
    local_block = F.floor(F.col("node") % 2**_ROW_BITS / block_rows)
    n_partitions, stride = sorted_df.select(
        F.max(partition_id) + 1, F.max(local_block) + 1
    ).first()
    blocked_df = sorted_df.withColumn(
        "block", partition_id * (stride or 1) + local_block
    )

    def compute_bounds(
        df: DataFrame, n_blocks: int, low_column: str, high_column: str
    ) -> DataFrame:
        return df.groupBy(
            "group", F.floor(F.col("block") / n_blocks).alias("block")
        ).agg(
            F.array(*(F.min(F.col(low_column)[axis]) for axis in range(n_axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_column)[axis]) for axis in range(n_axes))).alias(
                "high"
            ),
        )

    blocks = checkpoint_and_cleanup(compute_bounds(blocked_df, 1, "point", "point"))
    widths = [1]
    while widths[-1] < (n_partitions or 1) * (stride or 1):
        widths.append(widths[-1] * _PARTS_PER_INTERVAL)
    pairs = blocks.selectExpr("group", "0L AS first", "0L AS second").distinct()
    for width in reversed(widths[:-1]):
        pairs = _refine_interval_pairs(
            pairs, compute_bounds(blocks, width, "low", "high"), n_axes, epsilon
        )

    members = F.sort_array(
        F.collect_list(F.struct("node", "copies", "point", "vector"))
    )
    block_members = blocked_df.groupBy("group", "block").agg(members)
    return (
        pairs.join(block_members.toDF("group", "first", "left"), ["group", "first"])
        .join(block_members.toDF("group", "second", "right"), ["group", "second"])
        .select("left", "right")
    )


def _refine_interval_pairs(
    pairs: DataFrame, subintervals: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Expand interval pairs by one level, keeping the subinterval pairs within ``epsilon``."""

    def build_join_side(name: str) -> DataFrame:
        parent = F.floor(F.col("block") / _PARTS_PER_INTERVAL).alias(name)
        return subintervals.select(
            "group", parent, F.struct("block", "low", "high").alias(f"{name}_part")
        )

    left = F.col("first_part")
    right = F.col("second_part")
    gaps = (
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0),
        )
        for axis in range(n_axes)
    )
    return (
        pairs.join(build_join_side("first"), ["group", "first"])
        .join(build_join_side("second"), ["group", "second"])
        .filter(
            (left.block <= right.block) & (sum(gap * gap for gap in gaps) <= epsilon**2)
        )
        .select("group", left.block.alias("first"), right.block.alias("second"))
    )


class _Interval:
    """A contiguous row range and its bounding box, recursively halved down to leaf size."""

    def __init__(self, points: np.ndarray, start: int, end: int) -> None:
        self.rows = slice(start, end)
        self.low, self.high = points[self.rows].min(axis=0), points[self.rows].max(
            axis=0
        )
        self.halves = []
        if end - start > _LEAF_ROWS:
            middle = (start + end) // 2
            self.halves = [
                _Interval(points, start, middle),
                _Interval(points, middle, end),
            ]

    def near_leaves(
        self, other: _Interval, epsilon: float
    ) -> Iterator[tuple[slice, slice]]:
        gaps = np.maximum(np.maximum(self.low - other.high, other.low - self.high), 0)
        if self.rows.start >= other.rows.stop or gaps @ gaps > epsilon**2:
            return
        if not self.halves and not other.halves:
            yield self.rows, other.rows
            return
        for left, right in product(self.halves or [self], other.halves or [other]):
            yield from left.near_leaves(right, epsilon)


def _join_blocks(
    batches: Iterator[pa.RecordBatch], min_cosine: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            yield _join_block_pair(left.values, right.values, min_cosine, epsilon)


def _join_block_pair(
    left: pa.Array, right: pa.Array, min_cosine: float, epsilon: float
) -> pa.RecordBatch:
    """Return each linked node (``source``), its union-find root (``target``) and its link count."""
    members = (
        left if left[0]["node"] == right[0]["node"] else pa.concat_arrays([left, right])
    )
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    [(_, points)], [(_, vectors)] = (
        matrices_by_dimension(members.field(name)) for name in ("point", "vector")
    )
    vectors, norms = _rescale_vectors(vectors)
    left_interval = _Interval(points, 0, len(left))
    right_interval = _Interval(points, len(members) - len(right), len(members))

    forest = UnionFind(len(members))
    link_counts = np.zeros(len(members), np.int64)
    for left_rows, right_rows in left_interval.near_leaves(right_interval, epsilon):
        cosines = (
            vectors[left_rows]
            @ vectors[right_rows].T
            / np.outer(norms[left_rows], norms[right_rows])
        )
        is_match = (
            np.triu(cosines >= min_cosine, 1)
            if left_rows == right_rows
            else cosines >= min_cosine
        )
        if is_match.any():
            link_counts[left_rows] += is_match @ copies[right_rows]
            link_counts[right_rows] += copies[left_rows] @ is_match
            left_idx, right_idx = np.nonzero(is_match)
            forest.link(left_rows.start + left_idx, right_rows.start + right_idx)
    targets, (rows, roots) = nodes.copy(), forest.edges()
    targets[rows] = nodes[roots]
    return pa.record_batch(
        {"source": nodes, "target": targets, "links": link_counts}
    ).filter(link_counts > 0)
