"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.graphs import connected_components
from cabcarbon.operators.joins import join_salted
from cabcarbon.session import checkpoint_dataframe, session_settings

ROW_KEY = ["id_hash", "text_hash"]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DROP_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB, unless a limit is already configured.

    A task's working arrays can be tens of times larger than its input batch.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "4m")
    return df


def apply_arrow_udf(
    function: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``function`` to ``column`` as an Arrow UDF with the given Spark return type."""

    def apply(batch: pa.Array) -> pa.Array:
        return function(batch)

    return F.arrow_udf(apply, return_type)(column)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files."""
    with session_settings(df.sparkSession, _DROP_SHUFFLE_FILES):
        # The setting is captured when a DataFrame is created, not at execution, hence the select.
        return checkpoint_dataframe(df.select("*"))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Return the two non-null ``ROW_KEY`` hash columns that identify a row by id and text."""
    return [
        F.xxhash64(id_column).alias("id_hash"),
        F.xxhash64(text_column).alias("text_hash"),
    ]


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, *keys: str, keep: Column
) -> DataFrame:
    """Sample the ``keep`` column from about ``max_rows`` of ``total_rows`` rows, never more.

    Rows are selected by a hash of the ``keys`` columns, so the sample is deterministic.
    """
    sample_df = df.filter(
        F.pmod(F.xxhash64(*keys), F.lit(max(1, total_rows))) < max_rows
    )
    sample_df = checkpoint_and_cleanup(
        sample_df.select(F.xxhash64(*keys).alias("draw"), keep)
    )
    return sample_df.orderBy("draw").limit(max_rows).drop("draw")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, and that every component is finite."""
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    has_no_nulls = ~F.exists(vector, lambda component: component.isNull())
    return F.coalesce(has_no_nulls & (max_abs > 0) & (max_abs < math.inf), F.lit(False))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component."""
    node_roots = nodes.join(connected_components(edges), "node", "left")
    node_roots = node_roots.withColumn("root", F.coalesce("root", "node"))
    aggregations = F.min("first_id").alias("component_id"), F.count("*").alias("count")
    roots = checkpoint_and_cleanup(node_roots.groupBy("root").agg(*aggregations))
    return join_salted(node_roots, roots.drop("count"), ["root"], counts=roots).drop(
        "root"
    )
