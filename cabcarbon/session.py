"""Spark session setup, partition tuning, checkpointing and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Queries share most of their generated code; cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# A trip takes about ten times more space in a sort or aggregation than it does in Parquet.
TASK_BYTES = 16 * 1024 * 1024
# Similar trips compress far better, so a byte limit alone does not bound the row count.
TASK_ROWS = 1_000_000
_IDS_PER_TASK = 1 << 33
_FILES_PER_TASK = 16
# Each open file has a few MB of buffers that cannot be spilled.
_MAX_OPEN_FILES = 16
_SIZING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library also works with any session."""
    builder = SparkSession.builder.appName("cabcarbon")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def tune_partitions_by_size(df: DataFrame) -> DataFrame:
    """Tune the session so that larger inputs produce more tasks rather than larger tasks.

    Each task reads about ``TASK_BYTES`` of Parquet. Shuffles use two partitions per ``TASK_BYTES``
    of input, which adaptive execution coalesces only if they are tiny. Partitioned writes use
    concurrent writers and fall back to sorting once ``_MAX_OPEN_FILES`` files are open. The
    settings persist because the scan is lazy; settings that are already finer are preserved.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    if size_bytes <= TASK_BYTES:
        return df
    with _SIZING_LOCK:
        sql_conf = spark._jsparkSession.sessionState().conf()
        if sql_conf.filesMaxPartitionBytes() > TASK_BYTES:
            open_cost = min(
                sql_conf.filesOpenCostInBytes(), TASK_BYTES // _FILES_PER_TASK
            )
            spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
            spark.conf.set("spark.sql.files.openCostInBytes", open_cost)
        if sql_conf.defaultNumShufflePartitions() < (
            num_partitions := 2 * size_bytes // TASK_BYTES
        ):
            spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        min_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
        _ensure_conf_at_least(
            spark,
            "spark.sql.adaptive.coalescePartitions.minPartitionNum",
            min_partitions,
        )
    enable_concurrent_writers(spark)
    return df


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let partitioned writes keep up to ``_MAX_OPEN_FILES`` files open instead of sorting first."""
    _ensure_conf_at_least(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
    )


def exceeds_one_task(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the scan exceeds ``TASK_BYTES``."""
    return _estimate_size_bytes(df) > TASK_BYTES


def tune_partitions_by_rows(df: DataFrame) -> bool:
    """Increase the number of input partitions if any task would read over ``TASK_ROWS`` rows.

    Returns False if a task still exceeds twice that limit, since row groups cannot be split. The
    setting persists on the session, as with ``tune_partitions_by_size``.
    """
    if not _any_task_exceeds_rows(df, TASK_ROWS):
        return True
    spark = df.sparkSession
    min_partitions = max(
        4 * df.count() // TASK_ROWS, spark.sparkContext.defaultParallelism
    )
    with _SIZING_LOCK:
        _ensure_conf_at_least(spark, "spark.sql.files.minPartitionNum", min_partitions)
    return not _any_task_exceeds_rows(df, 2 * TASK_ROWS)


def _any_task_exceeds_rows(df: DataFrame, max_rows: int) -> bool:
    """Check whether any partition exceeds ``max_rows``, without reading columns or shuffling."""
    partition_row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    return bool(df.select().where(partition_row_index == max_rows).collect())


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _ensure_conf_at_least(spark: SparkSession, key: str, min_value: int) -> None:
    if int(spark.conf.get(key, None) or 0) < min_value:
        spark.conf.set(key, min_value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabcarbon-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_shuffles(df: DataFrame) -> DataFrame:
    """Eagerly run the shuffle stages of ``df`` so that later actions reuse the shuffle files.

    Nothing else is persisted, and output lost with an executor is recomputed. The result has no
    size statistics, which also stops size estimates from compounding across iterative joins.
    """
    jsession = df.sparkSession._jsparkSession
    jdf = df._jdf
    materialized_jdf = jsession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(materialized_jdf, df.sparkSession)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a job report."""
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run independent actions concurrently so that straggler tasks overlap with other work.

    ``at_once`` limits the concurrency. If an action fails, those still queued are cancelled.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        thread_targets = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), thread_targets))
