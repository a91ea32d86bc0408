"""Shared sources and startup helpers for streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cabcarbon.schema import FEED_SCHEMA, FLEETS, Fleet
from cabcarbon.session import session_settings
from cabcarbon.sources.monthly_files import fleet_glob
from cabcarbon.sources.warehouse import Warehouse

# A sink writes one micro-batch. It must be idempotent for a given batch ID.
Sink = Callable[[Warehouse, DataFrame, int], object]

# RocksDB keeps large state on executor disks rather than on the heap, and changelog checkpointing
# writes only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# A stream copies the session config on startup, so streams must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Without a trigger ``interval``, such as '1 minute', it processes the available data and stops.
    ``shuffle_partitions`` overrides the session config, but state keeps its original partitioning.
    """

    interval: str | None = None
    max_files_per_batch: int = 1000
    shuffle_partitions: int | None = None


DEFAULT_OPTIONS = StreamOptions()


def read_file_stream(
    spark: SparkSession, landing: str, options: StreamOptions
) -> DataFrame:
    """Stream the ``fleet`` and ``path`` of each file in a landing directory without opening it."""

    def read_fleet_paths(fleet: Fleet) -> DataFrame:
        reader = (
            _create_stream_reader(spark, options)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        files_df = reader.load(fleet_glob(landing, fleet))
        return files_df.select(F.lit(fleet.name).alias("fleet"), "path")

    return reduce(DataFrame.union, map(read_fleet_paths, FLEETS))


def read_message_stream(
    spark: SparkSession, inbox: str, options: StreamOptions
) -> DataFrame:
    """Stream feed messages from a directory of Parquet files."""
    return _create_stream_reader(spark, options).schema(FEED_SCHEMA).parquet(inbox)


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    sink: Sink,
    options: StreamOptions,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``sink``.

    The checkpoint is stored in the warehouse alongside the output tables, so a stream restarted
    with the same name resumes where it left off.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(Warehouse(batch.sparkSession, warehouse.root), batch, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    settings = dict(_ROCKSDB_STATE_CONF) if large_state else {}
    if options.shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.shuffle_partitions)
    with _STREAM_START_LOCK, session_settings(warehouse.spark, settings):
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{warehouse.path('_checkpoints')}/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch within a ``with`` block so multiple writes compute it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _create_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=options.max_files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
