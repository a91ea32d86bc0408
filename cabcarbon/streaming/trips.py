"""Streaming jobs over incoming trip files: ingestion, data quality monitoring and live reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.analytics.trends import monthly_totals
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators.emissions import filter_with_pickup_and_co2, transform_trips
from cabcarbon.operators.reports import (
    bucket_totals,
    extreme_buckets,
    top_trips_per_zone,
)
from cabcarbon.quality.audits import combine_vendor_alerts, vendor_alerts
from cabcarbon.schema import FLEETS, TRIP_COLUMNS
from cabcarbon.session import run_concurrently
from cabcarbon.sources.batch_table import BatchTable
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.summary_table import SummaryTable
from cabcarbon.sources.warehouse import FACTORS, TRANSFORMED_TRIPS, Warehouse
from cabcarbon.streaming.arrivals import (
    collect_trip_files,
    read_files,
    validate_file_schemas,
)
from cabcarbon.streaming.repeats import SeenTrips
from cabcarbon.streaming.runtime import (
    DEFAULT_OPTIONS,
    Sink,
    StreamOptions,
    read_file_stream,
    cached,
    start_stream,
)

LIVE_TRIPS = replace(TRANSFORMED_TRIPS, name="live_transformed_trips")
LIVE_MONTHLY_TOTALS = "live_monthly_totals"
LIVE_BUCKET_TOTALS = "live_bucket_totals"
LIVE_FINDINGS = "live_findings"
LIVE_TOP_TRIPS = "live_top_trips"
VENDOR_ALERTS = "vendor_alerts"


def stream_raw_trips(
    warehouse: Warehouse, landing: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Append incoming files to the raw table, skipping any that were already ingested.

    Tracking individual files makes retries idempotent and preserves late rows for loaded months.
    """

    def append_raw(target: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        table = RawTable(target)
        batch_files = collect_trip_files(
            batch_df, landing, [table.layout(fleet) for fleet in FLEETS]
        )
        new_keys = table.not_ingested(file.key for file in batch_files)
        new_files = [file for file in batch_files if file.key in new_keys]
        valid_files = validate_file_schemas(
            target, landing, new_files, "raw_trips", batch_id
        )
        if valid_files or not table.exists():
            table.append(
                read_files(target.spark, landing, valid_files),
                (file.key for file in valid_files),
            )

    files_df = read_file_stream(warehouse.spark, landing, options)
    return start_stream("raw_trips", files_df, warehouse, append_raw, options)


def stream_vendor_alerts(
    warehouse: Warehouse,
    landing: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain rule violation counts and alerts per file and meter vendor."""

    def update_alerts(target: Warehouse, raw_df: DataFrame, batch_id: int) -> None:
        alerts_table = SummaryTable(target, VENDOR_ALERTS)
        alerts_table.fold(vendor_alerts(raw_df, rules), combine_vendor_alerts, batch_id)

    return _start_trip_stream(
        "vendor_alerts", warehouse, landing, update_alerts, options
    )


def append_trips(warehouse: Warehouse, trips: DataFrame, batch_id: int) -> None:
    """Sink: append the new trips to ``LIVE_TRIPS``."""
    BatchTable(warehouse, LIVE_TRIPS).append(trips, batch_id)


def update_monthly_totals(
    warehouse: Warehouse, trips: DataFrame, batch_id: int
) -> None:
    """Sink: add the new trips to their pickup month's totals, however late they arrive."""
    totals_table = SummaryTable(warehouse, LIVE_MONTHLY_TOTALS)
    totals_table.add(monthly_totals(trips), ["fleet", "pickup_month"], batch_id)


def update_findings(warehouse: Warehouse, trips: DataFrame, batch_id: int) -> None:
    """Sink: add the new trips to the bucket totals and recompute the findings from them."""
    totals_df = SummaryTable(warehouse, LIVE_BUCKET_TOTALS).add(
        bucket_totals(filter_with_pickup_and_co2(trips)),
        ["fleet", "dimension", "bucket_value"],
        batch_id,
    )
    SummaryTable(warehouse, LIVE_FINDINGS).write(extreme_buckets(totals_df), batch_id)


def update_top_trips(warehouse: Warehouse, trips: DataFrame, batch_id: int) -> None:
    """Sink: merge the batch's top trips per zone with the stored ones and re-rank them."""
    batch_top_trips = top_trips_per_zone(trips)
    SummaryTable(warehouse, LIVE_TOP_TRIPS).fold(
        batch_top_trips, top_trips_per_zone, batch_id
    )


ALL_SINKS = (append_trips, update_monthly_totals, update_findings, update_top_trips)


def stream_transformed_trips(
    warehouse: Warehouse,
    landing: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    rules: CleaningRules = DEFAULT_RULES,
    sinks: Sequence[Sink] = ALL_SINKS,
) -> StreamingQuery:
    """Clean incoming trips, compute CO2 from the stored factors, and pass each to the sinks once.

    The sinks share the same deduplication state, so choose them when the stream is first started.
    """

    def process_batch(target: Warehouse, raw_df: DataFrame, batch_id: int) -> None:
        seen_trips = SeenTrips(target)
        with cached(seen_trips.new_clean_trips(raw_df, rules, batch_id)) as new_trips:
            trips = transform_trips(
                new_trips.select(*TRIP_COLUMNS), target.read(FACTORS)
            )
            updates = [partial(sink, target, trips, batch_id) for sink in sinks]
            # Run the first sink alone to warm the cache; concurrent sinks would repeat its work.
            for group in filter(None, [updates[:1], updates[1:]]):
                run_concurrently(target.spark, *group)
            # Must run last: writing to the seen trips table invalidates caches that depend on it.
            seen_trips.remember(new_trips, batch_id)

    return _start_trip_stream(
        "transformed_trips", warehouse, landing, process_batch, options
    )


def read_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Read the live monthly totals and add the average CO2 per trip."""
    totals_df = SummaryTable(warehouse, LIVE_MONTHLY_TOTALS).read()
    avg_co2 = F.try_divide("total_co2", "priced_trips")
    return totals_df.withColumn("avg_co2", avg_co2).drop("priced_trips")


def _start_trip_stream(
    name: str, warehouse: Warehouse, landing: str, sink: Sink, options: StreamOptions
) -> StreamingQuery:
    """Start a stream that sends ``sink`` the raw trips from files that pass schema validation."""

    def process_batch(target: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        valid_files = validate_file_schemas(
            target, landing, collect_trip_files(batch_df, landing), name, batch_id
        )
        sink(target, read_files(target.spark, landing, valid_files), batch_id)

    files_df = read_file_stream(warehouse.spark, landing, options)
    return start_stream(name, files_df, warehouse, process_batch, options)
