"""Streaming jobs over the trip completion messages sent by taxi meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.functions.calendar import seconds_interval
from cabcarbon.functions.measures import trip_co2_kgs
from cabcarbon.functions.rules import has_valid_distance
from cabcarbon.operators.emissions import join_emission_factor
from cabcarbon.operators.feed import (
    ACCEPTED,
    FEED_TRIP_KEYS,
    get_complete_trip_messages,
    validate_messages,
)
from cabcarbon.schema import (
    FEED_SCHEMA,
    INTEGER,
    DOUBLE,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from cabcarbon.sources.batch_table import BatchTable
from cabcarbon.sources.daily_sums import DailyTotalsTable
from cabcarbon.sources.warehouse import FACTORS, Table, Warehouse
from cabcarbon.streaming.repeats import deduplicate_rows, deduplicate_by_id
from cabcarbon.streaming.runtime import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_message_stream,
    cached,
    start_stream,
)

_TRIP_MESSAGE = build_schema(
    {
        "message_id": INTEGER,
        "received_at": TIMESTAMP,
        "fleet": STRING,
        "pickup_ts": TIMESTAMP,
        "dropoff_ts": TIMESTAMP,
        "trip_distance": DOUBLE,
    }
)
ACCEPTED_MESSAGES = Table(
    "accepted_messages", extend_schema(_TRIP_MESSAGE, passenger_count=INTEGER)
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages", extend_schema(FEED_SCHEMA, status=STRING)
)
LATE_MESSAGES = Table("late_messages", _TRIP_MESSAGE)
LIVE_WINDOWS = "live_windows"


def stream_messages(
    warehouse: Warehouse, inbox: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Deduplicate messages, store valid ones parsed, and quarantine the rest with their payload."""
    is_accepted = F.col("status") == ACCEPTED

    def write_batch(target: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as messages:
            BatchTable(target, ACCEPTED_MESSAGES).append(
                messages.filter(is_accepted), batch_id
            )
            BatchTable(target, QUARANTINED_MESSAGES).append(
                messages.filter(~is_accepted), batch_id
            )

    validated_df = validate_messages(
        read_message_stream(warehouse.spark, inbox, options)
    )
    # Payloads can be large and are only needed downstream for rejected messages.
    pruned_df = validated_df.withColumn(
        "payload", F.when(~is_accepted, F.col("payload"))
    )
    new_messages = deduplicate_by_id(pruned_df, "message_id")
    return start_stream(
        "messages", new_messages, warehouse, write_batch, options, large_state=True
    )


def read_messages(warehouse: Warehouse) -> DataFrame:
    """Read all stored messages with their ``status``. Only accepted ones have parsed fields."""
    accepted_df = (
        BatchTable(warehouse, ACCEPTED_MESSAGES)
        .read()
        .withColumn("status", F.lit(ACCEPTED))
    )
    quarantined_df = BatchTable(warehouse, QUARANTINED_MESSAGES).read()
    return quarantined_df.unionByName(accepted_df, allowMissingColumns=True).select(
        "message_id",
        "received_at",
        "fleet",
        "status",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "trip_distance",
    )


def stream_sliding_co2(
    warehouse: Warehouse,
    inbox: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    max_delay_seconds: int = 86_400,
) -> StreamingQuery:
    """Maintain trip counts and CO2 per fleet in one-hour dropoff windows sliding every 15 minutes.

    Lateness is measured per message, from dropoff to receipt. A watermark would depend on arrival
    order, and one meter with clock skew would cause the other meters' messages to be dropped.
    """
    is_late = F.col("received_at") - F.col("dropoff_ts") > seconds_interval(
        max_delay_seconds
    )

    def write_batch(target: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as trips:
            is_on_time = F.isnull("message_id")
            BatchTable(target, LATE_MESSAGES).append(
                trips.filter(~is_on_time), batch_id
            )
            window_totals = _aggregate_hourly_windows(
                trips.filter(is_on_time), target.read(FACTORS)
            )
            keys = ["fleet", "window_start"]
            DailyTotalsTable(target, LIVE_WINDOWS).add(
                window_totals, keys, "window_start", batch_id
            )

    # Null out the envelope of on-time messages so a trip resent under a new ID is counted once.
    envelope = [
        F.when(is_late, F.col(name)).alias(name)
        for name in ("message_id", "received_at")
    ]
    new_trips = deduplicate_rows(
        get_complete_trip_messages(read_message_stream(warehouse.spark, inbox, options))
        .filter(has_valid_distance())
        .select(*FEED_TRIP_KEYS, *envelope)
    )
    return start_stream(
        "sliding_co2", new_trips, warehouse, write_batch, options, large_state=True
    )


def _aggregate_hourly_windows(trips: DataFrame, factors: DataFrame) -> DataFrame:
    total_co2 = F.sum(trip_co2_kgs("trip_distance", "co2_grams_per_mile"))
    return (
        join_emission_factor(trips, factors)
        .groupBy("fleet", F.window("dropoff_ts", "1 hour", "15 minutes"))
        .agg(F.count("*").alias("trips"), total_co2.alias("total_co2"))
        .select(
            "fleet", F.col("window.start").alias("window_start"), "trips", "total_co2"
        )
    )
