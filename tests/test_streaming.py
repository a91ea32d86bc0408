"""Streaming results match the batch operators across micro-batching, restarts and replays."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabcarbon.analytics.trends import monthly_totals
from cabcarbon.jobs.load import ingest_files
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.quality.audits import vendor_alerts
from cabcarbon.schema import FACTOR_SCHEMA, FEED_SCHEMA, YELLOW
from cabcarbon.sources.batch_table import BatchTable
from cabcarbon.sources.daily_sums import DailyTotalsTable
from cabcarbon.sources.monthly_files import TripFile
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.summary_table import SummaryTable
from cabcarbon.sources.warehouse import FACTORS
from cabcarbon.streaming import arrivals, feed, runtime, trips
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    NOON,
    create_df,
    make_message,
    serialize_payload,
    trip,
    write_monthly_files,
)

OPTIONS = runtime.StreamOptions(max_files_per_batch=2, shuffle_partitions=2)
TRIPS = made_up.generate_edge_case_trips(600)


@pytest.fixture
def factors(spark, warehouse):
    rows = [*made_up.FACTORS, made_up.make_factor("green_taxi", 250)]
    return warehouse.replace(FACTORS, create_df(spark, rows, FACTOR_SCHEMA))


def run_with_crash_and_restart(module, start_query, warehouse, source):
    """Fail the query after a batch is written but before its checkpoint commit, then restart it."""

    def start_failing_stream(name, df, target, sink, *args, **kwargs):
        def write_then_fail(*batch_args):
            sink(*batch_args)
            raise RuntimeError("made-up crash")

        return runtime.start_stream(name, df, target, write_then_fail, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "start_stream", start_failing_stream)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(warehouse, source, OPTIONS).awaitTermination()
    start_query(warehouse, source, OPTIONS).awaitTermination()


def run_file_stream(start_query, warehouse, landing_dir):
    """Stream the latest month first, then the other files with backdated modification times."""
    latest_trips = [
        row for row in TRIPS if row["source_file"].endswith("2024-12.parquet")
    ]
    start_query(
        warehouse, write_monthly_files(landing_dir, latest_trips), OPTIONS
    ).awaitTermination()
    write_monthly_files(landing_dir, [row for row in TRIPS if row not in latest_trips])
    for path in landing_dir.iterdir():
        os.utime(path, (1e9, 1e9))
    run_with_crash_and_restart(trips, start_query, warehouse, str(landing_dir))


def run_message_stream(start_query, warehouse, inbox_dir, first_batch, second_batch):
    inbox_dir.mkdir()
    pq.write_table(
        made_up.create_arrow_table(first_batch, FEED_SCHEMA), inbox_dir / "1.parquet"
    )
    start_query(warehouse, str(inbox_dir), OPTIONS).awaitTermination()
    pq.write_table(
        made_up.create_arrow_table(second_batch, FEED_SCHEMA), inbox_dir / "2.parquet"
    )
    run_with_crash_and_restart(feed, start_query, warehouse, str(inbox_dir))


def test_each_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    run_file_stream(trips.stream_raw_trips, warehouse, tmp_path / "landing")
    assert_same_rows(
        RawTable(warehouse).read().collect(), create_df(spark, TRIPS).collect()
    )


def test_stream_skips_files_ingested_by_batch_load(warehouse, tmp_path):
    rows = [trip(), trip(fleet="green")]
    landing_dir = write_monthly_files(tmp_path / "landing", rows)
    ingest_files(
        RawTable(warehouse), landing_dir, [TripFile(YELLOW, rows[0]["source_file"])]
    )
    trips.stream_raw_trips(warehouse, landing_dir, OPTIONS).awaitTermination()
    assert RawTable(warehouse).read().count() == 2


@pytest.mark.parametrize("streamed_first", [False, True])
def test_late_rows_are_preserved_regardless_of_ingestion_order(
    warehouse, tmp_path, streamed_first
):
    landing_dir = tmp_path / "landing"
    monthly_files = [TripFile(YELLOW, trip()["source_file"])]
    landing_dir.mkdir()

    def run_batch_load():
        ingest_files(
            RawTable(warehouse),
            write_monthly_files(landing_dir, [trip(miles=1.0)]),
            monthly_files,
        )

    def run_stream():
        late_trips = made_up.fleet_table([trip(miles=3.0)] * 3, YELLOW)
        pq.write_table(late_trips, landing_dir / "yellow_late.parquet")
        trips.stream_raw_trips(warehouse, str(landing_dir), OPTIONS).awaitTermination()

    for step in (
        [run_stream, run_batch_load, run_stream]
        if streamed_first
        else [run_batch_load, run_stream]
    ):
        step()
    assert sorted(
        row.trip_distance for row in RawTable(warehouse).read().collect()
    ) == [1, 3, 3, 3]


def test_interleaved_batch_and_stream_ingest_each_part_file_once(warehouse, tmp_path):
    file = TripFile(YELLOW, trip()["source_file"])
    table = RawTable(warehouse)
    landing_dir = tmp_path / "landing"
    (landing_dir / file.name).mkdir(parents=True)
    for part_num in (1, 2, 3):
        part = made_up.fleet_table([trip(miles=float(part_num))], YELLOW).drop(
            "source_file"
        )
        pq.write_table(part, landing_dir / file.name / f"part-{part_num}.parquet")
        if part_num == 2:
            ingest_files(table, str(landing_dir), [file])
        else:
            trips.stream_raw_trips(
                warehouse, str(landing_dir), OPTIONS
            ).awaitTermination()
    assert sorted(row.trip_distance for row in table.read().collect()) == [1, 2, 3]


def test_stream_rejects_and_records_file_with_renamed_column(warehouse, tmp_path):
    landing_dir = write_monthly_files(tmp_path / "landing", [trip(fleet="green")])
    file_name = trip()["source_file"]
    arrow_table = made_up.fleet_table([trip()], YELLOW)
    pq.write_table(
        arrow_table.rename_columns({"pu_location_id": "zone"}),
        f"{landing_dir}/{file_name}",
    )
    trips.stream_raw_trips(warehouse, landing_dir, OPTIONS).awaitTermination()
    rejected_files = (
        arrivals.get_rejected_files_table(warehouse, "raw_trips").read().collect()
    )
    assert rejected_files == [
        ("yellow", file_name, "lacks pu_location_id bigint; has zone bigint")
    ]
    assert RawTable(warehouse).read().count() == 1
    ingest_files(RawTable(warehouse), landing_dir, [TripFile(YELLOW, file_name)])
    assert [row.pu_location_id for row in RawTable(warehouse).read().collect()] == [
        1,
        1,
    ]


def test_vendor_alerts_update_when_file_arrives_in_parts(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    run_file_stream(trips.stream_vendor_alerts, warehouse, landing_dir)
    late_trips = [trip(datetime(2024, 12, 1), miles=0.0, vendor_id=None)] * 3
    pq.write_table(
        made_up.fleet_table(late_trips, YELLOW),
        landing_dir / "yellow_stragglers.parquet",
    )
    trips.stream_vendor_alerts(warehouse, str(landing_dir), OPTIONS).awaitTermination()
    expected = vendor_alerts(create_df(spark, TRIPS + late_trips)).collect()
    assert_same_rows(
        SummaryTable(warehouse, trips.VENDOR_ALERTS).read().collect(), expected
    )


def test_single_stream_updates_all_live_reports(spark, warehouse, factors, tmp_path):
    run_file_stream(trips.stream_transformed_trips, warehouse, tmp_path / "landing")
    assert (
        len(list(Path(warehouse.path(trips.LIVE_TRIPS.name)).glob("batch_id=*"))) == 3
    )
    batch_df = transform_trips(clean_trips(create_df(spark, TRIPS)), factors)
    assert_same_rows(
        BatchTable(warehouse, trips.LIVE_TRIPS).read().collect(), batch_df.collect()
    )
    expected = {
        trips.LIVE_MONTHLY_TOTALS: monthly_totals(batch_df),
        trips.LIVE_FINDINGS: reports.extreme_buckets(reports.bucket_totals(batch_df)),
        trips.LIVE_TOP_TRIPS: reports.top_trips_per_zone(batch_df),
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            SummaryTable(warehouse, name).read().collect(), expected_df.collect()
        )


def test_each_message_is_written_exactly_once(warehouse, tmp_path):
    # Synthetic messages; the second payload is intentionally truncated.
    valid = make_message(1, serialize_payload(trip()))
    malformed = make_message(2, '{"pick')
    empty = make_message(3, "{}")
    first_batch = [valid, valid, malformed]
    second_batch = [empty, malformed, valid]
    run_message_stream(
        feed.stream_messages, warehouse, tmp_path / "inbox", first_batch, second_batch
    )
    stored_df = feed.read_messages(warehouse).select(
        "message_id", "status", "trip_distance"
    )
    expected = [(1, "accepted", 2.0), (2, "malformed", None), (3, "accepted", None)]
    assert_same_rows(stored_df.collect(), expected)
    (quarantined,) = BatchTable(warehouse, feed.QUARANTINED_MESSAGES).read().collect()
    assert quarantined.payload == malformed["payload"]
    for operator_id in (0, 1):
        state_reader = warehouse.spark.read.format("statestore").option(
            "operatorId", operator_id
        )
        state_schema = state_reader.load(
            f"{warehouse.path('_checkpoints')}/messages"
        ).schema.simpleString()
        assert "message_id" in state_schema and "payload" not in state_schema


def test_sliding_windows_deduplicate_trips_and_store_late_messages_separately(
    warehouse, factors, tmp_path
):
    ends_12_10 = serialize_payload(trip(miles=5.0))
    ends_12_15 = serialize_payload(trip(seconds=900, miles=10.0))
    deadline = NOON + timedelta(days=1, minutes=15)
    first_batch = [
        make_message(1, ends_12_10),
        make_message(2, ends_12_15, received_at=deadline + timedelta(microseconds=1)),
        make_message(3, serialize_payload(trip(miles=100.5))),
    ]
    second_batch = [
        make_message(4, ends_12_10),
        make_message(5, ends_12_15, received_at=deadline),
        first_batch[1],
    ]
    run_message_stream(
        feed.stream_sliding_co2,
        warehouse,
        tmp_path / "inbox",
        first_batch,
        second_batch,
    )
    windows = DailyTotalsTable(warehouse, feed.LIVE_WINDOWS).read().collect()
    assert {
        f"{row.window_start:%H:%M}": (row.trips, row.total_co2) for row in windows
    } == {
        "11:15": (1, 2.0),
        "11:30": (2, 6.0),
        "11:45": (2, 6.0),
        "12:00": (2, 6.0),
        "12:15": (1, 4.0),
    }
    late_messages = BatchTable(warehouse, feed.LATE_MESSAGES).read().collect()
    assert [row.message_id for row in late_messages] == [2]
