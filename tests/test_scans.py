"""Test that jobs avoid redundant trip scans without changing their results."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cabcarbon.jobs import rebuild, stages
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.quality.audits import run_checks
from cabcarbon.schema import FACTOR_SCHEMA, FLEETS
from cabcarbon.sources.batch_table import BatchTable
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import CLEAN_TRIPS, FACTORS, TRANSFORMED_TRIPS
from cabcarbon.streaming.trips import LIVE_TRIPS, append_trips, stream_transformed_trips
from tests import made_up
from tests.compare import assert_same_rows, count_scanned_rows
from tests.made_up import make_factor, create_df, trip

# All trips in this module are synthetic. These fall on a single day and increase in distance.
TRIPS = [
    trip(datetime(2024, 1, 1) + timedelta(seconds=20 * i), miles=1 + i / 100)
    for i in range(4000)
]
EDGE_CASE_TRIPS = [
    *made_up.generate_edge_case_trips(300),
    *[
        trip(None, miles=None, passenger_count=None, vendor_id=vendor)
        for vendor in (1, 1, None)
    ],
    *[trip(miles=100.0, vendor_id=vendor) for vendor in (2, 1)],
    trip(fleet="green", miles=-1.0),
]


@pytest.fixture
def rows_read_by(finished_tasks):
    """Return a function that runs an action and counts the input rows its tasks read."""

    def get_total_rows_read():
        return sum(task["Input Metrics"]["Records Read"] for task in finished_tasks())

    def measure(action):
        before = get_total_rows_read()
        action()
        return get_total_rows_read() - before

    return measure


def build_stages(warehouse, trips, factors=made_up.FACTORS):
    RawTable(warehouse).append(create_df(warehouse.spark, trips))
    warehouse.replace(FACTORS, create_df(warehouse.spark, factors, FACTOR_SCHEMA))
    rebuild.rebuild_stale_stages(warehouse)


def test_prefiltered_checks_scan_trips_twice(spark, warehouse, rows_read_by):
    clean = warehouse.replace(CLEAN_TRIPS, create_df(spark, TRIPS))
    assert rows_read_by(lambda: run_checks(clean, sift=True).collect()) < 2.5 * len(
        TRIPS
    )


@pytest.mark.parametrize(
    "trips", [[], TRIPS[:9], EDGE_CASE_TRIPS], ids=["none", "sound", "odd"]
)
def test_prefiltering_preserves_check_results(spark, trips):
    df = create_df(spark, trips)
    assert_same_rows(run_checks(df, sift=True).collect(), run_checks(df).collect())


def test_reports_and_summary_share_one_trip_scan(spark, warehouse, rows_read_by):
    build_stages(warehouse, TRIPS)
    repartitioned = warehouse.read(TRANSFORMED_TRIPS).repartition(8)
    warehouse.replace(TRANSFORMED_TRIPS, repartitioned)
    assert rows_read_by(lambda: stages.store_report(warehouse)) < 1.5 * len(TRIPS)
    assert count_scanned_rows(stages.stage_summary(warehouse)) < 100


@pytest.mark.parametrize(
    ("trips", "factors"),
    [
        pytest.param(
            EDGE_CASE_TRIPS,
            [*made_up.FACTORS, make_factor("yellow_taxi", 400)],
            id="repeated",
        ),
        pytest.param(
            EDGE_CASE_TRIPS, [make_factor("green_taxi", 0)], id="missing-and-zero"
        ),
        pytest.param([], made_up.FACTORS, id="no-trips"),
    ],
)
def test_stored_reports_match_recomputed_reports(warehouse, trips, factors):
    build_stages(warehouse, trips, factors)
    transformed = warehouse.read(TRANSFORMED_TRIPS)
    expected = {
        stages.FINDINGS: reports.emissions_report(transformed),
        stages.TOP_TRIPS: reports.top_co2_trip(transformed),
        stages.MONTHLY_SERIES: reports.monthly_co2_series(transformed),
    }
    for table, expected_df in expected.items():
        assert warehouse.read(table).dtypes == expected_df.dtypes
        assert_same_rows(warehouse.read(table).collect(), expected_df.collect())
    summary = stages.stage_summary(warehouse)
    totals = transformed.groupBy("fleet").agg(
        F.count("*"), F.sum("trip_co2_kgs"), F.max("trip_co2_kgs")
    )
    stored = summary.select("fleet", "transformed_rows", "total_co2", "max_trip_co2")
    assert_same_rows(stored.collect(), totals.collect())


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    """Return a function that lands any given trips as new files and streams all pending data."""
    warehouse.replace(FACTORS, create_df(spark, made_up.FACTORS, FACTOR_SCHEMA))
    landing = tmp_path / "landing"
    landing.mkdir()

    def run(trips=None, sink=append_trips):
        if trips is not None:
            file_index = len(list(landing.iterdir()))
            for fleet in FLEETS:
                path = landing / f"{fleet.name}_{file_index}.parquet"
                pq.write_table(made_up.fleet_table(trips, fleet), path)
        stream_transformed_trips(
            warehouse, str(landing), sinks=[sink]
        ).awaitTermination()

    return run


def test_subsequent_micro_batch_scans_files_three_times(stream, rows_read_by):
    stream(TRIPS[:1])
    simultaneous_trips = [trip(vendor_id=i) for i in range(4000)]
    assert rows_read_by(lambda: stream(simultaneous_trips)) < 3.5 * len(
        simultaneous_trips
    )


def test_edge_case_trips_are_streamed_exactly_once_despite_sink_failure(
    spark, warehouse, stream
):
    def failing_sink(*_):
        raise OSError("made-up failure")

    invalid_trips = [trip(miles=0.0)]
    stream(EDGE_CASE_TRIPS[::2])
    stream([])
    stream(invalid_trips)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        stream(EDGE_CASE_TRIPS * 2, failing_sink)
    stream()
    clean = clean_trips(create_df(spark, EDGE_CASE_TRIPS + invalid_trips))
    expected = transform_trips(clean, warehouse.read(FACTORS))
    assert_same_rows(
        BatchTable(warehouse, LIVE_TRIPS).read().collect(), expected.collect()
    )
