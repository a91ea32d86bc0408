"""Tests that a single-month delivery or batch scans only about one month of stored data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabcarbon.functions.rules import DEFAULT_RULES
from cabcarbon.jobs.deliveries import find_new_clean_trips
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.increments import prefilter_match_candidates, in_trip_months
from cabcarbon.schema import RAW_SCHEMA
from cabcarbon.sources.daily_sums import DailyTotalsTable
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import CLEAN_TRIPS
from cabcarbon.streaming.repeats import SeenTrips
from tests.compare import assert_same_rows, count_scanned_rows
from tests.made_up import create_df, trip

MONTHS, TRIPS_PER_MONTH = 24, 5000


@pytest.fixture(scope="module")
def history(spark):
    """Return two years of synthetic trips with interleaved months, all from one source file."""
    columns = {
        field.name: F.lit(trip().get(field.name)).cast(field.dataType)
        for field in RAW_SCHEMA
    }
    pickup = F.expr(f"add_months(DATE '2023-01-09', int(id % {MONTHS}))").cast(
        "timestamp_ntz"
    )
    columns |= {"pickup_ts": pickup, "dropoff_ts": pickup, "vendor_id": F.col("id")}
    return (
        spark.range(0, MONTHS * TRIPS_PER_MONTH, 1, 2).withColumns(columns).drop("id")
    )


@pytest.fixture
def delivery(spark):
    """Return two March 2023 trips: one already in ``history`` and one new."""
    return create_df(
        spark, [trip(datetime(2023, 3, 9), 0, vendor_id=vendor) for vendor in (2, -1)]
    )


def assert_reads_one_month(df):
    assert TRIPS_PER_MONTH <= count_scanned_rows(df) < 2 * TRIPS_PER_MONTH


def test_raw_table_read_prunes_by_month(warehouse, history, delivery):
    RawTable(warehouse).append(history)
    march_trips = RawTable(warehouse).read(in_trip_months(delivery))
    assert_reads_one_month(march_trips)
    assert march_trips.count() == TRIPS_PER_MONTH
    assert (
        prefilter_match_candidates(
            march_trips, delivery, ["vendor_id", "extra"]
        ).count()
        == 1
    )


def test_merge_scans_only_affected_month(warehouse, history, delivery):
    warehouse.replace(CLEAN_TRIPS, clean_trips(history).coalesce(2))
    new_trips = find_new_clean_trips(warehouse, delivery)
    assert_reads_one_month(new_trips)
    assert [row.vendor_id for row in new_trips.collect()] == [-1]


def test_micro_batch_scans_only_affected_month(warehouse, history, delivery):
    seen_trips = SeenTrips(warehouse)
    seen_trips.remember(seen_trips.new_clean_trips(history, DEFAULT_RULES, 0), 0)
    new_trips = seen_trips.new_clean_trips(delivery, DEFAULT_RULES, 1)
    assert_reads_one_month(new_trips)
    assert [row.vendor_id for row in new_trips.collect()] == [-1]


def test_daily_totals_rewrite_only_affected_partitions(spark, warehouse):
    totals = DailyTotalsTable(warehouse, "sums")
    days = [datetime(2024, 2, 1), datetime(2024, 2, 2), None]

    def add_batch(timestamps, batch_id):
        batch = spark.createDataFrame(
            [(ts, 1) for ts in timestamps], "at timestamp_ntz, trips long"
        )
        totals.add(batch, ["at"], "at", batch_id)
        return set(Path(warehouse.path("sums")).glob("*/day=*"))

    partitions_before = add_batch(days, 0)
    for _ in range(2):
        assert [path.name for path in add_batch(days[1:2], 1) - partitions_before] == [
            "day=2024-02-02"
        ]
    assert_same_rows(totals.read().collect(), zip(days, [1, 2, 1]))
    with pytest.raises(ValueError, match="is at batch 1"):
        add_batch(days, 0)
