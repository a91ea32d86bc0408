"""Tests for cleaning, CO2 calculation and reporting, with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabcarbon.functions.file_names import file_month
from cabcarbon.functions.rules import CleaningRules
from cabcarbon.operators import cleaning, increments, reports
from cabcarbon.quality import audits
from cabcarbon.schema import TRIP_COLUMNS
from tests.compare import assert_same_rows
from tests.made_up import (
    NOON,
    generate_edge_case_trips,
    make_factor,
    create_df,
    transformed,
    trip,
)


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (trip(), None),
        (trip(passenger_count=0), "0 passengers"),
        (trip(passenger_count=None), None),
        (trip(miles=0.0), "0 miles"),
        (trip(miles=0.0, passenger_count=0), "0 passengers"),
        (trip(miles=None), None),
        (trip(miles=-2.0), None),
        (trip(miles=100.0), None),
        (trip(miles=100.01), ">100 miles"),
        (trip(seconds=86_400), None),
        (trip(seconds=86_400.000001), ">24 hours"),
        (trip(seconds=-90_000), None),
        (trip(pickup=None), None),
    ],
)
def test_cleaning_rules_at_boundary_values(spark, row, reason):
    raw = create_df(spark, [row])
    assert cleaning.clean_trips(raw).count() == (reason is None)
    assert cleaning.add_rejection_reason(raw).first().reason == reason


def test_custom_thresholds_change_rules_and_labels(spark):
    rules = CleaningRules(max_miles=50, max_seconds=1800)
    raw = create_df(spark, [trip(), trip(miles=60.0), trip(seconds=1801)])
    assert cleaning.clean_trips(raw, rules).count() == 1
    violations = {
        row.check_name: row.violations
        for row in audits.run_checks(raw, rules).collect()
    }
    assert (
        violations[">50 miles"],
        violations[">0.5 hours"],
        violations["duplicates"],
    ) == (1, 1, 0)


def test_deduplicates_across_files_but_not_across_flags_or_fleets(spark):
    rows = [
        trip(filed=date(2024, 3, 1)),
        trip(),
        trip(),
        trip(store_and_fwd_flag=""),
        trip(fleet="green"),
    ]
    deduped = cleaning.dedup_trips(create_df(spark, rows)).select(
        "first_file", "source_files", "copies"
    )
    assert_same_rows(
        deduped.collect(),
        [
            ("yellow_tripdata_2024-02.parquet", 2, 3),
            ("yellow_tripdata_2024-02.parquet", 1, 1),
            ("green_tripdata_2024-02.parquet", 1, 1),
        ],
    )


def test_cleaning_is_idempotent_and_unaffected_by_duplicates(spark):
    raw = create_df(spark, generate_edge_case_trips(500))
    clean = cleaning.clean_trips(raw)
    assert_same_rows(cleaning.clean_trips(clean).collect(), clean.collect())
    assert_same_rows(
        cleaning.clean_trips(raw.union(raw).repartition(5)).collect(), clean.collect()
    )


def test_every_raw_row_is_clean_or_has_rejection_reason(spark):
    raw = create_df(spark, generate_edge_case_trips(500))
    with_reasons = cleaning.explode_copies(cleaning.add_rejection_reason(raw))
    assert_same_rows(with_reasons.drop("reason").collect(), raw.collect())
    valid_trips = with_reasons.filter("reason IS NULL").select(*TRIP_COLUMNS)
    assert_same_rows(valid_trips.collect(), cleaning.clean_trips(raw).collect())


def test_explode_copies_distributes_large_count_across_partitions(spark):
    deduped = spark.range(1).withColumn("copies", F.lit(100_003).cast("bigint"))
    exploded = cleaning.explode_copies(deduped, block_rows=1000)
    partition_sizes = [
        row[1] for row in exploded.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_003
    assert len(partition_sizes) > 1 or spark.sparkContext.defaultParallelism == 1


@pytest.mark.parametrize(
    ("row", "features"),
    [
        (trip(datetime(2024, 1, 7, 0, 15), 1800, 10.0), (4.0, 20.0, 0, 0, 1, 1)),
        (trip(datetime(2024, 6, 1, 23), 0, 2.0, "green"), (0.5, None, 23, 6, 22, 6)),
        (trip(datetime(2024, 6, 1, 23), -1800, 2.0), (0.8, -4.0, 23, 6, 22, 6)),
        (trip(datetime(2021, 1, 1, 6), 0.5, 1.0), (0.4, 7200.0, 6, 5, 53, 1)),
        (trip(datetime(2024, 12, 30, 7), 900, None), (None, None, 7, 1, 1, 12)),
        (trip(datetime(2024, 3, 10, 2, 30), 3600, 20.0), (8.0, 20.0, 2, 0, 10, 3)),
        (trip(None, miles=-5.0), (-2.0, None, None, None, None, None)),
        (trip(NOON, 3600, 3.0, "blue"), (None, 3.0, 12, 1, 6, 2)),
    ],
)
def test_features(spark, row, features):
    assert_same_rows(
        transformed(spark, [row]).drop(*TRIP_COLUMNS).collect(), [features]
    )


def test_factor_join_fans_out_on_exact_duplicate_keys_only(spark):
    factors = [
        make_factor("yellow_taxi", 400),
        make_factor("yellow_taxi", 100),
        make_factor("yellow_taxi ", 7),
    ]
    with_co2 = transformed(spark, [trip(miles=10.0)], factors)
    assert sorted(row.trip_co2_kgs for row in with_co2.collect()) == [1.0, 4.0]


def test_report_breaks_max_and_min_ties_by_lowest_bucket(spark):
    miles_by_hour = {3: [0.1, 0.2, 0.3], 2: [0.2], 9: [5.0], 7: [4.0, 6.0], 1: [None]}
    rows = [
        trip(NOON.replace(hour=hour), miles=miles)
        for hour, distances in miles_by_hour.items()
        for miles in distances
    ]
    report = reports.emissions_report(
        transformed(spark, [*rows, trip(None, miles=90.0)])
    )
    labels = {
        row.dimension: (row.heaviest_label, row.lightest_label)
        for row in report.collect()
    }
    assert labels == {
        "hour": ("7", "2"),
        "weekday": ("Monday", "Monday"),
        "week": ("6", "6"),
        "month": ("February", "February"),
    }


def test_top_trip_breaks_ties_by_fleet_column_order(spark):
    rows = [
        trip(fleet=fleet, passenger_count=passengers, rate_code=rate)
        for fleet in ("yellow", "green")
        for passengers, rate in [(1, 2), (2, 1), (None, None)]
    ]
    top_trips = reports.top_co2_trip(transformed(spark, rows)).select(
        "fleet", "passenger_count"
    )
    assert dict(top_trips.collect()) == {"yellow": 1, "green": 2}


def test_reports_are_sorted(spark):
    trips = transformed(spark, generate_edge_case_trips(300))
    months = [
        (row.fleet, row.month_of_year)
        for row in reports.total_co2_by_month(trips).collect()
    ]
    assert months == sorted(months, key=lambda key: (key[0], key[1] or 13))
    assert months[-1] == ("yellow", None)
    buckets = reports.sort_buckets_by_co2(trips).collect()
    assert buckets == sorted(
        buckets, key=lambda row: (*row[:2], -round(row.avg_co2 or -1e18, 9))
    )
    assert {row.dimension for row in buckets} == {"hour", "weekday", "week", "month"}


def test_file_month_requires_exact_file_name_format(spark):
    expected = {
        "yellow_tripdata_2024-02.parquet": date(2024, 2, 1),
        "green_tripdata_2024-02.parquet": None,
        "yellow_tripdata_2024-13.parquet": None,
        "yellow_tripdata_2024-2 .parquet": None,
        "yellow_tripdata_2024-02.parquet.bak": None,
        "": None,
    }
    raw = create_df(spark, [trip(source_file=name) for name in expected])
    assert dict(raw.select("source_file", file_month()).collect()) == expected


def test_in_trip_months_selects_whole_delivery_months_only(spark):
    included = [
        None,
        datetime(2023, 12, 1),
        datetime(2024, 1, 31, 23, 59),
        datetime(9999, 12, 31),
    ]
    excluded = [datetime(2023, 11, 30, 23, 59), datetime(2024, 2, 1)]
    delivery_pickups = [
        None,
        datetime(2023, 12, 9),
        datetime(2024, 1, 9),
        datetime(9999, 12, 1),
    ]
    delivery = create_df(spark, [trip(pickup) for pickup in delivery_pickups])
    raw = create_df(
        spark,
        [*(trip(pickup) for pickup in included + excluded), trip(None, fleet="green")],
    )
    raw = raw.withColumn(increments.MONTH_KEY, increments.month_key("pickup_ts"))
    actual = raw.filter(increments.in_trip_months(delivery)).collect()
    assert [row.pickup_ts for row in actual] == included
    assert raw.filter(increments.in_trip_months(delivery.limit(0))).isEmpty()
