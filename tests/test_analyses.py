"""Analytics tests on small synthetic datasets with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cabcarbon.analytics import factors, revisions, time_of_day
from cabcarbon.models import resampling, zone_clusters
from cabcarbon.operators.reports import top_trips_per_zone
from cabcarbon.plans import scenarios, steps
from cabcarbon.quality.audits import combine_vendor_alerts, vendor_alerts
from cabcarbon.quality.repeats import voided_trip_co2
from cabcarbon.schema import EDITION_SCHEMA, FACTOR_SCHEMA, TRIP_SCHEMA
from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import (
    NOON,
    generate_edge_case_trips,
    make_factor,
    create_df,
    transformed,
    trip,
)


def clean(spark, trips):
    return create_df(spark, trips, TRIP_SCHEMA)


def editions(spark, *dated_factors):
    rows = [
        make_factor("yellow_taxi", grams, valid_from=day)
        for day, grams in dated_factors
    ]
    return create_df(spark, rows, EDITION_SCHEMA)


def test_duplicate_lookup_key_fans_out_only_co2_query(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, [trip()], factors=made_up.FACTORS * 2)
    expected = {
        steps.duration_seconds: [600],
        steps.avg_mph: [12],
        steps.hour_of_day: [12],
        steps.day_of_week: [1],
        steps.week_of_year: [6],
        steps.month_of_year: [2],
        steps.trip_co2_kgs: [0.8, 0.8],
    }
    for query, values in expected.items():
        assert [row[-1] for row in query(spark, data_dir).collect()] == values


def test_flags_vendor_with_over_ten_percent_invalid_rows(spark):
    file_name = trip()["source_file"]
    invalid_trip = trip(miles=0.0, passenger_count=0)
    rows = [
        *[trip(miles=None)] * 9,
        invalid_trip,
        trip(NOON, 86_401, 101.0, vendor_id=None),
    ]
    alerts = vendor_alerts(create_df(spark, rows))
    null_vendor_row = ("yellow", file_name, None, 1, 0, 0, 1, 1, 1, True)
    assert_same_rows(
        alerts.collect(),
        [("yellow", file_name, 1, 10, 1, 1, 0, 0, 1, False), null_vendor_row],
    )
    combined = combine_vendor_alerts(
        alerts.union(vendor_alerts(create_df(spark, [invalid_trip])))
    )
    assert_same_rows(
        combined.collect(),
        [("yellow", file_name, 1, 11, 2, 2, 0, 0, 2, True), null_vendor_row],
    )


def test_top_three_trips_per_zone_break_ties_by_earliest_pickup(spark):
    earlier = NOON - timedelta(days=1)
    rows = [
        trip(miles=1.0),
        trip(None, miles=5.0),
        trip(miles=5.0),
        trip(earlier, miles=5.0),
    ]
    rows += [
        trip(miles=10.0),
        trip(pu_location_id=None),
        trip(miles=None, pu_location_id=9),
    ]
    top_trips = top_trips_per_zone(transformed(spark, rows))
    assert_same_rows(
        top_trips.select(
            "pu_location_id", "co2_rank", "pickup_ts", "trip_co2_kgs"
        ).collect(),
        [
            (1, 1, NOON, 4.0),
            (1, 2, earlier, 2.0),
            (1, 3, NOON, 2.0),
            (None, 1, NOON, 0.8),
        ],
    )


def test_yearly_co2_change_decomposes_without_residual(spark):
    # Trip count, trip distance, factor coverage and the factor all double from 2015 to 2016.
    rows = [trip(datetime(2015, month, 1), miles=5.0) for month in (1, 9)]
    rows += [trip(datetime(2016, month, 1), miles=10.0) for month in (1, 2, 3, 4)]
    rows += [trip(datetime(2040, 1, 1)), trip(None)]
    factor_editions = editions(spark, (date(2015, 7, 1), 200), (date(2016, 1, 1), 400))
    assert_same_rows(
        factors.decompose_co2_change(clean(spark, rows), factor_editions).collect(),
        [
            ("yellow", 2016, 1.0, 16.0, 3.75, 3.75, 3.75, 3.75, 0.0, 0),
            ("yellow", 2017, 16.0, 0.0, 0.0, 0.0, 0.0, 0.0, -16.0, 0),
            *(("yellow", year, *[0.0] * 7, 0) for year in range(2018, 2025)),
        ],
    )


def test_co2_decomposition_covers_every_sample_year(spark, sample_data):
    actual = scenarios.explain_co2_change(spark, sample_data).collect()
    expected_keys = [
        (fleet, year) for fleet in ("green", "yellow") for year in range(2016, 2025)
    ]
    assert sorted(row[:2] for row in actual) == expected_keys
    for row in actual:
        assert sum(row[4:8]) == pytest.approx(row.total_co2 - row.prior_year_co2)


def test_lookup_audit_reports_co2_range_across_candidate_factors(spark):
    lookup = [
        make_factor("yellow_taxi", 400),
        make_factor("yellow_taxi", 500),
        make_factor(" Green_Taxi", 300),
    ]
    trips = clean(spark, [trip(miles=10.0), trip(miles=20.0, fleet="green")])
    assert_same_rows(
        factors.audit_factor_lookup(
            trips, create_df(spark, lookup, FACTOR_SCHEMA)
        ).collect(),
        [
            ("yellow", "repeated", 2, 0, 10.0, 9.0, 4.0, 5.0),
            ("green", "missing", 0, 1, 20.0, None, 6.0, 6.0),
        ],
    )


def test_factor_is_effective_until_next_non_null_edition(spark):
    february, tenth, twentieth = (date(2024, 2, day) for day in (1, 10, 20))
    null_edition = (date(2024, 2, 12), None)
    factor_editions = editions(
        spark, (tenth, 300), null_edition, (twentieth, 1), (twentieth, 500)
    )
    trips = clean(spark, [trip(datetime(2024, 2, day)) for day in (9, 10, 19, 20)])
    assert_same_rows(
        factors.co2_at_factor_in_force(trips, factor_editions).collect(),
        [
            ("yellow", february, None, None, 1, 2.0, None),
            ("yellow", february, tenth, 300, 2, 4.0, 1.2),
            ("yellow", february, twentieth, 500, 1, 2.0, 1.0),
        ],
    )


def test_back_to_back_trips_are_not_concurrent(spark):
    before_midnight = NOON.replace(hour=23, minute=55)
    midnight = datetime(2024, 2, 6)
    pickups = [
        NOON,
        NOON + timedelta(minutes=10),
        before_midnight - timedelta(minutes=2),
        before_midnight,
    ]
    trips = clean(spark, [*map(trip, pickups), trip(before_midnight, seconds=0)])
    assert_same_rows(
        time_of_day.peak_concurrent_trips(trips).collect(),
        [
            ("yellow", NOON.date(), 2, before_midnight),
            ("yellow", midnight.date(), 2, midnight),
        ],
    )


def test_co2_is_apportioned_across_trip_hours(spark):
    rows = [trip(NOON.replace(minute=45), 4500, 12.5), trip(NOON, -60, 5.0), trip(None)]
    assert_same_rows(
        time_of_day.hourly_co2_apportioned(transformed(spark, rows)).collect(),
        [("yellow", NOON, 2, 1.0 + 2.0), ("yellow", NOON.replace(hour=13), 1, 4.0)],
    )


def test_voids_can_match_same_charge_without_join_fanout(spark):
    amounts = [10.0, 10.0, -10.0, -10.0, -7.0]
    rows = [
        trip(total_amount=amount, extra=float(i)) for i, amount in enumerate(amounts)
    ]
    rows += [trip(miles=3.0, total_amount=7.0)]
    voided = voided_trip_co2(transformed(spark, rows))
    assert_same_rows(voided.collect(), [("yellow", 2024, 3, 2, 1.6)])


def test_each_later_file_revises_monthly_totals(spark):
    january, february, march, april = (date(2024, month, 1) for month in (1, 2, 3, 4))
    rows = [
        *[
            trip(miles=5.0, filed=january),
            trip(miles=5.0, filed=march),
            trip(miles=5.0, extra=1.0),
        ],
        *[
            trip(miles=2.5, filed=march),
            trip(miles=0.0, filed=april),
            trip(source_file="other"),
        ],
    ]
    lookup = create_df(spark, made_up.FACTORS, FACTOR_SCHEMA)
    assert_same_rows(
        revisions.monthly_total_revisions(create_df(spark, rows), lookup).collect(),
        [
            ("yellow", february, february, 2, 4.0, 4.0, 1.0),
            ("yellow", february, march, 3, 5.0, 1.0, 1.25),
            ("yellow", february, april, 3, 5.0, 0.0, 1.25),
        ],
    )


def test_resampled_counts_are_poisson_for_small_and_large_means():
    means = np.array([1, 1, 40, 10**9])
    samples = resampling._draw_poisson(
        means, resampling._draw_uniforms(np.arange(4, dtype=np.uint64), 50_000)
    )
    assert samples.mean(axis=1) == pytest.approx(means, rel=0.02)
    assert samples.var(axis=1) == pytest.approx(means, rel=0.03)
    assert (samples[0] == 0).mean() == pytest.approx(math.exp(-1), abs=0.01)
    assert abs(np.corrcoef(samples[:2])[0, 1]) < 0.02


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(zone_clusters, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="still moving"):
        zone_clusters.cluster_zones(
            transformed(spark, generate_edge_case_trips(300)), clusters=2
        )
