"""Test models and estimates against exact results or holdout trips."""

import math
import os
import random
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcarbon.analytics.trends import monthly_series
from cabcarbon.functions.rules import METER_COLUMNS
from cabcarbon.models import (
    anomalies,
    booking,
    distance,
    monthly,
    resampling,
    zone_clusters,
)
from cabcarbon.plans import models, profiles
from cabcarbon.quality import sketches
from cabcarbon.schema import FACTOR_SCHEMA, ROUTE_KEYS, TRIP_SCHEMA, ZONE_SCHEMA
from cabcarbon.sources.trip_data import TripData
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import NOON, make_factor, create_df, transformed, trip

STRATUM_COLUMNS = ["fleet", "hour_of_day"]


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_data(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def load_trips_with_co2(spark, data_dir):
    trips = TripData(spark, data_dir).transformed()
    return trips.dropna(subset=["pickup_ts", "trip_co2_kgs"]).toPandas()


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    raw = (
        TripData(spark, data_dir)
        .raw()
        .select("fleet", "trip_distance")
        .dropna()
        .toPandas()
    )
    quantiles = profiles.approx_distance_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 12
    for fleet, percent, count, estimate in quantiles:
        values = raw.trip_distance[raw.fleet == fleet]
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percent / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percent / 100 - 0.001) * count - 1


def test_sketches_estimate_distinct_counts_per_file_and_fleet(spark, data_dir):
    raw = TripData(spark, data_dir).raw().collect()
    groups = brute_force.group_rows(raw, "fleet", "source_file")
    groups |= {
        (*fleet, None): rows
        for fleet, rows in brute_force.group_rows(raw, "fleet").items()
    }
    estimates = profiles.approx_distinct_trips(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for fleet, source_file, raw_rows, trips, routes in estimates:
        rows = groups[fleet, source_file]
        assert raw_rows == len(rows)
        assert trips == pytest.approx(
            len(brute_force.group_rows(rows, *METER_COLUMNS)), 0.01, 2
        )
        assert routes == pytest.approx(
            len(brute_force.group_rows(rows, *ROUTE_KEYS)), 0.05, 2
        )


def test_sketches_distinguish_null_positions(spark):
    routes = [route for zone in range(50) for route in ((zone, None), (None, zone))]
    raw = create_df(spark, [trip(**dict(zip(ROUTE_KEYS, route))) for route in routes])
    assert (
        sketches.estimate_distinct(sketches.file_sketches(raw), [])
        .first()
        .approx_routes
        == 100
    )


def test_sample_contains_ten_percent_of_each_stratum(spark, data_dir, warehouse):
    estimates = models.sampled_hourly_co2(spark, data_dir, warehouse.root).collect()
    strata = load_trips_with_co2(spark, data_dir).groupby(STRATUM_COLUMNS).trip_co2_kgs
    assert len(estimates) == strata.ngroups
    for fleet, hour, trip_count, sample_size, mean in estimates:
        co2 = strata.get_group((fleet, hour))
        assert (trip_count, sample_size) == (len(co2), math.ceil(len(co2) / 10))
        assert sample_size < 30 or abs(mean - co2.mean()) <= 6 * co2.std(
            ddof=0
        ) / math.sqrt(sample_size)
    sample = warehouse.read(models.SAMPLED_TRIPS)
    assert sample.agg(F.sum("weight")).first()[0] == pytest.approx(strata.size().sum())
    population = TripData(spark, data_dir).transformed()
    assert sample.select(*population.columns).exceptAll(population).isEmpty()


def test_sample_is_deterministic_per_seed_and_draws_duplicates_independently(spark):
    clean = create_df(spark, [trip(vendor_id=i) for i in range(500)], TRIP_SCHEMA)
    factors = create_df(spark, [make_factor("yellow_taxi", 400)] * 2, FACTOR_SCHEMA)

    def sample_vendor_ids(trips, seed):
        sample = resampling.stratified_sample(trips, factors, seed=seed)
        return sorted(row.vendor_id for row in sample.collect())

    baseline = sample_vendor_ids(clean, 0)
    assert len(baseline) == 100 and len(set(baseline)) > 85
    assert (
        sample_vendor_ids(clean.repartition(7), 0)
        == baseline
        != sample_vendor_ids(clean, 1)
    )


def test_bootstrap_matches_pandas_resampling(spark, data_dir):
    result = (
        models.bootstrap_heaviest_hour(spark, data_dir)
        .toPandas()
        .set_index(STRATUM_COLUMNS)
    )
    for fleet, trips in load_trips_with_co2(spark, data_dir).groupby("fleet"):
        trips, actual = (
            trips[["hour_of_day", "trip_co2_kgs"]],
            result.loc[fleet].sort_index(),
        )
        hourly_co2 = trips.groupby("hour_of_day").trip_co2_kgs
        assert actual.trips.tolist() == hourly_co2.size().tolist()
        assert actual.avg_co2.tolist() == pytest.approx(hourly_co2.mean().tolist())
        error_ratio = actual.std_error / (
            hourly_co2.std(ddof=0) / np.sqrt(hourly_co2.size())
        )
        assert error_ratio[hourly_co2.size() >= 100].between(0.7, 1.3).all()
        resamples = (
            trips.sample(frac=1, replace=True, random_state=seed) for seed in range(400)
        )
        means = (
            resample.groupby("hour_of_day").trip_co2_kgs.mean()
            for resample in resamples
        )
        peak_hours = pd.Series(by_hour.idxmax() for by_hour in means)
        share_diff = actual.heaviest_share.sub(
            peak_hours.value_counts(normalize=True), fill_value=0
        )
        assert (
            share_diff.abs().max() < 0.2
            and actual.heaviest_share.sum() == pytest.approx(1)
        )


def test_bootstrap_ignores_partitioning_and_breaks_ties_by_earliest_hour(spark):
    rows = [trip(NOON.replace(hour=hour), miles=0.3) for hour in (4, 9)] * 40
    trips = transformed(
        spark, [*rows, *(trip(fleet="green", miles=miles) for miles in (1.0, 2.0))]
    )
    result = resampling.bootstrap_heaviest_hour(trips).collect()
    assert {row.hour_of_day: row.heaviest_share for row in result} == {
        4: 1,
        9: 0,
        12: 1,
    }
    assert_same_rows(
        resampling.bootstrap_heaviest_hour(trips.repartition(5)).collect(), result
    )


def test_imputed_distances_beat_median_baseline_on_holdout(spark, realistic_data):
    trips = TripData(spark, realistic_data).raw().drop("source_file").distinct()
    measured = trips.where("trip_distance > 0 AND trip_distance <= 100")
    median = (
        measured.where("year(pickup_ts) < 2024")
        .agg(F.median("trip_distance"))
        .first()[0]
    )
    result = models.impute_missing_distance(spark, realistic_data).toPandas()
    assert result.trip_role.value_counts().to_dict() == {
        "holdout": measured.where("year(pickup_ts) = 2024").count(),
        "imputed": trips.where("coalesce(trip_distance, 0) = 0").count(),
    }
    assert result.estimated_miles.between(0, 100).all()
    actual = result.trip_distance[result.trip_role == "holdout"]
    assert (result.estimated_miles - actual).abs().mean() < 0.3 * (
        actual - median
    ).abs().mean()


def test_imputation_does_not_leak_holdout_distances(spark, awkward_data):
    raw = TripData(spark, awkward_data).raw()
    halved = F.expr(
        "IF(year(pickup_ts) = 2024 AND trip_distance <= 100, trip_distance / 2, trip_distance)"
    )
    before, after = (
        distance.impute_missing_distance(trips, 2024).drop("trip_distance").collect()
        for trips in (raw, raw.withColumn("trip_distance", halved).repartition(3))
    )
    assert all(0 <= row.estimated_miles <= 100 for row in before)
    assert_same_rows(after, before)


@pytest.mark.parametrize(("training", "estimate"), [(0, None), (1, 3.0), (5, 3.0)])
def test_imputation_handles_little_or_no_training_data(spark, training, estimate):
    training_trips = [
        trip(datetime(2023, 1, 1 + day), miles=3.0) for day in range(training)
    ]
    null_trip = trip(None, miles=None, pu_location_id=None, do_location_id=None)
    (result,) = distance.impute_missing_distance(
        create_df(spark, [*training_trips, null_trip]), 2024
    ).collect()
    assert result.estimated_miles == pytest.approx(estimate)


def test_booking_predictions_beat_median_baseline_on_holdout(
    spark, realistic_data, warehouse
):
    result = models.predict_trip_co2(spark, realistic_data, warehouse.root).toPandas()
    trips = TripData(spark, realistic_data).transformed().where("trip_co2_kgs > 0")
    assert len(result) == trips.where("year(pickup_ts) = 2024").count()
    assert (result.predicted_co2 > 0).all()
    training = trips.where("year(pickup_ts) < 2024")
    medians = dict(training.groupBy("fleet").agg(F.median("trip_co2_kgs")).collect())
    for fleet, _, model_error, median_error in warehouse.read(
        models.BOOKING_ERRORS
    ).collect():
        actual = result.trip_co2_kgs[result.fleet == fleet]
        assert model_error == pytest.approx(
            (result.predicted_co2 - actual).abs().mean()
        )
        assert median_error == pytest.approx((actual - medians[fleet]).abs().mean())
        assert model_error < 0.5 * median_error


def test_stored_booking_model_handles_unseen_inputs(spark, warehouse):
    zones = create_df(spark, [], ZONE_SCHEMA)
    unseen = [
        trip(fleet="green"),
        trip(None, pu_location_id=None),
        trip(do_location_id=77),
    ]
    bookings = create_df(spark, unseen).select("fleet", "pickup_ts", *ROUTE_KEYS)
    for training, expected in [([trip(miles=5.0)], 2.0), ([], None)]:
        fitted = booking.fit_booking_model(transformed(spark, training), zones)
        warehouse.replace(models.BOOKING_MODEL, fitted)
        predicted = booking.predict_co2(
            bookings, warehouse.read(models.BOOKING_MODEL), zones
        )
        assert_same_rows(predicted.select("predicted_co2").collect(), [(expected,)] * 3)


def test_forecast_is_competitive_with_seasonal_naive_baseline(
    spark, realistic_data, warehouse
):
    forecast = models.forecast_monthly_co2(spark, realistic_data, warehouse.root)
    series = monthly_series(TripData(spark, realistic_data).transformed()).drop("trips")
    actual = series.where("year(pickup_month) = 2024")
    assert_same_rows(forecast.drop("forecast_co2").collect(), actual.collect())
    errors = warehouse.read(models.FORECAST_ERRORS).toPandas()
    assert errors.forecast_error.sum() < 1.1 * errors.prior_year_error.sum()


def test_forecast_does_not_leak_holdout_year(spark):
    history = [trip(datetime(year, 5, 1), miles=10.0) for year in (2022, 2023)]
    for holdout in ([], [trip(datetime(2024, 1, 1), miles=90.0)]):
        forecast = monthly.forecast_monthly_co2(
            transformed(spark, history + holdout)
        ).collect()
        assert [row.forecast_co2 for row in sorted(forecast)] == [0] * 4 + [4] + [0] * 7


@given(
    st.lists(
        st.sampled_from([-5.0, 0.0, 0.0, 1e-9, 3.0, 1e12]), min_size=12, max_size=60
    )
)
def test_forecasts_are_finite_and_non_negative(history):
    forecast = monthly.forecast_next_year(np.array(history))
    assert len(forecast) == 12 and np.isfinite(forecast).all() and (forecast >= 0).all()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 70]), min_size=12, max_size=17))
def test_find_segment_bounds_returns_earliest_optimal_segmentation(tenths):
    expected = brute_force.level_bounds([Fraction(value, 10) for value in tenths], 4, 3)
    assert monthly.find_segment_bounds(np.array(tenths) / 10, 4, 3) == expected


def test_level_shifts_are_detected_in_correct_months(spark):
    levels = {2015: 10.0, 2016: 10.0, 2017: 50.0, 2024: 25.0}
    trips = [
        trip(datetime(y, m, 9), miles=x)
        for y, x in levels.items()
        for m in range(1, 13)
    ]
    result = monthly.detect_co2_level_shifts(
        transformed(spark, [*trips, trip(None, fleet="green")])
    )
    assert_same_rows(
        [
            (*row[:2], f"{row[2]:%Y-%m} {row[3]:%Y-%m}", row[4])
            for row in result.collect()
        ],
        [
            ("yellow", 1, "2015-01 2016-12", 4.0),
            ("yellow", 2, "2017-01 2017-12", 20.0),
            ("yellow", 3, "2018-01 2023-12", 0.0),
            ("yellow", 4, "2024-01 2024-12", 10.0),
            ("green", 1, "2015-01 2015-03", 0.0),
            ("green", 2, "2015-04 2015-06", 0.0),
            ("green", 3, "2015-07 2015-09", 0.0),
            ("green", 4, "2015-10 2024-12", 0.0),
        ],
    )


def test_calendar_effects_match_least_squares_over_all_trips(
    spark, data_dir, warehouse
):
    terms = ["month_of_year", "day_of_week", "hour_of_day"]
    expected = []
    for _, trips in load_trips_with_co2(spark, data_dir).groupby("fleet"):
        design = pd.get_dummies(trips[terms].astype(str)).to_numpy(float)
        fitted = design @ np.linalg.lstsq(design, trips.trip_co2_kgs, rcond=1e-10)[0]
        cells = trips.assign(fitted=fitted).groupby(["fleet", *terms])
        cells = cells.agg({"trip_co2_kgs": ["size", "mean"], "fitted": "first"})
        expected += cells.reset_index().itertuples(index=False)
    result = models.calendar_effects_on_co2(spark, data_dir, warehouse.root).collect()
    assert_same_rows(result, expected)

    stored = warehouse.read(models.CALENDAR_EFFECTS).collect()
    effects = {
        (row.fleet, row.term, row.value): row.effect + row.mean_co2 / 3
        for row in stored
    }
    for cell in result:
        total = sum(effects[cell.fleet, term, cell[term]] for term in terms)
        assert total == pytest.approx(cell.fitted_co2)


def test_zones_are_assigned_to_nearest_centroid(spark, data_dir, warehouse):
    trips = load_trips_with_co2(spark, data_dir).query("trip_co2_kgs > 0")
    co2 = trips.pivot_table(
        "trip_co2_kgs", "pu_location_id", "hour_of_day", "sum", fill_value=0
    )
    shares = co2.div(co2.sum(axis=1), axis=0).to_numpy()
    result = models.cluster_zones_by_hourly_co2(spark, data_dir, warehouse.root)
    zones = result.toPandas().sort_values("pu_location_id")
    assert zones.trips.tolist() == trips.groupby("pu_location_id").size().tolist()
    assert set(zones.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[zones.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert zones.centre_distance.tolist() == pytest.approx(
        distances.min(axis=1).tolist(), abs=1e-9
    )
    assert warehouse.read(models.CLUSTER_PROFILES).count() == 4 * 24
    rerun = models.cluster_zones_by_hourly_co2(spark, data_dir)
    assert_same_rows(rerun.collect(), result.collect())


@pytest.mark.parametrize(
    "hours", [[5], [5, 5, 5], [5] * 40 + [6], [1, 2, 3, 3], [1, 2, 3, 4, 4]]
)
def test_no_more_clusters_than_distinct_profiles(spark, hours):
    trips = [
        trip(NOON.replace(hour=hour), pu_location_id=zone)
        for zone, hour in enumerate(hours)
    ]
    zones = zone_clusters.cluster_zones(transformed(spark, trips)).zones.collect()
    assert {row.cluster_id for row in zones} == set(range(len(set(hours))))
    assert all(row.centre_distance == 0 for row in zones)


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(5)

    def make_trip(route, miles, seconds=None, fare=None, **columns):
        return trip(
            NOON + timedelta(days=rng.randrange(200)),
            seconds=miles * 240 * rng.uniform(0.7, 1.3) if seconds is None else seconds,
            miles=miles,
            fare_amount=(
                (3 + 2.5 * miles) * rng.uniform(0.9, 1.1) if fare is None else fare
            ),
            do_location_id=route,
            **columns,
        )

    normal = [
        make_trip(route, route * rng.uniform(0.8, 1.2))
        for route in (2, 20)
        for _ in range(300)
    ]
    outliers = {
        11: ("distance", make_trip(2, 20.0, vendor_id=11)),
        12: ("distance", make_trip(2, -2.0, seconds=480, fare=8.0, vendor_id=12)),
        13: ("duration", make_trip(20, 20.0, seconds=30, vendor_id=13)),
        14: ("duration", make_trip(2, 2.0, seconds=-60, vendor_id=14)),
        15: ("fare", make_trip(2, 2.0, fare=400.0, vendor_id=15)),
    }
    null_trip = trip(None, miles=None, vendor_id=None)
    clean = create_df(
        spark, [*normal, null_trip, *(row for _, row in outliers.values())], TRIP_SCHEMA
    )
    scored = anomalies.score_trips(
        clean, anomalies.compute_peer_baselines(clean)
    ).collect()
    assert len(scored) == 606 and all(row.anomaly_score >= 0 for row in scored)
    flagged = {row.vendor_id: row.suspect for row in scored if row.suspect}
    assert flagged == {vendor: feature for vendor, (feature, _) in outliers.items()}


def test_anomaly_scoring_flags_most_invalid_trips_and_few_valid_ones(
    spark, sample_data
):
    scored = models.score_trip_anomalies(spark, sample_data).toPandas()
    assert len(scored) == TripData(spark, sample_data).clean().count()
    is_invalid = (scored.trip_distance < 0) | (scored.dropoff_ts <= scored.pickup_ts)
    assert scored.suspect[is_invalid].notna().mean() > 0.95
    assert scored.suspect[~is_invalid].notna().mean() < 0.03
