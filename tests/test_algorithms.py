"""Tests for the distributed algorithms against brute-force reference implementations."""

import random
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabcarbon.analytics.pooling import ride_pooling_savings
from cabcarbon.operators import graphs
from cabcarbon.operators.order_statistics import exact_percentiles
from cabcarbon.plans import places, profiles, quality, scenarios
from cabcarbon.quality.clipping import clipped_distance_profile
from cabcarbon.quality.repeats import near_duplicate_clusters
from cabcarbon.schema import FACTOR_SCHEMA, ROUTE_KEYS, TRIP_SCHEMA
from cabcarbon.sources.trip_data import TripData
from tests import brute_force
from tests.compare import assert_same_rows
from tests.made_up import FACTORS, create_df, trip

NEW_YEARS_EVE = datetime(2023, 12, 31, 23, 50)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_exact_across_distributions(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(501)],
        "narrow": [7 + rng.random() * 1e-6 for _ in range(100)],
        "ties": [rng.choice([-0.0, 0.0, 1.5, 2.5]) for _ in range(200)],
        "single": [3.0],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = spark.createDataFrame(
        [*rows, ("empty", None)], "name string, value double"
    )
    quantiles = {"lowest": 0, "p10": 0.1, "median": 0.5, "highest": 1}
    expected = [
        (
            name,
            len(values),
            len(values) + 1,
            *np.quantile(values, list(quantiles.values())).tolist(),
        )
        for name, values in groups.items()
    ]
    result_df = exact_percentiles(
        values_df, ["name"], "value", quantiles, records=F.lit(1)
    )
    assert_same_rows(
        result_df.collect(), [*expected, ("empty", 0, 1, None, None, None, None)]
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
    ]
    components = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1, 2.0)],
        [(0, leaf, 1.0) for leaf in range(1, 30)],
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, 5.0), (3, 4, 1.0), (5, 5, 1.0)],
    ],
    ids=["loop", "dead ends", "two traps"],
)
def test_page_rank(spark, edges):
    edges_df = spark.createDataFrame(edges, "source long, target long, weight double")
    assert_same_rows(graphs.page_rank(edges_df).collect(), brute_force.page_rank(edges))


def test_shortest_paths_minimise_distance_not_hop_count(spark):
    edges = [*((node, node + 1, 1.0) for node in range(20)), (0, 20, 50.0), (7, 3, 0.5)]
    edges_df = spark.createDataFrame(edges, "source long, target long, length double")
    assert_same_rows(
        graphs.shortest_paths(edges_df).collect(), brute_force.shortest_paths(edges)
    )


def test_zone_pagerank(spark, data_dir):
    trips_df = (
        TripData(spark, data_dir)
        .transformed()
        .filter("trip_co2_kgs > 0")
        .dropna(subset=ROUTE_KEYS)
    )
    edges = [
        (*route, sum(row.trip_co2_kgs for row in rows))
        for route, rows in brute_force.group_rows(
            trips_df.collect(), *ROUTE_KEYS
        ).items()
    ]
    zones, co2 = brute_force.build_adjacency_matrix(edges, absent=0)
    scores = [score for _, score in brute_force.page_rank(edges)]
    expected = zip(zones, co2.sum(axis=1), co2.sum(axis=0), scores)
    assert_same_rows(places.zone_flow_rank(spark, data_dir).collect(), expected)


def test_shortest_zone_distances(spark, data_dir):
    data = TripData(spark, data_dir)
    valid_zone_ids = {
        zone.location_id
        for zone in data.zones().collect()
        if zone.service_zone is not None
    }
    routes = brute_force.group_rows(
        data.clean().filter("trip_distance > 0").collect(), *ROUTE_KEYS
    )
    median_miles = {
        route: statistics.median(row.trip_distance for row in rows)
        for route, rows in routes.items()
        if len(set(route) & valid_zone_ids) == 2
    }
    paths = brute_force.shortest_paths(
        [(*route, miles) for route, miles in median_miles.items()]
    )
    expected = [(*path, median_miles.get(path[:2])) for path in paths]
    assert_same_rows(
        places.shortest_zone_distances(spark, data_dir).collect(), expected
    )


def test_near_duplicate_clusters(spark, data_dir):
    trips = TripData(spark, data_dir).clean().collect()
    expected = list(brute_force.near_duplicate_clusters(trips))
    assert expected
    assert_same_rows(
        quality.near_duplicate_clusters(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("step", [0.25, 1, 15])
def test_near_duplicate_clusters_with_dense_trips_around_midnight(spark, step):
    rng = random.Random(3)
    trips = [
        trip(
            start + timedelta(seconds=step * rng.randrange(int(1200 / step))),
            seconds=step * rng.randrange(int(-60 / step), int(300 / step)),
            do_location_id=density,
        )
        for start in (NEW_YEARS_EVE, datetime(1969, 12, 31, 23, 50))
        for density in (30, 150, 400)
        for _ in range(density)
    ]
    result_df = near_duplicate_clusters(create_df(spark, trips, TRIP_SCHEMA))
    assert_same_rows(result_df.collect(), brute_force.near_duplicate_clusters(trips))


def test_multi_day_retry_chain_forms_one_cluster(spark):
    pickups = [NEW_YEARS_EVE + timedelta(seconds=30 * step) for step in range(20_000)]
    trips = [*map(trip, pickups), trip(pickups[-1] + timedelta(seconds=30.000001))]
    (cluster,) = near_duplicate_clusters(create_df(spark, trips, TRIP_SCHEMA)).collect()
    assert (cluster.first_pickup, cluster.last_pickup) == (pickups[0], pickups[-1])
    assert cluster.trips == len(pickups)


def test_ride_pooling(spark, data_dir):
    data = TripData(spark, data_dir)
    factors = brute_force.group_rows(data.factors().collect(), "vehicle_type")
    expected = [
        (
            *row,
            row[-1]
            * sum(f.co2_grams_per_mile or 0 for f in factors[f"{row[0]}_taxi",])
            / 1000,
        )
        for row in brute_force.compute_pooling_stats(data.clean().collect())
    ]
    assert_same_rows(
        scenarios.ride_pooling_savings(spark, data_dir).collect(), expected
    )


def test_ride_pooling_with_multi_day_trip_sequences(spark):
    rng, trips = random.Random(4), []
    gap_patterns = [[0, 299, 300], [300], [0, 1, 300, 300.5], [*[280] * 400, 301]]
    for route, gaps in enumerate(gap_patterns * 3):
        pickup = NEW_YEARS_EVE - timedelta(days=2, seconds=rng.randrange(600))
        for _ in range(1500):
            pickup += timedelta(seconds=rng.choice(gaps))
            trips.append(
                trip(pickup, miles=rng.choice([1.0, 2.0, 7.5]), do_location_id=route)
            )
    clean_df = create_df(spark, trips, TRIP_SCHEMA)
    factors_df = create_df(spark, FACTORS, FACTOR_SCHEMA)
    result_df = ride_pooling_savings(clean_df, factors_df).drop("saved_co2")
    assert_same_rows(result_df.collect(), brute_force.compute_pooling_stats(trips))


def test_clipped_distance_profile(spark, data_dir):
    raw_trips = TripData(spark, data_dir).raw().dropna(subset="trip_distance").collect()
    expected = [
        (
            *fleet,
            *brute_force.compute_clipped_stats([row.trip_distance for row in rows]),
        )
        for fleet, rows in brute_force.group_rows(raw_trips, "fleet").items()
    ]
    assert_same_rows(
        profiles.clipped_distance_profile(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "distances",
    [
        [4.2],
        [0.1] * 30,
        [*[0.1] * 50, 7.3e15],
        [*[1.0, 2.0, 3.0] * 20, 40.0, 1e6, -1e12, 1e100],
        [1e9 + step / 64 for step in range(40)],
        [*[0.0] * 31, -4.0, 4.0],
    ],
    ids=[
        "one",
        "equal",
        "equal but one",
        "wild",
        "far from zero",
        "exactly at the limit",
    ],
)
def test_clipping_is_numerically_stable_with_extreme_values(spark, distances):
    raw_df = create_df(spark, [trip(miles=miles) for miles in [*distances, None]])
    expected = [("yellow", *brute_force.compute_clipped_stats(distances))]
    assert_same_rows(clipped_distance_profile(raw_df).collect(), expected)
