"""Queries on emissions by zone, borough and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analytics import zones
from cabcarbon.plans.shared_sql import WITH_TRIPS
from cabcarbon.sources.trip_data import TripData


def co2_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's pickup zones by total trip CO2."""
    data = TripData(spark, data_dir)
    return zones.co2_by_pickup_zone(data.transformed(), data.zones())


CO2_BY_PICKUP_ZONE_SQL = f"""{WITH_TRIPS}, totals AS (
    SELECT fleet, pu_location_id, location_id IS NOT NULL AS known_zone, borough, zone_name,
        count(*) AS trips, sum(trip_co2_kgs) AS total_co2, median(trip_co2_kgs) AS median_co2
    FROM transformed
    LEFT JOIN taxi_zones ON location_id = pu_location_id
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY fleet ORDER BY round(total_co2, 6) DESC, pu_location_id
) AS co2_rank
FROM totals
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and CO2 by origin and destination borough."""
    data = TripData(spark, data_dir)
    return zones.borough_flow_matrix(data.transformed(), data.zones())


BOROUGH_FLOW_MATRIX_SQL = f"""{WITH_TRIPS}, flows AS (
    SELECT fleet, lower(trim(origin.borough, ' ')) AS from_borough,
        lower(trim(destination.borough, ' ')) AS to_borough, count(*) AS trips,
        sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2
    FROM transformed
    LEFT JOIN taxi_zones origin ON origin.location_id = pu_location_id
    LEFT JOIN taxi_zones destination ON destination.location_id = do_location_id
    GROUP BY ALL
)
SELECT *, total_co2 / nullif(sum(total_co2) OVER (PARTITION BY fleet, from_borough), 0) AS co2_share
FROM flows
"""


def top_routes_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-emitting routes per fleet and year."""
    data = TripData(spark, data_dir)
    return zones.top_routes_by_co2(data.transformed(), data.zones())


TOP_ROUTES_BY_CO2_SQL = f"""{WITH_TRIPS}, routes AS (
    SELECT fleet, year(pickup_ts) AS pickup_year, pu_location_id, do_location_id,
        count(trip_co2_kgs) AS trips, sum(trip_co2_kgs) AS total_co2
    FROM transformed
    GROUP BY ALL
)
SELECT fleet, pickup_year,
    row_number() OVER (
        PARTITION BY fleet, pickup_year
        ORDER BY round(total_co2, 6) DESC, pu_location_id, do_location_id
    ) AS co2_rank,
    pu_location_id, do_location_id, origin.zone_name AS pickup_zone,
    destination.zone_name AS dropoff_zone, trips, total_co2
FROM (SELECT * FROM routes WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN taxi_zones origin ON origin.location_id = pu_location_id
LEFT JOIN taxi_zones destination ON destination.location_id = do_location_id
QUALIFY co2_rank <= 20
"""


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose distance exceeds three times the median for their route."""
    return zones.route_distance_outliers(TripData(spark, data_dir).clean())


ROUTE_DISTANCE_OUTLIERS_SQL = f"""{WITH_TRIPS}
SELECT fleet, pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance,
    count(*) OVER route AS route_trips, median(trip_distance) OVER route AS route_median_miles
FROM clean
WHERE trip_distance > 0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
WINDOW route AS (PARTITION BY pu_location_id, do_location_id)
QUALIFY route_trips >= 5 AND trip_distance > 3 * route_median_miles + 1e-6
"""


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on CO2-weighted trip flows to guide charger placement."""
    return zones.zone_pagerank(TripData(spark, data_dir).transformed())


def shortest_zone_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path mileage between all zones, including pairs with no direct trip."""
    data = TripData(spark, data_dir)
    return zones.shortest_zone_distances(data.clean(), data.zones())
