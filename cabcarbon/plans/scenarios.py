"""Queries for CO2 breakdowns by trip segment and for what-if scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analytics import factors, pooling, trip_mix
from cabcarbon.plans.shared_sql import WITH_TRIPS
from cabcarbon.sources.trip_data import TripData


def co2_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and CO2 by distance band."""
    return trip_mix.co2_by_distance_band(TripData(spark, data_dir).transformed())


CO2_BY_DISTANCE_BAND_SQL = f"""{WITH_TRIPS}, bands AS (
    SELECT fleet,
        [x FOR x IN [1, 2, 5, 10, 25, 100] IF x >= trip_distance][1]::BIGINT AS up_to_miles,
        count(*) AS trips, sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2
    FROM transformed
    WHERE trip_distance > 0
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY fleet) AS trip_share,
    total_co2 / nullif(sum(total_co2) OVER (PARTITION BY fleet), 0) AS co2_share
FROM bands
"""


def co2_per_passenger_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CO2 per passenger-mile by fleet and year."""
    return trip_mix.co2_per_passenger_mile(TripData(spark, data_dir).transformed())


CO2_PER_PASSENGER_MILE_SQL = f"""{WITH_TRIPS}
SELECT fleet, year(pickup_ts) AS pickup_year, count(*) AS trips,
    sum(passenger_count * trip_distance) AS passenger_miles, sum(trip_co2_kgs) AS total_co2,
    1000 * total_co2 / passenger_miles AS grams_per_passenger_mile,
    coalesce(sum(trip_co2_kgs) FILTER (passenger_count = 1), 0) / nullif(total_co2, 0)
        AS solo_co2_share
FROM transformed
WHERE pickup_ts IS NOT NULL AND trip_co2_kgs IS NOT NULL
    AND trip_distance > 0 AND passenger_count > 0
GROUP BY fleet, pickup_year
"""


def co2_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each fleet's CO2 that comes from its highest-emitting trips."""
    return trip_mix.co2_concentration(TripData(spark, data_dir).transformed())


CO2_CONCENTRATION_SQL = f"""{WITH_TRIPS}, ranked AS (
    SELECT fleet, trip_co2_kgs,
        row_number() OVER (PARTITION BY fleet ORDER BY trip_co2_kgs DESC) AS place,
        count(*) OVER (PARTITION BY fleet) AS n,
        sum(trip_co2_kgs) OVER (PARTITION BY fleet) AS fleet_co2
    FROM transformed
    WHERE trip_co2_kgs IS NOT NULL
)
SELECT fleet, top_percent, count(*) AS trips, min(trip_co2_kgs) AS cutoff_co2,
    sum(trip_co2_kgs) AS top_co2, sum(trip_co2_kgs) / nullif(max(fleet_co2), 0) AS co2_share
FROM (SELECT *, unnest([1, 5, 10, 25, 50])::BIGINT AS top_percent FROM ranked)
WHERE place <= (n * top_percent + 99) // 100
GROUP BY ALL
"""


def restate_co2_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute yearly CO2 with each edition of the emission factor lookup."""
    data = TripData(spark, data_dir)
    return factors.restate_co2_by_edition(data.clean(), data.editions())


RESTATE_CO2_BY_EDITION_SQL = f"""{WITH_TRIPS}, per_edition AS (
    SELECT *, fleet || '_taxi' AS vehicle_type,
        unnest((SELECT list(DISTINCT valid_from) FROM factor_editions)) AS valid_from
    FROM (SELECT *, row_number() OVER () AS trip FROM clean)
)
SELECT valid_from, fleet, year(pickup_ts) AS pickup_year,
    count(DISTINCT factor_row) AS factor_rows, count(DISTINCT trip) AS clean_trips,
    count(*) AS transformed_rows, sum(trip_distance * co2_grams_per_mile / 1000) AS total_co2
FROM per_edition
LEFT JOIN (SELECT *, row_number() OVER () AS factor_row FROM factor_editions)
    USING (valid_from, vehicle_type)
GROUP BY ALL
"""


def co2_at_factor_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly CO2 using the emission factor in effect on each trip's pickup date."""
    data = TripData(spark, data_dir)
    return factors.co2_at_factor_in_force(data.clean(), data.editions())


CO2_AT_FACTOR_IN_FORCE_SQL = f"""{WITH_TRIPS}, dated AS (
    SELECT vehicle_type, valid_from, max(co2_grams_per_mile) AS co2_grams_per_mile
    FROM factor_editions
    WHERE co2_grams_per_mile IS NOT NULL
    GROUP BY ALL
)
SELECT fleet, date_trunc('month', pickup_ts)::DATE AS pickup_month, valid_from, co2_grams_per_mile,
    count(*) AS trips, sum(trip_distance) AS total_miles,
    sum(trip_distance * co2_grams_per_mile) / 1000 AS total_co2
FROM clean
ASOF LEFT JOIN dated ON vehicle_type = fleet || '_taxi' AND pickup_ts::DATE >= valid_from
GROUP BY ALL
"""


def explain_co2_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year CO2 change into trip count, distance and emission factor effects."""
    data = TripData(spark, data_dir)
    return factors.decompose_co2_change(data.clean(), data.editions())


EXPLAIN_CO2_CHANGE_SQL = f"""
WITH totals AS (
    SELECT fleet, year(pickup_month) AS pickup_year, sum(trips) AS trips, sum(total_miles) AS miles,
        sum(total_miles) FILTER (valid_from IS NOT NULL) AS priced, sum(total_co2) AS co2,
        sum(trips) FILTER (valid_from IS NULL) AS unpriced_trips
    FROM ({CO2_AT_FACTOR_IN_FORCE_SQL})
    GROUP BY ALL
), positive AS (
    FROM totals WHERE miles > 0 AND priced > 0 AND co2 > 0
), ratios AS (
    SELECT now.fleet, now.pickup_year,
        coalesce((now.co2 - prior.co2) / nullif(ln(now.co2 / prior.co2), 0), now.co2) AS log_mean,
        now.trips / prior.trips AS trip_count,
        (now.miles / now.trips) / (prior.miles / prior.trips) AS trip_length,
        (now.priced / now.miles) / (prior.priced / prior.miles) AS priced_share,
        (now.co2 / now.priced) / (prior.co2 / prior.priced) AS factor
    FROM positive now
    JOIN positive prior ON prior.fleet = now.fleet AND prior.pickup_year = now.pickup_year - 1
)
SELECT fleet, pickup_year, coalesce(prior_co2, 0) AS prior_year_co2, coalesce(co2, 0) AS total_co2,
    coalesce(log_mean * ln(trip_count), 0) AS from_trip_count,
    coalesce(log_mean * ln(trip_length), 0) AS from_trip_length,
    coalesce(log_mean * ln(priced_share), 0) AS from_priced_share,
    coalesce(log_mean * ln(factor), 0) AS from_factor,
    CASE WHEN log_mean IS NULL THEN total_co2 - prior_year_co2 ELSE 0 END AS unexplained,
    coalesce(unpriced_trips, 0)::BIGINT AS unpriced_trips
FROM (SELECT DISTINCT fleet, unnest(range(2016, 2025)) AS pickup_year FROM totals)
LEFT JOIN totals USING (fleet, pickup_year)
LEFT JOIN (SELECT fleet, pickup_year + 1 AS pickup_year, co2 AS prior_co2 FROM totals)
    USING (fleet, pickup_year)
LEFT JOIN ratios USING (fleet, pickup_year)
"""


def audit_factor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the manually maintained lookup for exactly one factor per fleet; report CO2 impact."""
    data = TripData(spark, data_dir)
    return factors.audit_factor_lookup(data.clean(), data.factors())


AUDIT_FACTOR_LOOKUP_SQL = f"""{WITH_TRIPS}, candidates AS (
    SELECT *, vehicle_type = fleet || '_taxi' AS exact,
        total_miles * co2_grams_per_mile / 1000 AS co2
    FROM (SELECT fleet, sum(trip_distance) AS total_miles FROM clean GROUP BY ALL)
    LEFT JOIN vehicle_emissions ON lower(trim(vehicle_type, ' ')) = fleet || '_taxi'
)
SELECT fleet,
    CASE
        WHEN count(*) FILTER (exact) > 1 THEN 'repeated'
        WHEN count(co2_grams_per_mile) FILTER (exact) = 0 THEN 'missing'
        ELSE 'ok'
    END AS verdict,
    count(*) FILTER (exact) AS factor_rows, count(*) FILTER (NOT exact) AS near_misses, total_miles,
    sum(co2) FILTER (exact) AS reported_co2, min(co2) AS lowest_co2, max(co2) AS highest_co2
FROM candidates
GROUP BY fleet, total_miles
"""


def vehicle_swap_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's yearly CO2 for the same mileage with alternative vehicle types."""
    data = TripData(spark, data_dir)
    return factors.vehicle_swap_scenarios(data.clean(), data.factors())


VEHICLE_SWAP_SCENARIOS_SQL = f"""{WITH_TRIPS}, vehicles AS (
    SELECT DISTINCT vehicle_type, co2_grams_per_mile, unnest(['yellow', 'green']) AS fleet
    FROM vehicle_emissions
    WHERE vehicle_type IS NOT NULL AND co2_grams_per_mile IS NOT NULL
), years AS (
    SELECT *, total_miles * (
        SELECT sum(co2_grams_per_mile) FROM vehicle_emissions WHERE vehicle_type = fleet || '_taxi'
    ) / 1000 AS current_co2
    FROM (
        SELECT fleet, year(pickup_ts) AS pickup_year, sum(trip_distance) AS total_miles
        FROM clean
        GROUP BY ALL
    )
)
SELECT fleet, pickup_year, vehicle_type, co2_grams_per_mile, total_miles,
    total_miles * co2_grams_per_mile / 1000 AS scenario_co2, current_co2,
    scenario_co2 / nullif(current_co2, 0) AS co2_ratio
FROM years
JOIN vehicles USING (fleet)
"""


def ride_pooling_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate miles and CO2 saved by pooling solo trips on the same route within five minutes."""
    data = TripData(spark, data_dir)
    return pooling.ride_pooling_savings(data.clean(), data.factors())
