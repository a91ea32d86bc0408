"""Queries that run each cleaning and enrichment step in isolation to show its effect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from cabcarbon.functions import calendar, measures
from cabcarbon.functions.rules import DEFAULT_RULES
from cabcarbon.operators import cleaning, emissions
from cabcarbon.plans.quality import QUALITY_CHECKS_SQL
from cabcarbon.plans.shared_sql import WITH_TRIPS
from cabcarbon.quality import audits
from cabcarbon.schema import GREEN
from cabcarbon.sources.trip_data import TripData

_TRIP = ("fleet", "pickup_ts", "dropoff_ts", "trip_distance")


def normalize_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the green fleet's trips to the common schema."""
    return TripData(spark, data_dir).fleet_trips(GREEN)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw trips from all fleets."""
    return TripData(spark, data_dir).raw()


NORMALIZE_FLEET_SQL = f"{WITH_TRIPS} SELECT * FROM raw WHERE fleet = 'green'"
UNION_TRIPS_SQL = f"{WITH_TRIPS} SELECT * FROM raw"


def drop_zero_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw trips with zero passengers."""
    return cleaning.drop_zero_passengers(TripData(spark, data_dir).raw())


def drop_zero_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw trips with zero distance."""
    return cleaning.drop_zero_distance(TripData(spark, data_dir).raw())


def drop_long_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw trips longer than 100 miles."""
    return cleaning.drop_long_distance(TripData(spark, data_dir).raw())


def drop_long_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out raw trips longer than 24 hours."""
    return cleaning.drop_long_duration(TripData(spark, data_dir).raw())


DROP_ZERO_PASSENGERS_SQL = f"{UNION_TRIPS_SQL} WHERE passenger_count IS DISTINCT FROM 0"
DROP_ZERO_DISTANCE_SQL = f"{UNION_TRIPS_SQL} WHERE trip_distance IS DISTINCT FROM 0"
DROP_LONG_DISTANCE_SQL = f"{UNION_TRIPS_SQL} WHERE (trip_distance > 100) IS NOT TRUE"
DROP_LONG_DURATION_SQL = (
    f"{UNION_TRIPS_SQL} WHERE (dropoff_ts > pickup_ts + INTERVAL 1 DAY) IS NOT TRUE"
)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's raw trips that duplicate another trip's meter readings."""
    results_df = audits.run_checks(TripData(spark, data_dir).raw())
    return results_df.filter(results_df.check_name == cleaning.DUPLICATES)


def check_zero_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's raw trips with zero passengers."""
    return _run_check(spark, data_dir, "0 passengers")


def check_zero_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's raw trips with zero distance."""
    return _run_check(spark, data_dir, "0 miles")


def check_long_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's raw trips longer than 100 miles."""
    return _run_check(spark, data_dir, ">100 miles")


def check_long_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fleet's raw trips longer than 24 hours."""
    return _run_check(spark, data_dir, ">24 hours")


def _run_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checks = {name: DEFAULT_RULES.violations()[name]}
    return audits.count_violations(TripData(spark, data_dir).raw(), checks)


_RAW_CHECK = f"SELECT * EXCLUDE (stage) FROM ({QUALITY_CHECKS_SQL}) WHERE stage = 'raw'"
CHECK_DUPLICATES_SQL = f"{_RAW_CHECK} AND check_name = 'duplicates'"
CHECK_ZERO_PASSENGERS_SQL = f"{_RAW_CHECK} AND check_name = '0 passengers'"
CHECK_ZERO_DISTANCE_SQL = f"{_RAW_CHECK} AND check_name = '0 miles'"
CHECK_LONG_DISTANCE_SQL = f"{_RAW_CHECK} AND check_name = '>100 miles'"
CHECK_LONG_DURATION_SQL = f"{_RAW_CHECK} AND check_name = '>24 hours'"


def join_emission_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the clean trips to the emission factor lookup by fleet."""
    data = TripData(spark, data_dir)
    return emissions.join_emission_factor(data.clean(), data.factors())


def add_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add CO2, speed and calendar features to the clean trips without storing the result."""
    return emissions.add_trip_features(join_emission_factor(spark, data_dir))


JOIN_EMISSION_FACTOR_SQL = f"""{WITH_TRIPS}
SELECT clean.*, co2_grams_per_mile
FROM clean
LEFT JOIN vehicle_emissions ON vehicle_type = fleet || '_taxi'
"""
ADD_TRIP_FEATURES_SQL = f"{WITH_TRIPS} SELECT * FROM transformed"


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean trip's duration in seconds."""
    return _select_trip_metric(
        spark, data_dir, measures.duration_seconds().alias("duration_seconds")
    )


def trip_co2_kgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean trip's CO2 in kg, with one output row per lookup row for its fleet."""
    co2 = measures.trip_co2_kgs("trip_distance", "co2_grams_per_mile")
    return join_emission_factor(spark, data_dir).select(
        *_TRIP, co2.alias("trip_co2_kgs")
    )


def avg_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean trip's average speed in mph."""
    speed = measures.avg_mph("trip_distance", measures.duration_seconds())
    return _select_trip_metric(spark, data_dir, speed.alias("avg_mph"))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each clean trip's pickup hour."""
    return _select_trip_metric(
        spark, data_dir, calendar.hour_of_day("pickup_ts").alias("hour_of_day")
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each clean trip's pickup day of week (0 = Sunday)."""
    return _select_trip_metric(
        spark, data_dir, calendar.day_of_week("pickup_ts").alias("day_of_week")
    )


def week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each clean trip's ISO pickup week."""
    return _select_trip_metric(
        spark, data_dir, calendar.week_of_year("pickup_ts").alias("week_of_year")
    )


def month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each clean trip's pickup month."""
    return _select_trip_metric(
        spark, data_dir, calendar.month_of_year("pickup_ts").alias("month_of_year")
    )


def _select_trip_metric(spark: SparkSession, data_dir: str, value: Column) -> DataFrame:
    return TripData(spark, data_dir).clean().select(*_TRIP, value)


_PER_TRIP = f"{WITH_TRIPS} FROM clean SELECT {', '.join(_TRIP)}"
_SECONDS = "epoch(dropoff_ts - pickup_ts)"
DURATION_SECONDS_SQL = f"{_PER_TRIP}, {_SECONDS} AS duration_seconds"
TRIP_CO2_KGS_SQL = (
    f"{WITH_TRIPS} FROM transformed SELECT {', '.join(_TRIP)}, trip_co2_kgs"
)
AVG_MPH_SQL = f"{_PER_TRIP}, 3600 * trip_distance / nullif({_SECONDS}, 0) AS avg_mph"
HOUR_OF_DAY_SQL = f"{_PER_TRIP}, hour(pickup_ts) AS hour_of_day"
DAY_OF_WEEK_SQL = f"{_PER_TRIP}, dayofweek(pickup_ts) AS day_of_week"
WEEK_OF_YEAR_SQL = f"{_PER_TRIP}, week(pickup_ts) AS week_of_year"
MONTH_OF_YEAR_SQL = f"{_PER_TRIP}, month(pickup_ts) AS month_of_year"
