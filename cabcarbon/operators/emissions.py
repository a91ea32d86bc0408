"""Compute trip CO2 emissions and add the columns that the reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import (
    day_of_week,
    hour_of_day,
    month_of_year,
    week_of_year,
)
from cabcarbon.functions.columns import quoted
from cabcarbon.functions.measures import avg_mph, duration_seconds, trip_co2_kgs
from cabcarbon.operators.joins import broadcast_if_small
from cabcarbon.schema import VEHICLE_TYPE_SUFFIX


def fleet_factors(factors: DataFrame) -> DataFrame:
    """Filter the emission factors to fleet vehicle types and derive the ``fleet`` column."""
    vehicle_type = F.col("vehicle_type")
    fleet = F.left(vehicle_type, F.length(vehicle_type) - len(VEHICLE_TYPE_SUFFIX))
    return factors.filter(vehicle_type.endswith(VEHICLE_TYPE_SUFFIX)).withColumn(
        "fleet", fleet
    )


def join_emission_factor(trips: DataFrame, factors: DataFrame) -> DataFrame:
    """Add each fleet's ``co2_grams_per_mile``.

    The lookup is kept by hand and is taken as it is: a fleet without a row keeps its trips with a
    null factor, and a fleet with several rows has each trip once per row.
    """
    lookup = fleet_factors(factors).select("fleet", "co2_grams_per_mile")
    joined = trips.join(broadcast_if_small(lookup), "fleet", "left")
    return joined.selectExpr(*map(quoted, trips.columns), "co2_grams_per_mile")


def join_total_factor(totals: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``fleet_grams_per_mile``, the sum of a fleet's emission factors, to mileage totals.

    Applying it to total miles gives the same CO2 as summing trips after ``join_emission_factor``.
    """
    total_factor = F.sum(F.col("co2_grams_per_mile").cast("double")).alias(
        "fleet_grams_per_mile"
    )
    lookup = fleet_factors(factors).groupBy("fleet").agg(total_factor)
    return totals.join(broadcast_if_small(lookup), "fleet", "left")


def add_trip_features(trips: DataFrame) -> DataFrame:
    """Add CO2, average speed and pickup date parts, and drop the joined emission factor."""
    features = {
        "trip_co2_kgs": trip_co2_kgs("trip_distance", "co2_grams_per_mile"),
        "avg_mph": avg_mph("trip_distance", duration_seconds()),
        "hour_of_day": hour_of_day("pickup_ts"),
        "day_of_week": day_of_week("pickup_ts"),
        "week_of_year": week_of_year("pickup_ts"),
        "month_of_year": month_of_year("pickup_ts"),
    }
    return trips.withColumns(features).drop("co2_grams_per_mile")


def transform_trips(clean_df: DataFrame, factors: DataFrame) -> DataFrame:
    """Enrich cleaned trips with CO2, speed and date parts, without shuffling the trips."""
    return add_trip_features(join_emission_factor(clean_df, factors))


def filter_with_pickup_and_co2(transformed: DataFrame) -> DataFrame:
    """Return the trips that have both a pickup time and a CO2 value."""
    return transformed.filter("pickup_ts IS NOT NULL AND trip_co2_kgs IS NOT NULL")
