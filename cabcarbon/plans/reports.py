"""Pipeline stages (clean, transform, report) and emissions reports by trip and time bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.jobs import stages
from cabcarbon.operators import reports
from cabcarbon.plans.shared_sql import WITH_BUCKETS, WITH_TRIPS
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    Warehouse,
)


def clean_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store valid, deduplicated trips with a cleaning audit and the five quality check results."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    return stages.store_clean_trips(target, data.raw(), origin=data.trips_origin())


CLEAN_TRIPS_SQL = f"{WITH_TRIPS} SELECT * FROM clean"


def transform_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store the clean trips enriched with CO2, speed and calendar features."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    target.create_if_absent(FACTORS, data.factors(), data.factors_origin())
    target.create_if_absent(CLEAN_TRIPS, data.clean(), data.trips_origin())
    return stages.store_transformed_trips(target)


TRANSFORM_TRIPS_SQL = f"{WITH_TRIPS} SELECT * FROM transformed"


def emissions_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store each fleet's highest- and lowest-CO2 time buckets, top trip and monthly series."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    target.create_if_absent(
        TRANSFORMED_TRIPS, data.transformed(), data.transformed_origin()
    )
    return stages.store_report(target)


EMISSIONS_REPORT_SQL = f"""{WITH_BUCKETS}
SELECT fleet, dimension,
    heaviest,
    CASE dimension
        WHEN 'weekday' THEN dayname(DATE '2023-01-01' + heaviest::INT)
        WHEN 'month' THEN monthname(DATE '2022-12-01' + to_months(heaviest::INT))
        ELSE heaviest::VARCHAR
    END AS heaviest_label,
    heaviest_avg_co2,
    lightest,
    CASE dimension
        WHEN 'weekday' THEN dayname(DATE '2023-01-01' + lightest::INT)
        WHEN 'month' THEN monthname(DATE '2022-12-01' + to_months(lightest::INT))
        ELSE lightest::VARCHAR
    END AS lightest_label,
    lightest_avg_co2
FROM extremes
"""


def yearly_emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom hour, weekday, week and month by mean CO2 per fleet and year."""
    return reports.yearly_emissions_report(TripData(spark, data_dir).transformed())


YEARLY_EMISSIONS_REPORT_SQL = f"""{WITH_BUCKETS}
SELECT fleet, pickup_year, dimension,
    first(bucket_value ORDER BY round(mean, 9) DESC, bucket_value) AS heaviest,
    first(mean ORDER BY round(mean, 9) DESC, bucket_value) AS heaviest_avg_co2,
    first(bucket_value ORDER BY round(mean, 9), bucket_value) AS lightest,
    first(mean ORDER BY round(mean, 9), bucket_value) AS lightest_avg_co2
FROM (
    SELECT fleet, pickup_year, dimension, bucket_value, avg(trip_co2_kgs) AS mean
    FROM bucketed
    WHERE pickup_year IS NOT NULL AND trip_co2_kgs IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
"""


def top_co2_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's highest-emitting trip."""
    return reports.top_co2_trip(TripData(spark, data_dir).transformed())


TOP_CO2_TRIP_SQL = f"""{WITH_TRIPS}
(
    SELECT * FROM transformed WHERE fleet = 'yellow'
    ORDER BY trip_co2_kgs DESC, pickup_ts, dropoff_ts, vendor_id, passenger_count, trip_distance,
        rate_code, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
        extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee
    LIMIT 1
) UNION ALL (
    SELECT * FROM transformed WHERE fleet = 'green'
    ORDER BY trip_co2_kgs DESC, pickup_ts, dropoff_ts, vendor_id, store_and_fwd_flag, rate_code,
        pu_location_id, do_location_id, passenger_count, trip_distance, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type,
        trip_type, congestion_surcharge
    LIMIT 1
)
"""


def ranked_co2_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's hour, weekday, week and month buckets by mean CO2 per trip."""
    return reports.ranked_co2_buckets(TripData(spark, data_dir).transformed())


RANKED_CO2_BUCKETS_SQL = f"""{WITH_BUCKETS}
SELECT *, row_number() OVER (
    PARTITION BY fleet, dimension ORDER BY round(avg_co2, 9) DESC, bucket_value
) AS co2_rank
FROM bucket_means
"""


def total_co2_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum CO2 by fleet and month of year, across all years."""
    return reports.total_co2_by_month(TripData(spark, data_dir).transformed())


TOTAL_CO2_BY_MONTH_SQL = f"""{WITH_TRIPS}
SELECT fleet, month_of_year, count(*) AS trips, sum(trip_co2_kgs) AS total_co2
FROM transformed
GROUP BY ALL
ORDER BY fleet, month_of_year
"""


def monthly_co2_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly CO2 totals in millions of kg, pivoted by fleet for plotting."""
    return reports.monthly_co2_series(TripData(spark, data_dir).transformed())


MONTHLY_CO2_SERIES_SQL = f"""{WITH_TRIPS}
SELECT month_of_year, strftime(pickup_ts, '%b') AS month_label,
    sum(trip_co2_kgs) FILTER (fleet = 'yellow') / 1e6 AS yellow_million_kgs,
    sum(trip_co2_kgs) FILTER (fleet = 'green') / 1e6 AS green_million_kgs
FROM transformed
WHERE pickup_ts IS NOT NULL
GROUP BY ALL
"""
