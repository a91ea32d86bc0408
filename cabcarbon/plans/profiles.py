"""Queries that profile the trip data, using exact aggregates or approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.operators.layout import union_trips
from cabcarbon.plans.shared_sql import WITH_TRIPS
from cabcarbon.quality import clipping, profiles, sketches
from cabcarbon.schema import FLEETS
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import Table, Warehouse

FILE_SKETCHES = Table("file_sketches")


def monthly_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null count, distinct count and range per monthly file."""
    raw_df = TripData(spark, data_dir).raw()
    return union_trips(
        *(profiles.monthly_column_profile(raw_df, fleet) for fleet in FLEETS)
    )


MONTHLY_COLUMN_PROFILE_SQL = """
WITH cells AS (
    SELECT 'yellow' AS fleet, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM yellow_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
    UNION ALL
    SELECT 'green' AS fleet, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM green_trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
), typed AS (
    SELECT *,
        CASE WHEN column_name <> 'store_and_fwd_flag' THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN column_name LIKE '%datetime' THEN try_cast(cell AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT fleet, source_file, column_name, count(*) AS raw_rows, count(*) - count(cell) AS null_rows,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell END) AS distinct_values,
    min(number) AS min_number, max(number) AS max_number,
    min(moment) AS min_time, max(moment) AS max_time
FROM typed
GROUP BY ALL
"""


def late_trip_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in months of late-arriving trips to show when monthly totals are final."""
    return profiles.late_trip_lag(TripData(spark, data_dir).raw())


LATE_TRIP_LAG_SQL = rf"""{WITH_TRIPS}, filed AS (
    SELECT * EXCLUDE (source_file), min(
        CASE WHEN regexp_full_match(source_file, fleet || '_tripdata_\d{{4}}-\d\d\.parquet')
            THEN try_strptime(source_file[-15:-9], '%Y-%m') END
    ) AS filing_month
    FROM raw
    GROUP BY ALL
), lags AS (
    SELECT fleet, datediff('month', pickup_ts, filing_month) AS lag_months, count(*) AS trips
    FROM filed
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER fleet_rows AS trip_share,
    CASE WHEN lag_months IS NOT NULL
        THEN sum(trips) OVER (fleet_rows ORDER BY lag_months) / sum(trips) OVER fleet_rows
    END AS cumulative_share
FROM lags
WINDOW fleet_rows AS (PARTITION BY fleet)
"""


def yearly_distance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each fleet's trip distance distribution."""
    return profiles.yearly_distance_drift(TripData(spark, data_dir).clean())


YEARLY_DISTANCE_DRIFT_SQL = f"""{WITH_TRIPS}, both_years AS (
    SELECT fleet, trip_distance, year(pickup_ts) + shift AS pickup_year, shift = 1 AS prior
    FROM (SELECT *, unnest([0, 1]) AS shift FROM clean)
    WHERE pickup_ts IS NOT NULL AND trip_distance IS NOT NULL
), years AS (
    SELECT fleet, pickup_year,
        count(*) FILTER (NOT prior) AS trips, count(*) FILTER (prior) AS prior_trips,
        median(trip_distance) FILTER (NOT prior) AS median_miles,
        median(trip_distance) FILTER (prior) AS prior_median_miles
    FROM both_years
    GROUP BY ALL
    HAVING trips > 0 AND prior_trips > 0
), shorter AS (
    SELECT fleet, pickup_year,
        sum(count(*) FILTER (NOT prior)) OVER up_to AS so_far,
        sum(count(*) FILTER (prior)) OVER up_to AS prior_so_far
    FROM both_years
    GROUP BY fleet, pickup_year, trip_distance
    WINDOW up_to AS (PARTITION BY fleet, pickup_year ORDER BY trip_distance)
)
SELECT years.*, max(abs(so_far / trips - prior_so_far / prior_trips)) AS max_share_gap
FROM years
JOIN shorter USING (fleet, pickup_year)
GROUP BY ALL
"""


def clipped_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipped distance statistics that are robust to outlier meter readings."""
    return clipping.clipped_distance_profile(TripData(spark, data_dir).raw())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of raw trip distance in a single pass."""
    return sketches.approx_distance_quantiles(TripData(spark, data_dir).raw())


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store a sketch per file, and estimate distinct trips and routes per file and per fleet."""
    sketches_df = sketches.file_sketches(TripData(spark, data_dir).raw())
    stored_df = Warehouse.at(spark, warehouse).replace(FILE_SKETCHES, sketches_df)
    return sketches.estimate_distinct(stored_df, ["fleet", "source_file"]).unionByName(
        sketches.estimate_distinct(stored_df, ["fleet"]), allowMissingColumns=True
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.15% of a fleet's raw trips."""
    busiest_routes_df = sketches.busiest_routes(TripData(spark, data_dir).raw())
    return busiest_routes_df.withColumnRenamed("trips", "approx_trips")


APPROX_BUSIEST_ROUTES_SQL = f"""{WITH_TRIPS}
SELECT fleet, pu_location_id, do_location_id,
    (sum(count(*)) OVER (PARTITION BY fleet))::BIGINT AS fleet_trips, count(*) AS approx_trips
FROM raw
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY fleet, pu_location_id, do_location_id
QUALIFY approx_trips >= fleet_trips * 15e-4
"""
