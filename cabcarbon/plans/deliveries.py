"""Queries that ingest the yellow fleet's reissued files into tables built from the originals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.jobs import deliveries
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.layout import to_fleet_schema
from cabcarbon.plans.shared_sql import REISSUES
from cabcarbon.quality import comparisons
from cabcarbon.schema import YELLOW
from cabcarbon.sources.raw_table import RawTable, rebalance_by_file_if_needed
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import CLEAN_TRIPS, Warehouse

_WITH_DELIVERY = f"WITH delivery AS {REISSUES}"
_PLAUSIBLE = """(
    passenger_count = 0 OR trip_distance = 0 OR trip_distance > 100
    OR epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) > 86400e6
) IS NOT TRUE"""


def diff_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reissued file against its original, without applying the changes."""
    data = TripData(spark, data_dir)
    return comparisons.diff_reissued_months(
        data.fleet_trips(YELLOW), data.reissues(YELLOW)
    )


DIFF_REISSUED_MONTHS_SQL = f"""{_WITH_DELIVERY}, old AS (
    SELECT * FROM yellow_trips WHERE source_file IN (SELECT source_file FROM delivery)
), tagged AS (
    SELECT 'old' AS tag, * FROM old
    UNION ALL SELECT 'new', * FROM delivery
    UNION ALL SELECT 'unchanged', * FROM (FROM old INTERSECT ALL FROM delivery)
    UNION ALL SELECT 'removed', * FROM (FROM old EXCEPT ALL FROM delivery)
    UNION ALL SELECT 'added', * FROM (FROM delivery EXCEPT ALL FROM old)
)
SELECT source_file,
    count(*) FILTER (tag = 'old') AS old_rows,
    count(*) FILTER (tag = 'new') AS new_rows,
    count(*) FILTER (tag = 'unchanged') AS unchanged_rows,
    count(*) FILTER (tag = 'removed') AS removed_rows,
    count(*) FILTER (tag = 'added') AS added_rows,
    coalesce(sum(trip_distance) FILTER (tag = 'removed'), 0) AS removed_miles,
    coalesce(sum(trip_distance) FILTER (tag = 'added'), 0) AS added_miles
FROM tagged
GROUP BY ALL
"""


def append_drifted_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the reissued files to the raw table, handling schema drift in names and types."""
    data = TripData(spark, data_dir)
    table = _ensure_raw_table_loaded(data, Warehouse.at(spark, warehouse))
    return to_fleet_schema(
        deliveries.append_delivery(table, data.reissues(YELLOW)), YELLOW
    )


APPEND_DRIFTED_FILES_SQL = f"{_WITH_DELIVERY} FROM yellow_trips UNION ALL FROM delivery"


def replace_reissued_months(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the reissued months in the raw table and report the outcome per source file."""
    data = TripData(spark, data_dir)
    table = _ensure_raw_table_loaded(data, Warehouse.at(spark, warehouse))
    return (
        deliveries.replace_months(table, data.reissues(YELLOW))
        .filter(F.col("fleet") == YELLOW.name)
        .groupBy("source_file", "outcome")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("passenger_count").alias("total_passengers"),
            F.sum("trip_distance").alias("total_miles"),
        )
    )


REPLACE_REISSUED_MONTHS_SQL = f"""{_WITH_DELIVERY}
SELECT source_file, outcome, count(*) AS stored_rows,
    sum(passenger_count)::BIGINT AS total_passengers, sum(trip_distance) AS total_miles
FROM (
    SELECT *, 'kept' AS outcome FROM yellow_trips ANTI JOIN delivery USING (source_file)
    UNION ALL SELECT *, 'replaced' FROM delivery SEMI JOIN yellow_trips USING (source_file)
    UNION ALL SELECT *, 'added' FROM delivery ANTI JOIN yellow_trips USING (source_file)
)
GROUP BY ALL
"""


def upsert_corrected_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the reissued trips into the raw table by trip key."""
    data = TripData(spark, data_dir)
    table = _ensure_raw_table_loaded(data, Warehouse.at(spark, warehouse))
    return to_fleet_schema(
        deliveries.upsert_corrections(table, data.reissues(YELLOW)), YELLOW
    )


_SAME_KEY = """
    old.vendor_id IS NOT DISTINCT FROM new.vendor_id
    AND old.tpep_pickup_datetime IS NOT DISTINCT FROM new.tpep_pickup_datetime
    AND old.tpep_dropoff_datetime IS NOT DISTINCT FROM new.tpep_dropoff_datetime
    AND old.pu_location_id IS NOT DISTINCT FROM new.pu_location_id
    AND old.do_location_id IS NOT DISTINCT FROM new.do_location_id
"""
UPSERT_CORRECTED_TRIPS_SQL = f"""{_WITH_DELIVERY}
SELECT *, 'kept' AS outcome FROM yellow_trips old ANTI JOIN delivery new ON {_SAME_KEY}
UNION ALL SELECT *, 'updated' FROM delivery new SEMI JOIN yellow_trips old ON {_SAME_KEY}
UNION ALL SELECT *, 'inserted' FROM delivery new ANTI JOIN yellow_trips old ON {_SAME_KEY}
"""


def merge_new_clean_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Clean the reissued trips and insert those not already in the clean table."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    if not target.has(CLEAN_TRIPS):
        yellow_trips = clean_trips(data.fleet_trips(YELLOW))
        target.create(CLEAN_TRIPS, yellow_trips, data.fleets_origin(YELLOW))
    merged = deliveries.merge_new_clean_trips(
        target, data.reissues(YELLOW), name="reissues"
    )
    flagged = merged.withColumn("is_new", F.isnotnull("merged_from")).drop(
        "merged_from"
    )
    return to_fleet_schema(flagged, YELLOW)


MERGE_NEW_CLEAN_TRIPS_SQL = f"""{_WITH_DELIVERY}
SELECT * EXCLUDE (source_file, delivered), bool_and(delivered) AS is_new
FROM (SELECT *, false AS delivered FROM yellow_trips UNION ALL SELECT *, true FROM delivery)
WHERE {_PLAUSIBLE}
GROUP BY ALL
"""


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write monthly totals, then incrementally refresh the months affected by reissued files."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    _ensure_raw_table_loaded(data, target)
    totals = deliveries.refresh_monthly_totals(
        target, data.reissues(YELLOW), data.factors()
    )
    yellow_totals = totals.filter(F.col("fleet") == YELLOW.name)
    return yellow_totals.select("pickup_month", "trips", "total_miles", "total_co2")


REFRESH_MONTHLY_TOTALS_SQL = f"""{_WITH_DELIVERY}, current_trips AS (
    SELECT DISTINCT * EXCLUDE (source_file)
    FROM (FROM yellow_trips ANTI JOIN delivery USING (source_file) UNION ALL FROM delivery)
    WHERE {_PLAUSIBLE}
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, count(*) AS trips,
    sum(trip_distance) AS total_miles, sum(trip_distance * co2_grams_per_mile / 1000) AS total_co2
FROM current_trips
LEFT JOIN vehicle_emissions ON vehicle_type = 'yellow_taxi'
GROUP BY ALL
"""


def _ensure_raw_table_loaded(data: TripData, warehouse: Warehouse) -> RawTable:
    """Return the warehouse's raw table, loading the yellow trips if they were never loaded."""
    table = RawTable(warehouse)
    if YELLOW.name not in table.fleets():
        table.append(rebalance_by_file_if_needed(data.fleet_trips(YELLOW)))
    return table
