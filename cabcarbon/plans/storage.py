"""Queries that read and write trips in a warehouse's named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analytics.factors import latest_edition
from cabcarbon.functions.measures import trip_totals
from cabcarbon.jobs.rebuild import rebuild_stale_stages
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.plans.shared_sql import (
    REISSUED_YELLOW_TRIPS,
    WITH_TRIPS,
    build_trip_ctes,
)
from cabcarbon.schema import GREEN, RAW_SCHEMA, YELLOW
from cabcarbon.sources import monthly_files
from cabcarbon.sources.raw_table import (
    RawTable,
    collect_file_keys,
    rebalance_by_file_if_needed,
)
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.views import query_stages
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    Table,
    Warehouse,
)

# A snapshot of the raw trips, unaffected by later loads.
RAW_SNAPSHOT = Table(
    "raw_snapshot", RAW_SCHEMA, partition_by=("fleet",), open_ended=True
)

# Spark SQL over the stage tables: row counts at each stage and total CO2, per fleet and year.
YEARLY_STAGE_COUNTS = """
WITH stages AS (
    SELECT 'raw' AS stage, fleet, pickup_ts, NULL AS trip_co2_kgs FROM raw_trips
    UNION ALL SELECT 'clean', fleet, pickup_ts, NULL FROM clean_trips
    UNION ALL SELECT 'transformed', fleet, pickup_ts, trip_co2_kgs FROM transformed_trips
), years AS (
    SELECT fleet, bigint(year(pickup_ts)) AS pickup_year, count_if(stage = 'raw') AS raw_rows,
        count_if(stage = 'clean') AS clean_rows,
        count_if(stage = 'transformed') AS transformed_rows, sum(trip_co2_kgs) AS total_co2
    FROM stages
    GROUP BY ALL
)
SELECT fleet, pickup_year, raw_rows, clean_rows, transformed_rows,
    coalesce(factor_rows, 0) AS factor_rows, total_co2
FROM years
LEFT JOIN (SELECT vehicle_type, count(*) AS factor_rows FROM emission_factors GROUP BY ALL)
    ON vehicle_type = fleet || '_taxi'
"""


def scan_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow fleet's trips exactly as they were published."""
    return monthly_files.scan_trip_parquet(
        spark, TripData(spark, data_dir).path("yellow_trips")
    )


SCAN_TRIP_PARQUET_SQL = "SELECT * FROM yellow_trips"


def create_table_as(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Create a snapshot table of the raw trips; fail if it already exists."""
    return Warehouse.at(spark, warehouse).create(
        RAW_SNAPSHOT, TripData(spark, data_dir).raw()
    )


def load_if_absent(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Create a snapshot table of the raw trips unless a fully written one exists."""
    raw = TripData(spark, data_dir).raw()
    return Warehouse.at(spark, warehouse).create_if_absent(RAW_SNAPSHOT, raw)


def append_batch(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the snapshot with the yellow trips, then append the green trips."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    target.replace(RAW_SNAPSHOT, data.fleet_trips(YELLOW))
    return target.append(RAW_SNAPSHOT, data.fleet_trips(GREEN))


CREATE_TABLE_AS_SQL = LOAD_IF_ABSENT_SQL = APPEND_BATCH_SQL = (
    f"{WITH_TRIPS} SELECT * FROM raw"
)


def scan_named_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Read the clean trips table by name, materializing it first if it is missing or stale."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    target.create_if_absent(CLEAN_TRIPS, data.clean(), data.trips_origin())
    return target.read(CLEAN_TRIPS)


def materialize_stage(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the transformed trips table in one pass, without materializing the clean stage."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    transformed = transform_trips(data.clean(), data.factors())
    return target.replace(TRANSFORMED_TRIPS, transformed, data.transformed_origin())


def refresh_lookup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the factor lookup with the latest edition and use it to total CO2 per fleet."""
    data = TripData(spark, data_dir)
    factors = Warehouse.at(spark, warehouse).replace(
        FACTORS, latest_edition(data.editions())
    )
    return transform_trips(data.clean(), factors).groupBy("fleet").agg(*trip_totals())


SCAN_NAMED_TABLE_SQL = f"{WITH_TRIPS} SELECT * FROM clean"
MATERIALIZE_STAGE_SQL = f"{WITH_TRIPS} SELECT * FROM transformed"
REFRESH_LOOKUP_SQL = f"""{WITH_TRIPS}
SELECT fleet, count(*) AS trips, sum(trip_distance) AS total_miles,
    sum(trip_distance * co2_grams_per_mile / 1000) AS total_co2
FROM clean
LEFT JOIN (FROM factor_editions QUALIFY valid_from = max(valid_from) OVER ())
    ON vehicle_type = fleet || '_taxi'
GROUP BY ALL
"""


def query_stages_in_sql(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    sql: str = YEARLY_STAGE_COUNTS,
) -> DataFrame:
    """Rebuild any stale stage tables, then run SQL that references them by name.

    If the raw table is missing, it is first loaded from ``data_dir``, with reissued files
    replacing the originals.
    """
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    raw_table = RawTable(target)
    if not raw_table.exists():
        reissues = data.reissues(YELLOW)
        raw_table.append(rebalance_by_file_if_needed(data.raw()))
        raw_table.store_files(reissues, collect_file_keys(reissues))
    if not target.is_current(FACTORS):
        target.replace(FACTORS, data.factors(), data.factors_origin())
    rebuild_stale_stages(target)
    return query_stages(target, sql)


QUERY_STAGES_IN_SQL_SQL = f"""{build_trip_ctes(yellow=REISSUED_YELLOW_TRIPS)}
SELECT fleet, year(pickup_ts) AS pickup_year, count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'clean') AS clean_rows,
    count(*) FILTER (stage = 'transformed') AS transformed_rows,
    (SELECT count(*) FROM vehicle_emissions WHERE vehicle_type = fleet || '_taxi') AS factor_rows,
    sum(trip_co2_kgs) AS total_co2
FROM (
    SELECT *, 'raw' AS stage FROM raw
    UNION ALL BY NAME SELECT *, 'clean' AS stage FROM clean
    UNION ALL BY NAME SELECT *, 'transformed' AS stage FROM transformed
)
GROUP BY fleet, pickup_year
"""
