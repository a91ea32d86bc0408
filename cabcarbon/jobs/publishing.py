"""Publish partitioned copies of the data for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabcarbon.analytics.zones import zone_day_totals
from cabcarbon.functions.calendar import month_start, year_of
from cabcarbon.schema import (
    DATE,
    INTEGER,
    DOUBLE,
    RAW_SCHEMA,
    STRING,
    extend_schema,
    build_schema,
)
from cabcarbon.sources.csv_export import read_csv, write_csv
from cabcarbon.sources.warehouse import Table, Warehouse

TRIPS_BY_PICKUP_MONTH = Table(
    "trips_by_pickup_month",
    extend_schema(RAW_SCHEMA, pickup_month=DATE),
    partition_by=("fleet", "pickup_month"),
)
ZONE_DAY_TOTALS = Table(
    "zone_day_totals",
    build_schema(
        {
            "fleet": STRING,
            "pickup_date": DATE,
            "pu_location_id": INTEGER,
            "zone_name": STRING,
            "trips": INTEGER,
            "total_miles": DOUBLE,
            "total_co2": DOUBLE,
            "pickup_year": INTEGER,
        }
    ),
    partition_by=("fleet", "pickup_year"),
)


def partition_by_pickup_month(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Write all raw rows partitioned by fleet and pickup month, and return the table."""
    with_month = raw.withColumn("pickup_month", month_start("pickup_ts"))
    return warehouse.replace(
        TRIPS_BY_PICKUP_MONTH, _rebalance_for_write(with_month, TRIPS_BY_PICKUP_MONTH)
    )


def export_zone_day_totals(
    warehouse: Warehouse, transformed: DataFrame, zones: DataFrame
) -> DataFrame:
    """Export daily pickup zone totals as CSV partitioned by fleet and year, and read them back."""
    totals = zone_day_totals(transformed, zones).withColumn(
        "pickup_year", year_of("pickup_date")
    )
    write_csv(warehouse, ZONE_DAY_TOTALS, _rebalance_for_write(totals, ZONE_DAY_TOTALS))
    return read_csv(warehouse, ZONE_DAY_TOTALS).drop("pickup_year")


def _rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance so small partitions get one file and large ones split at the advisory size."""
    return df.hint("rebalance", *table.partition_by)
