"""Queries that publish data for downstream consumers and validate the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.jobs import publishing
from cabcarbon.plans.shared_sql import WITH_TRIPS
from cabcarbon.quality.profiles import reconciliation_aggregates
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import Warehouse


def refile_by_pickup_month(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write raw trips partitioned by fleet and pickup month, and summarize each partition."""
    raw_df = TripData(spark, data_dir).raw()
    partitioned_df = publishing.partition_by_pickup_month(
        Warehouse.at(spark, warehouse), raw_df
    )
    row_count, *other_aggs = reconciliation_aggregates()
    file_count = F.count_distinct("source_file").alias("source_files")
    return partitioned_df.groupBy("fleet", "pickup_month").agg(
        row_count, file_count, *other_aggs
    )


REFILE_BY_PICKUP_MONTH_SQL = f"""{WITH_TRIPS}
SELECT fleet, date_trunc('month', pickup_ts)::DATE AS pickup_month, count(*) AS stored_rows,
    count(DISTINCT source_file) AS source_files, min(pickup_ts) AS first_pickup,
    max(pickup_ts) AS last_pickup, sum(trip_distance) AS total_miles
FROM raw
GROUP BY ALL
"""


def export_zone_day_totals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish daily totals per pickup zone as CSV."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    return publishing.export_zone_day_totals(target, data.transformed(), data.zones())


EXPORT_ZONE_DAY_TOTALS_SQL = f"""{WITH_TRIPS}
SELECT fleet, pickup_ts::DATE AS pickup_date, pu_location_id, zone_name, count(*) AS trips,
    sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2
FROM transformed
LEFT JOIN taxi_zones ON location_id = pu_location_id
GROUP BY ALL
"""
