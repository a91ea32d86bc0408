"""Queries on trip data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.jobs import screening
from cabcarbon.operators import cleaning
from cabcarbon.plans.shared_sql import MESSAGES, WITH_TRIPS
from cabcarbon.quality import audits, comparisons, repeats
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import Warehouse


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips, recording each trip's first source file and occurrence count."""
    return cleaning.dedup_trips(TripData(spark, data_dir).raw())


DEDUP_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT * EXCLUDE (source_file), min(source_file) AS first_file,
    count(DISTINCT source_file) AS source_files, count(*) AS copies
FROM raw
GROUP BY ALL
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning step."""
    return audits.cleaning_audit(TripData(spark, data_dir).raw())


CLEANING_AUDIT_SQL = f"""{WITH_TRIPS}
SELECT fleet,
    sum(copies)::BIGINT AS rows_before,
    sum(copies - 1)::BIGINT AS duplicates_removed,
    count(*) FILTER (zero_passengers) AS zero_passengers_removed,
    count(*) FILTER (NOT zero_passengers AND (zero_distance OR long_distance)) AS distance_removed,
    count(*) FILTER (bad AND NOT (zero_passengers OR zero_distance OR long_distance))
        AS duration_removed,
    count(*) FILTER (NOT bad) AS rows_after,
    sum(copies)::BIGINT - count(*) FILTER (NOT bad) AS rows_removed
FROM (SELECT * EXCLUDE (source_file), count(*) AS copies FROM judged GROUP BY ALL)
GROUP BY fleet
"""


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks before and after cleaning."""
    return audits.quality_checks(TripData(spark, data_dir).raw())


QUALITY_CHECKS_SQL = f"""{WITH_TRIPS}, staged AS (
    SELECT 'raw' AS stage, * EXCLUDE (source_file) FROM judged
    UNION ALL
    SELECT DISTINCT 'clean', * EXCLUDE (source_file) FROM judged WHERE NOT bad
), counted AS (
    SELECT fleet, stage, [
        count(*) - count(DISTINCT (passenger_count, trip_distance, pickup_ts, dropoff_ts)),
        count(*) FILTER (zero_passengers), count(*) FILTER (zero_distance),
        count(*) FILTER (long_distance), count(*) FILTER (long_duration)
    ] AS counts
    FROM staged
    GROUP BY ALL
)
SELECT fleet, stage,
    unnest(['duplicates', '0 passengers', '0 miles', '>100 miles', '>24 hours']) AS check_name,
    coalesce(unnest(counts), 0) AS violations
FROM (SELECT DISTINCT fleet, unnest(['raw', 'clean']) AS stage FROM raw)
LEFT JOIN counted USING (fleet, stage)
"""


def quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store the clean trips and quarantine each rejected row with its rejection reason."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    return screening.clean_with_quarantine(
        target, data.raw(), origin=data.trips_origin()
    )


QUARANTINE_REJECTED_TRIPS_SQL = f"""{WITH_TRIPS}, numbered AS (
    SELECT * EXCLUDE (files), unnest(files) AS source_file, generate_subscripts(files, 1) AS copy
    FROM (SELECT * EXCLUDE (source_file), list_sort(list(source_file)) AS files FROM judged
          GROUP BY ALL)
)
SELECT source_file,
    CASE
        WHEN copy > 1 THEN 'duplicates'
        WHEN zero_passengers THEN '0 passengers'
        WHEN zero_distance THEN '0 miles'
        WHEN long_distance THEN '>100 miles'
        ELSE '>24 hours'
    END AS reason,
    * EXCLUDE (source_file, copy, zero_passengers, zero_distance, long_distance, long_duration, bad)
FROM numbered
WHERE copy > 1 OR bad
"""


def validate_monthly_files(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each monthly file, load those that pass, and reject the rest."""
    raw_df = TripData(spark, data_dir).raw()
    return screening.load_valid_files(Warehouse.at(spark, warehouse), raw_df)


VALIDATE_MONTHLY_FILES_SQL = f"""{WITH_TRIPS}
SELECT fleet, source_file, count(*) AS raw_rows, count(*) FILTER (bad) AS bad_rows,
    count(*) FILTER (
        passenger_count IS NULL OR trip_distance IS NULL OR pickup_ts IS NULL OR dropoff_ts IS NULL
    ) AS incomplete_rows,
    count(*) - count(DISTINCT judged) AS repeated_rows,
    10 * count(*) FILTER (bad) <= count(*) AS accepted
FROM judged
GROUP BY fleet, source_file
"""


def cleaning_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained trips and CO2 across distance and duration thresholds."""
    data = TripData(spark, data_dir)
    return audits.cleaning_threshold_sweep(data.raw(), data.factors())


CLEANING_THRESHOLD_SWEEP_SQL = f"""{WITH_TRIPS}, by_miles AS (
    SELECT *, trip_distance * co2_grams_per_mile / 1000 AS co2,
        unnest([25, 50, 100, 200])::BIGINT AS max_miles
    FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM judged)
    LEFT JOIN vehicle_emissions ON vehicle_type = fleet || '_taxi'
), swept AS (
    SELECT *, (
        zero_passengers OR zero_distance OR trip_distance > max_miles
        OR epoch_us(dropoff_ts) - epoch_us(pickup_ts) > max_seconds * 1000000
    ) IS NOT TRUE AS kept
    FROM (SELECT *, unnest([10800, 43200, 86400])::BIGINT AS max_seconds FROM by_miles)
)
SELECT fleet, max_miles, max_seconds,
    count(*) FILTER (kept) AS kept_trips, count(*) FILTER (NOT kept) AS removed_trips,
    sum(co2) FILTER (kept) AS total_co2, avg(co2) FILTER (kept) AS avg_co2
FROM swept
GROUP BY ALL
"""


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous trips that pass the cleaning rules and sum the CO2 they add to reports."""
    return audits.residual_anomalies(TripData(spark, data_dir).transformed())


RESIDUAL_ANOMALIES_SQL = f"""{WITH_TRIPS}, flagged AS (
    SELECT fleet, trip_co2_kgs,
        unnest([
            'missing_distance', 'negative_distance', 'missing_time', 'nonpositive_duration',
            'over_100_mph', 'outside_period'
        ]) AS anomaly,
        unnest([
            trip_distance IS NULL, trip_distance < 0, pickup_ts IS NULL OR dropoff_ts IS NULL,
            dropoff_ts <= pickup_ts,
            dropoff_ts > pickup_ts
                AND 36 * trip_distance > (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6,
            year(pickup_ts) NOT BETWEEN 2015 AND 2024
        ]) AS applies
    FROM transformed
)
SELECT fleet, anomaly, count(*) FILTER (applies) AS trips,
    coalesce(sum(trip_co2_kgs) FILTER (applies), 0) AS total_co2
FROM flagged
GROUP BY ALL
"""


def voided_trip_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refund records that match a billed trip and sum the double-counted CO2."""
    return repeats.voided_trip_co2(TripData(spark, data_dir).transformed())


VOIDED_TRIP_CO2_SQL = f"""{WITH_TRIPS}, voids AS (
    SELECT *, EXISTS (
        SELECT 1 FROM clean bill
        WHERE bill.fleet = void.fleet AND bill.total_amount = -void.total_amount
            AND bill.vendor_id IS NOT DISTINCT FROM void.vendor_id
            AND bill.pickup_ts IS NOT DISTINCT FROM void.pickup_ts
            AND bill.dropoff_ts IS NOT DISTINCT FROM void.dropoff_ts
            AND bill.trip_distance IS NOT DISTINCT FROM void.trip_distance
            AND bill.pu_location_id IS NOT DISTINCT FROM void.pu_location_id
            AND bill.do_location_id IS NOT DISTINCT FROM void.do_location_id
    ) AS matched
    FROM transformed void
    WHERE total_amount < 0
)
SELECT fleet, year(pickup_ts) AS pickup_year, count(*) AS voids,
    count(*) FILTER (matched) AS matched_voids,
    coalesce(sum(trip_co2_kgs) FILTER (matched), 0) AS double_counted_co2
FROM voids
GROUP BY ALL
"""


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate trip records whose timestamps differ by seconds."""
    return repeats.near_duplicate_clusters(TripData(spark, data_dir).clean())


def reconcile_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed with the monthly files by day, counting trips missing from either."""
    data = TripData(spark, data_dir)
    return comparisons.reconcile_feed_with_files(data.feed(), data.raw())


RECONCILE_FEED_WITH_FILES_SQL = f"""{WITH_TRIPS}, {MESSAGES}, sent AS (
    SELECT DISTINCT fleet, pickup_ts, dropoff_ts, trip_distance, true AS is_sent
    FROM messages
    WHERE fleet IN ('yellow', 'green')
        AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND trip_distance IS NOT NULL
), filed AS (
    SELECT DISTINCT fleet, date_trunc('second', pickup_ts) AS pickup_ts,
        date_trunc('second', dropoff_ts) AS dropoff_ts, trip_distance, true AS is_filed
    FROM raw
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND trip_distance IS NOT NULL
)
SELECT fleet, pickup_ts::DATE AS pickup_date,
    count(*) FILTER (is_sent AND is_filed) AS matched_trips,
    count(*) FILTER (is_filed IS NULL) AS feed_only_trips,
    count(*) FILTER (is_sent IS NULL) AS file_only_trips,
    coalesce(sum(trip_distance) FILTER (is_filed IS NULL), 0) AS feed_only_miles
FROM sent
FULL JOIN filed USING (fleet, pickup_ts, dropoff_ts, trip_distance)
GROUP BY ALL
HAVING bool_or(is_sent)
"""
