"""Time-series queries on emissions, from yearly to hourly granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcarbon.analytics import revisions, time_of_day, trends
from cabcarbon.plans.shared_sql import WITH_SERIES, WITH_TRIPS
from cabcarbon.sources.trip_data import TripData


def co2_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up emissions by fleet, year and month, with subtotals."""
    return trends.co2_calendar_rollup(TripData(spark, data_dir).transformed())


CO2_CALENDAR_ROLLUP_SQL = f"""{WITH_TRIPS}
SELECT
    CASE grouping(fleet, pickup_year, month_of_year)
        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'fleet' ELSE 'all'
    END AS rollup_level,
    fleet, pickup_year, month_of_year, count(*) AS trips, sum(trip_distance) AS total_miles,
    sum(trip_co2_kgs) AS total_co2, avg(trip_co2_kgs) AS avg_co2, max(trip_co2_kgs) AS max_co2
FROM (SELECT *, year(pickup_ts) AS pickup_year FROM transformed)
GROUP BY ROLLUP (fleet, pickup_year, month_of_year)
HAVING trips > 0
"""


def monthly_co2_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly CO2 with year-to-date totals and year-over-year change."""
    return trends.monthly_co2_year_over_year(TripData(spark, data_dir).transformed())


MONTHLY_CO2_YEAR_OVER_YEAR_SQL = f"""{WITH_SERIES}
SELECT *,
    sum(total_co2) OVER (PARTITION BY fleet, year(pickup_month) ORDER BY pickup_month)
        AS year_to_date_co2,
    lag(total_co2, 12) OVER months AS prior_year_co2,
    total_co2 / nullif(lag(total_co2, 12) OVER months, 0) AS prior_year_ratio,
    total_co2 / nullif(sum(total_co2) OVER (PARTITION BY pickup_month), 0) AS fleet_share
FROM monthly
WINDOW months AS (PARTITION BY fleet ORDER BY pickup_month)
"""


def daily_co2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily CO2 with 7-day and 28-day trailing averages."""
    return trends.daily_co2_trend(TripData(spark, data_dir).transformed())


DAILY_CO2_TREND_SQL = f"""{WITH_SERIES}
SELECT *,
    avg(total_co2) OVER (days ROWS 6 PRECEDING) AS avg_co2_7_days,
    avg(total_co2) OVER (days ROWS 27 PRECEDING) AS avg_co2_28_days
FROM daily
WINDOW days AS (PARTITION BY fleet ORDER BY pickup_date)
"""


def unusual_co2_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily CO2 outliers relative to the same weekday's median over the prior eight weeks."""
    return trends.unusual_co2_days(TripData(spark, data_dir).transformed())


UNUSUAL_CO2_DAYS_SQL = f"""{WITH_SERIES}, compared AS (
    SELECT fleet, pickup_date, total_co2, median(total_co2) OVER (
        PARTITION BY fleet, dayofweek(pickup_date) ORDER BY pickup_date
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS baseline_co2
    FROM daily
)
SELECT *,
    CASE
        WHEN total_co2 > 2 * baseline_co2 + 1e-6 THEN 'high'
        WHEN total_co2 < baseline_co2 / 2 - 1e-6 THEN 'low'
    END AS direction
FROM compared
WHERE pickup_date >= DATE '2015-02-26' AND baseline_co2 > 1e-6 AND direction IS NOT NULL
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fleet's CO2 by weekday and hour, covering all 168 hours of the week."""
    return time_of_day.weekday_hour_profile(TripData(spark, data_dir).transformed())


WEEKDAY_HOUR_PROFILE_SQL = f"""{WITH_TRIPS}, counted AS (
    SELECT * FROM transformed WHERE pickup_ts IS NOT NULL AND trip_co2_kgs IS NOT NULL
), cells AS (
    SELECT fleet, day_of_week, hour_of_day, count(trip_co2_kgs) AS trips,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2, avg(trip_co2_kgs) AS avg_co2
    FROM (
        SELECT *, unnest(range(24)) AS hour_of_day
        FROM (SELECT DISTINCT fleet, unnest(range(7)) AS day_of_week FROM counted)
    )
    LEFT JOIN counted USING (fleet, day_of_week, hour_of_day)
    GROUP BY ALL
)
SELECT *, total_co2 / nullif(sum(total_co2) OVER (PARTITION BY fleet), 0) AS co2_share FROM cells
"""


def hourly_co2_apportioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CO2 per clock hour, prorating each trip across the hours it spans."""
    return time_of_day.hourly_co2_apportioned(TripData(spark, data_dir).transformed())


HOURLY_CO2_APPORTIONED_SQL = f"""{WITH_TRIPS}, shares AS (
    SELECT fleet, hour_start, trip_co2_kgs
        * (epoch_us(least(dropoff_ts, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(pickup_ts, hour_start)))
        / (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) AS co2
    FROM (
        SELECT *,
            unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM transformed
        WHERE dropoff_ts > pickup_ts
    )
    UNION ALL
    SELECT fleet, date_trunc('hour', pickup_ts), trip_co2_kgs
    FROM transformed
    WHERE (dropoff_ts > pickup_ts) IS NOT TRUE
)
SELECT fleet, hour_start, count(*) AS active_trips, sum(co2) AS total_co2
FROM shares
WHERE hour_start IS NOT NULL AND co2 IS NOT NULL
GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, a lower bound on the number of vehicles needed."""
    return time_of_day.peak_concurrent_trips(TripData(spark, data_dir).clean())


PEAK_CONCURRENT_TRIPS_SQL = f"""{WITH_TRIPS}, changes AS (
    SELECT fleet, unnest([pickup_ts, dropoff_ts, dropoff_ts::DATE::TIMESTAMP]) AS instant,
        unnest([1, -1, 0]) AS change
    FROM clean
    WHERE dropoff_ts > pickup_ts
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY fleet ORDER BY instant) AS under_way FROM changes
)
SELECT fleet, instant::DATE AS service_date, max(under_way)::BIGINT AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY ALL
"""


def speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip speed percentiles by pickup hour, as a measure of congestion."""
    return time_of_day.speed_percentiles_by_hour(TripData(spark, data_dir).clean())


SPEED_PERCENTILES_BY_HOUR_SQL = f"""{WITH_TRIPS}
SELECT fleet, hour(pickup_ts) AS hour_of_day, count(*) AS trips,
    sum(trip_distance) / sum(hours) AS overall_mph,
    quantile_cont(trip_distance / hours, 0.1) AS p10_mph,
    quantile_cont(trip_distance / hours, 0.5) AS median_mph,
    quantile_cont(trip_distance / hours, 0.9) AS p90_mph
FROM (SELECT *, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 3600e6 AS hours FROM clean)
WHERE trip_distance > 0 AND hours > 0
GROUP BY ALL
"""


def monthly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pickup month's CO2 as of every source file month from then on."""
    data = TripData(spark, data_dir)
    return revisions.monthly_total_revisions(data.raw(), data.factors())


MONTHLY_TOTAL_REVISIONS_SQL = rf"""{WITH_TRIPS}, dated AS (
    SELECT * EXCLUDE (source_file), (source_file[-15:-9] || '-01')::DATE AS filed
    FROM judged
    WHERE regexp_full_match(source_file, fleet || '_tripdata_\d{{4}}-(0[1-9]|1[0-2])\.parquet')
), priced AS (
    SELECT fleet, date_trunc('month', pickup_ts)::DATE AS pickup_month, filed,
        trip_distance * co2_grams_per_mile / 1000 AS co2
    FROM (SELECT * EXCLUDE (filed), min(filed) AS filed FROM dated WHERE NOT bad GROUP BY ALL)
    LEFT JOIN vehicle_emissions ON vehicle_type = fleet || '_taxi'
), totals AS (
    SELECT fleet, pickup_month, as_of_month, count(*) FILTER (filed <= as_of_month) AS trips,
        coalesce(sum(co2) FILTER (filed <= as_of_month), 0) AS total_co2
    FROM priced
    JOIN (SELECT DISTINCT fleet, filed AS as_of_month FROM dated) USING (fleet)
    WHERE as_of_month >= pickup_month
    GROUP BY ALL
)
SELECT *, total_co2 - lag(total_co2, 1, 0) OVER in_order AS added_co2,
    total_co2 / nullif(first_value(total_co2) OVER in_order, 0) AS revision_ratio
FROM totals
WINDOW in_order AS (PARTITION BY fleet, pickup_month ORDER BY as_of_month)
"""
