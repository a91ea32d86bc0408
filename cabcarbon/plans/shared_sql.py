"""Shared SQL CTEs for the trip pipeline stages, used as the start of a ``WITH`` clause."""

_WITH_TRIPS_TEMPLATE = """
WITH RECURSIVE raw AS (
    SELECT source_file, 'yellow' AS fleet, * EXCLUDE (source_file)
        RENAME (tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts)
    FROM {yellow}
    UNION ALL BY NAME
    SELECT 'green' AS fleet, *
        RENAME (lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts)
    FROM green_trips
), judged AS (
    SELECT *, zero_passengers OR zero_distance OR long_distance OR long_duration AS bad
    FROM (
        SELECT *,
            (passenger_count = 0) IS TRUE AS zero_passengers,
            (trip_distance = 0) IS TRUE AS zero_distance,
            (trip_distance > 100) IS TRUE AS long_distance,
            (epoch_us(dropoff_ts) - epoch_us(pickup_ts) > 86400e6) IS TRUE AS long_duration
        FROM raw
    )
), clean AS (
    SELECT DISTINCT * EXCLUDE (
        source_file, zero_passengers, zero_distance, long_distance, long_duration, bad
    )
    FROM judged
    WHERE NOT bad
), transformed AS (
    SELECT clean.*,
        trip_distance * co2_grams_per_mile / 1000 AS trip_co2_kgs,
        trip_distance / (nullif(epoch_us(dropoff_ts) - epoch_us(pickup_ts), 0) / 3600e6) AS avg_mph,
        hour(pickup_ts) AS hour_of_day,
        dayofweek(pickup_ts) AS day_of_week,
        week(pickup_ts) AS week_of_year,
        month(pickup_ts) AS month_of_year
    FROM clean
    LEFT JOIN {factors} ON vehicle_type = fleet || '_taxi'
)"""

REISSUES = """(
    SELECT * FROM yellow_trips WHERE false
    UNION ALL
    SELECT * REPLACE (
        round_even(passenger_count, 0)::BIGINT AS passenger_count,
        round_even(ratecode, 0)::BIGINT AS ratecode
    )
    FROM yellow_reissues
)"""
REISSUED_YELLOW_TRIPS = f"""(
    FROM yellow_trips ANTI JOIN yellow_reissues USING (source_file) UNION ALL FROM {REISSUES}
)"""
LATEST_EDITION = "(FROM factor_editions QUALIFY valid_from = max(valid_from) OVER ())"


def build_trip_ctes(
    yellow: str = "yellow_trips", factors: str = "vehicle_emissions"
) -> str:
    """Build the trip CTEs from the given yellow trip and emission factor tables or subqueries."""
    return _WITH_TRIPS_TEMPLATE.format(yellow=yellow, factors=factors)


WITH_TRIPS = build_trip_ctes()

WITH_BUCKETS = f"""{WITH_TRIPS}, bucketed AS (
    SELECT fleet, year(pickup_ts) AS pickup_year, trip_co2_kgs,
        unnest(['hour', 'weekday', 'week', 'month']) AS dimension,
        unnest([hour_of_day, day_of_week, week_of_year, month_of_year]) AS bucket_value
    FROM transformed
), bucket_means AS (
    SELECT fleet, dimension, bucket_value, count(*) AS trips, avg(trip_co2_kgs) AS avg_co2
    FROM bucketed
    GROUP BY ALL
), extremes AS (
    SELECT fleet, dimension,
        first(bucket_value ORDER BY round(avg_co2, 9) DESC, bucket_value) AS heaviest,
        first(avg_co2 ORDER BY round(avg_co2, 9) DESC, bucket_value) AS heaviest_avg_co2,
        first(bucket_value ORDER BY round(avg_co2, 9), bucket_value) AS lightest,
        first(avg_co2 ORDER BY round(avg_co2, 9), bucket_value) AS lightest_avg_co2
    FROM bucket_means
    WHERE bucket_value IS NOT NULL AND avg_co2 IS NOT NULL
    GROUP BY ALL
)"""

WITH_SERIES = f"""{WITH_TRIPS}, daily AS (
    SELECT fleet, pickup_date, count(pickup_ts) AS trips,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2
    FROM (
        SELECT fleet,
            unnest(generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
                AS pickup_date
        FROM (SELECT DISTINCT fleet FROM clean)
    )
    LEFT JOIN (SELECT *, pickup_ts::DATE AS pickup_date FROM transformed) USING (fleet, pickup_date)
    GROUP BY ALL
), monthly AS (
    SELECT fleet, date_trunc('month', pickup_date)::DATE AS pickup_month,
        sum(total_co2) AS total_co2
    FROM daily
    GROUP BY ALL
)"""

MESSAGES = r"""bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM trip_feed
), messages AS (
    SELECT *,
        CASE WHEN regexp_full_match(body ->> 'pickup_ts', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(body ->> 'pickup_ts', '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
        CASE WHEN regexp_full_match(body ->> 'dropoff_ts', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(body ->> 'dropoff_ts', '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
        CASE WHEN json_type(body, 'passenger_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'passenger_count' AS BIGINT) END AS passenger_count,
        CASE WHEN json_type(body, 'trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'trip_distance' AS DOUBLE) END AS trip_distance
    FROM bodies
)"""
