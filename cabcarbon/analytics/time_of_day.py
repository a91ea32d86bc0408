"""Emissions and traffic metrics by time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import (
    date_of,
    day_start,
    hour_of_day,
    hour_start,
    seconds_interval,
)
from cabcarbon.functions.measures import avg_mph, duration_seconds
from cabcarbon.operators.emissions import filter_with_pickup_and_co2
from cabcarbon.operators.order_statistics import exact_percentiles


def weekday_hour_profile(transformed_df: DataFrame) -> DataFrame:
    """Return each fleet's trips and CO2 for all 168 hours of the week, including empty hours."""
    hour_of_week = (F.col("day_of_week") * 24 + F.col("hour_of_day")).alias(
        "hour_of_week"
    )
    metrics = F.struct(
        F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("co2")
    ).alias("cell")
    fleet_profiles = (
        filter_with_pickup_and_co2(transformed_df)
        .groupBy("fleet", hour_of_week)
        .agg(metrics)
        .groupBy("fleet")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_week", "cell"))).alias(
                "cells"
            ),
            F.sum("cell.co2").alias("fleet_co2"),
        )
    )
    return (
        fleet_profiles.selectExpr("*", "explode(sequence(0L, 167L)) AS hour_of_week")
        .withColumn("cell", F.try_element_at("cells", "hour_of_week"))
        .selectExpr(
            "fleet",
            "hour_of_week DIV 24 AS day_of_week",
            "hour_of_week % 24 AS hour_of_day",
            "coalesce(cell.trips, 0) AS trips",
            "coalesce(cell.co2, 0) AS total_co2",
            "cell.co2 / cell.trips AS avg_co2",
            "try_divide(coalesce(cell.co2, 0), fleet_co2) AS co2_share",
        )
    )


def hourly_co2_apportioned(transformed_df: DataFrame) -> DataFrame:
    """Compute CO2 per clock hour, prorating each trip across the hours it overlaps.

    If the dropoff is null or not after the pickup, all CO2 is assigned to the pickup hour. Cleaning
    limits trip duration, which bounds the number of rows each trip explodes into.
    """
    pickup = F.col("pickup_ts")
    end = F.col("end")
    hour = F.col("hour_start")
    overlap = duration_seconds(
        F.greatest(pickup, hour), F.least(end, hour + seconds_interval(3600))
    )
    share = F.coalesce(F.try_divide(overlap, duration_seconds(pickup, end)), F.lit(1.0))
    return (
        filter_with_pickup_and_co2(transformed_df)
        .withColumn("end", F.greatest(pickup, "dropoff_ts"))
        .withColumn(
            "hour_start",
            F.explode(F.sequence(hour_start(pickup), end, seconds_interval(3600))),
        )
        .filter((hour < end) | (hour <= pickup))
        .groupBy("fleet", "hour_start")
        .agg(
            F.count("*").alias("active_trips"),
            F.sum(F.col("trip_co2_kgs") * share).alias("total_co2"),
        )
    )


def peak_concurrent_trips(clean_df: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count per fleet and day, and when it was first reached.

    Net starts per timestamp are cumulatively summed within each hour. Each hour is then reduced to
    its net change and local peak, so no task sorts more than one hour of one fleet's events.
    """
    day_keys = ["fleet", "service_date"]
    hour_window = Window.partitionBy(*day_keys, "hour").orderBy("instant")
    prior_hours_window = (
        Window.partitionBy(*day_keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_aggs = [
        F.max("under_way").alias("under_way"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias("instant"),
    ]
    active_at_hour_start = F.coalesce(
        F.sum("change").over(prior_hours_window), F.lit(0)
    )
    return (
        _net_trip_starts_by_day(clean_df)
        .withColumn("hour", F.hour("instant"))
        .withColumn("under_way", F.sum("change").over(hour_window))
        .groupBy(*day_keys, "hour")
        .agg(F.sum("change").alias("change"), *peak_aggs)
        .withColumn("under_way", active_at_hour_start + F.col("under_way"))
        .groupBy(*day_keys)
        .agg(*peak_aggs)
        .toDF(*day_keys, "peak_trips", "peak_at")
    )


def _net_trip_starts_by_day(clean_df: DataFrame) -> DataFrame:
    """Count starts minus ends per timestamp. Trips spanning midnight restart on the next day."""
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    day = F.col("service_date")
    return (
        clean_df.filter(dropoff > pickup)
        .withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.date_diff(dropoff, pickup)))
        )
        .withColumn("service_date", F.date_add(pickup, "day"))
        .withColumn("start", F.greatest(pickup, day_start(day)))
        .withColumn("end", F.when(date_of(dropoff) == day, dropoff))
        .filter(F.col("start") < dropoff)
        .selectExpr(
            "fleet", "service_date", "stack(2, start, 1, end, -1) AS (instant, change)"
        )
        .filter("instant IS NOT NULL")
        .groupBy("fleet", "service_date", "instant")
        .agg(F.sum("change").alias("change"))
    )


def speed_percentiles_by_hour(clean_df: DataFrame) -> DataFrame:
    """Compute overall speed and exact trip speed percentiles per fleet and pickup hour."""
    keys = ["fleet", "hour_of_day"]
    percentiles = {"p10_mph": 0.1, "median_mph": 0.5, "p90_mph": 0.9}
    miles = F.col("trip_distance")
    duration = F.col("seconds")
    speeds = (
        clean_df.filter("trip_distance > 0 AND dropoff_ts > pickup_ts")
        .withColumns(
            {"hour_of_day": hour_of_day("pickup_ts"), "seconds": duration_seconds()}
        )
        .withColumn("mph", avg_mph(miles, duration))
    )
    return exact_percentiles(
        speeds, keys, "mph", percentiles, miles=miles, time=duration
    ).select(
        *keys,
        F.col("total_n").alias("trips"),
        avg_mph("total_miles", "total_time").alias("overall_mph"),
        *percentiles,
    )
