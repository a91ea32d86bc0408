"""Estimate the savings from pooling single-passenger trips on the same route.

Each unmatched trip is greedily paired with the next trip on its route if that trip departs within
the maximum wait. Although this looks sequential, the only state carried between days is whether a
trip is still unmatched. Each route and day is therefore computed independently for both cases,
and a second pass over the daily rows selects the one that applies. This limits skew: the busiest
route can be split across as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, seconds_interval, year_of
from cabcarbon.functions.columns import floor_div
from cabcarbon.functions.measures import trip_co2_kgs
from cabcarbon.operators.emissions import join_total_factor
from cabcarbon.schema import ROUTE_KEYS

_ROUTE = ("fleet", *ROUTE_KEYS)


def ride_pooling_savings(
    clean_df: DataFrame, factors: DataFrame, max_wait_seconds: int = 300
) -> DataFrame:
    """Return solo trip counts, pooled pairs, and miles and CO2 saved per fleet and year.

    Each pair saves the distance of its shorter trip and is attributed to its first trip's year.
    """
    max_wait = seconds_interval(max_wait_seconds)
    departures = (
        clean_df.filter("passenger_count = 1 AND trip_distance > 0")
        .dropna(subset=["pickup_ts", *ROUTE_KEYS])
        .groupBy(*_ROUTE, "pickup_ts", "trip_distance")
        .agg(F.count("*").alias("trips"))
    )
    yearly_totals = (
        _resolve_cross_day_pairs(_summarize_daily_pairs(departures, max_wait), max_wait)
        .groupBy("fleet", "pickup_year")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("solo_trips", "pairs", "saved_miles")
            )
        )
    )
    saved_co2 = trip_co2_kgs("saved_miles", "fleet_grams_per_mile").alias("saved_co2")
    return join_total_factor(yearly_totals, factors).select(
        *yearly_totals.columns, saved_co2
    )


def _summarize_daily_pairs(departures: DataFrame, max_wait: Column) -> DataFrame:
    """Aggregate pairs per route and day, with (``if_joined``) and without (``if_alone``) carryover.

    Trips are sessionized into *runs* with no gap above ``max_wait`` and paired consecutively within
    each run. Only the day's first run depends on the previous day. ``last_run`` is the trip count
    of the day's last run, or null if the whole day is one run.
    """
    day_window = Window.partitionBy(*_ROUTE, "day").orderBy(
        "pickup_ts", "trip_distance"
    )
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    trip_count = F.col("trips")
    miles = F.col("trip_distance")
    sessionized_df = (
        departures.withColumn("day", date_of("pickup_ts"))
        .withColumns(
            {
                "before": F.sum(trip_count).over(running_window) - trip_count,
                "new_run": F.col("pickup_ts") - F.lag("pickup_ts").over(day_window)
                > max_wait,
                "previous_miles": F.lag(miles).over(day_window),
            }
        )
        .withColumn(
            "run_start",
            F.max(F.when(F.col("new_run"), F.col("before"))).over(running_window),
        )
    )

    def aggregate_pairs(carryover: int) -> Column:
        unmatched = (F.col("before") - F.coalesce("run_start", F.lit(-carryover))) % 2
        cross_row_pairs = F.when(F.col("before") > 0, unmatched).otherwise(0)
        within_row_pairs = floor_div(trip_count - unmatched, 2)
        saved_miles = (
            cross_row_pairs * F.least(miles, "previous_miles")
            + within_row_pairs * miles
        )
        return F.struct(
            F.sum(cross_row_pairs + within_row_pairs).alias("pairs"),
            F.sum(saved_miles).alias("saved_miles"),
        )

    departure = F.struct("pickup_ts", "trip_distance")
    return sessionized_df.groupBy(*_ROUTE, "day").agg(
        F.sum(trip_count).alias("solo_trips"),
        F.min(departure).alias("first"),
        F.max(departure).alias("last"),
        (F.sum(trip_count) - F.max("run_start")).alias("last_run"),
        aggregate_pairs(0).alias("if_alone"),
        aggregate_pairs(1).alias("if_joined"),
    )


def _resolve_cross_day_pairs(daily_pairs: DataFrame, max_wait: Column) -> DataFrame:
    """Select each day's carryover case and emit a separate row for any pair spanning midnight."""
    route_window = Window.partitionBy(*_ROUTE).orderBy("day")
    prior_days_window = route_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("before")
    prev_trip = F.col("previous")
    continues_run = (
        F.col("first.pickup_ts") - prev_trip["pickup_ts"] <= max_wait
    ).eqNullSafe(True)
    last_run_start = F.coalesce(
        offset + F.col("solo_trips") - F.col("last_run"), F.when(~continues_run, offset)
    )
    has_carryover = continues_run & (
        (offset - F.max(last_run_start).over(prior_days_window)) % 2 == 1
    )

    metrics = F.when(F.col("joined"), F.col("if_joined")).otherwise(F.col("if_alone"))
    within_day_row = _pooling_metrics_struct(
        F.col("day"), F.col("solo_trips"), metrics["pairs"], metrics["saved_miles"]
    )
    saved_miles = F.least(prev_trip["trip_distance"], "first.trip_distance")
    cross_day_row = F.when(
        F.col("joined"),
        _pooling_metrics_struct(
            prev_trip["pickup_ts"], F.lit(0), F.lit(1), saved_miles
        ),
    )
    return (
        daily_pairs.withColumn(
            "before", F.coalesce(F.sum("solo_trips").over(prior_days_window), F.lit(0))
        )
        .withColumn("previous", F.lag("last").over(route_window))
        .withColumn("joined", has_carryover)
        .select("fleet", F.inline(F.array(within_day_row, cross_day_row)))
        .filter("pickup_year IS NOT NULL")
    )


def _pooling_metrics_struct(
    pickup_time: Column, solo_trips: Column, pairs: Column, saved_miles: Column
) -> Column:
    return F.struct(
        year_of(pickup_time).alias("pickup_year"),
        solo_trips.alias("solo_trips"),
        pairs.alias("pairs"),
        saved_miles.alias("saved_miles"),
    )
