"""CO2 breakdowns by trip characteristics. All functions take transformed trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import year_of
from cabcarbon.functions.columns import ceil_div, explode_values, sum_or_zero
from cabcarbon.functions.measures import trip_totals
from cabcarbon.operators.emissions import filter_with_pickup_and_co2
from cabcarbon.operators.order_statistics import running_totals, value_counts


def co2_by_distance_band(
    trips: DataFrame, upper_bounds: Sequence[int] = (1, 2, 5, 10, 25, 100)
) -> DataFrame:
    """Aggregate each fleet's trips and CO2 by distance band. Upper bounds are inclusive."""
    miles = F.col("trip_distance")
    fleet_window = Window.partitionBy("fleet")
    band = F.coalesce(
        *(F.when(miles <= bound, bound) for bound in sorted(upper_bounds))
    )
    return (
        trips.filter(miles > 0)
        .groupBy("fleet", band.cast("bigint").alias("up_to_miles"))
        .agg(*trip_totals())
        .withColumn(
            "trip_share", F.try_divide("trips", F.sum("trips").over(fleet_window))
        )
        .withColumn(
            "co2_share",
            F.try_divide("total_co2", F.sum("total_co2").over(fleet_window)),
        )
    )


def co2_per_passenger_mile(trips: DataFrame) -> DataFrame:
    """Compute grams of CO2 per passenger-mile and solo trips' share of CO2, by fleet and year."""
    passenger_miles = F.sum(F.col("passenger_count") * F.col("trip_distance"))
    total_co2 = F.sum("trip_co2_kgs")
    solo_co2 = sum_or_zero("trip_co2_kgs", where=F.col("passenger_count") == 1)
    return (
        filter_with_pickup_and_co2(trips)
        .filter("trip_distance > 0 AND passenger_count > 0")
        .groupBy("fleet", year_of("pickup_ts").alias("pickup_year"))
        .agg(
            F.count("*").alias("trips"),
            passenger_miles.alias("passenger_miles"),
            total_co2.alias("total_co2"),
            (total_co2 * 1000 / passenger_miles).alias("grams_per_passenger_mile"),
            F.try_divide(solo_co2, total_co2).alias("solo_co2_share"),
        )
    )


def co2_concentration(
    trips: DataFrame, percents: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Compute the share of each fleet's CO2 from its highest-emitting N percent of trips.

    Trips are counted per CO2 value and cumulatively summed in descending order. The cutoff for
    each percentage is the value at which the running count reaches it.
    """
    co2 = F.col("trip_co2_kgs")
    counts = value_counts(trips, ["fleet"], "trip_co2_kgs", co2=co2)
    excess_trips = F.col("running_n") - F.col("trips")
    top_co2 = F.col("running_co2") - excess_trips * co2
    return (
        running_totals(counts, ["fleet"], -co2, ["n", "co2"])
        .withColumn("percent", explode_values(percents))
        .withColumn("trips", ceil_div(F.col("total_n") * F.col("percent"), 100))
        .filter(excess_trips.between(0, F.col("n") - 1))
        .select(
            "fleet",
            F.col("percent").cast("bigint").alias("top_percent"),
            "trips",
            co2.alias("cutoff_co2"),
            top_co2.alias("top_co2"),
            F.try_divide(top_co2, "total_co2").alias("co2_share"),
        )
    )
