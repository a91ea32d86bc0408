"""The emissions report: top-emitting trips, highest and lowest emitting times, and monthly totals.

All functions take transformed trips unless stated otherwise. A *bucket* is one value of a
calendar dimension across all years, such as hour 8 or every January. With ``summed``, a function
takes pre-aggregated ``calendar_totals`` instead, so that several reports can share one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import month_abbrev, month_name, weekday_name, year_of
from cabcarbon.functions.measures import co2_million_kgs
from cabcarbon.operators.layout import union_trips
from cabcarbon.schema import FLEETS, Fleet

DIMENSIONS = {
    "hour": "hour_of_day",
    "weekday": "day_of_week",
    "week": "week_of_year",
    "month": "month_of_year",
}

# Round means before comparing them, so that floating-point summation order cannot break a tie.
_MEAN_DECIMALS = 9


def top_co2_trip(
    trips: DataFrame,
    k: int = 1,
    fleets: Sequence[Fleet] = FLEETS,
    least_co2: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Return each fleet's ``k`` highest-emitting trips, with all their columns.

    Ties are broken by earliest trip, then by the fleet's columns. Each task keeps only its local
    top ``k``, avoiding a full sort and shuffle. ``least_co2`` is a known lower bound on the CO2 of
    each fleet's top ``k``; predicate pushdown then skips Parquet pages below that bound.
    """

    def get_top_trips(fleet: Fleet) -> DataFrame:
        tiebreakers = map(
            F.asc_nulls_last, dict.fromkeys(["pickup_ts", "dropoff_ts", *fleet.columns])
        )
        fleet_trips = trips.filter(F.col("fleet") == fleet.name)
        lower_bound = (least_co2 or {}).get(fleet.name)
        # Parquet and Spark disagree on signed zeros and NaN, so only a positive bound is safe.
        if lower_bound is not None and lower_bound > 0:
            fleet_trips = fleet_trips.filter(F.col("trip_co2_kgs") >= lower_bound)
        return fleet_trips.orderBy(
            F.desc_nulls_last("trip_co2_kgs"), *tiebreakers
        ).limit(k)

    return union_trips(*map(get_top_trips, fleets))


def top_co2(totals: DataFrame) -> dict[str, float | None]:
    """Collect each fleet's maximum trip CO2 from ``calendar_totals``."""
    return dict(totals.groupBy("fleet").agg(F.max("max_trip_co2")).collect())


def top_trips_per_zone(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest-emitting trips per fleet and pickup zone, with their ``co2_rank``.

    Each task shuffles only its local top ``k`` per zone. The result can be unioned with more trips
    and ranked again.
    """
    tiebreakers = ["pickup_ts", "dropoff_ts", "do_location_id", "trip_distance"]
    window = Window.partitionBy("fleet", "pu_location_id")
    rank = F.row_number().over(
        window.orderBy(F.desc("trip_co2_kgs"), *map(F.asc_nulls_last, tiebreakers))
    )
    return (
        trips.filter("trip_co2_kgs IS NOT NULL")
        .withColumn("co2_rank", rank)
        .filter(F.col("co2_rank") <= k)
        .select(
            "fleet",
            "pu_location_id",
            F.col("co2_rank").cast("bigint"),
            *tiebreakers,
            "trip_co2_kgs",
        )
    )


def calendar_totals(
    trips: DataFrame,
    keys: Sequence[str] = ("fleet",),
    dimensions: Sequence[str] = tuple(DIMENSIONS),
) -> DataFrame:
    """Aggregate trip counts and CO2 by ``keys`` and each combination of the dimensions.

    There are about 11,000 calendar combinations, regardless of the number of trips.
    """
    return trips.groupBy(
        *keys, *(DIMENSIONS[dimension] for dimension in dimensions)
    ).agg(
        F.count("*").alias("trips"),
        F.count("trip_co2_kgs").alias("priced_trips"),
        F.sum("trip_co2_kgs").alias("total_co2"),
        F.max("trip_co2_kgs").alias("max_trip_co2"),
    )


def bucket_totals(
    trips: DataFrame,
    keys: Sequence[str] = ("fleet",),
    dimensions: Sequence[str] = tuple(DIMENSIONS),
    summed: bool = False,
) -> DataFrame:
    """Sum ``trips``, ``priced_trips`` and ``total_co2`` by key, ``dimension`` and ``bucket_value``.

    Trips are scanned once and pre-aggregated to a few thousand dimension combinations, and only
    those rows are unpivoted. All three measures are additive across batches.
    """
    columns = [DIMENSIONS[dimension] for dimension in dimensions]
    totals = trips if summed else calendar_totals(trips, keys, dimensions)
    measures = ["trips", "priced_trips", "total_co2"]
    unpivoted = totals.unpivot(
        [*keys, *measures],
        [
            F.col(column).alias(dimension)
            for dimension, column in zip(dimensions, columns)
        ],
        "dimension",
        "bucket_value",
    )
    sums = [F.sum(name).alias(name) for name in measures]
    return unpivoted.groupBy(*keys, "dimension", "bucket_value").agg(*sums)


def extreme_buckets(totals: DataFrame, keys: Sequence[str] = ("fleet",)) -> DataFrame:
    """Find the buckets in ``bucket_totals`` with the highest and lowest mean CO2 per trip.

    In both cases, ties go to the lowest bucket value. Trips with a null pickup or CO2 are excluded.
    """
    bucket = F.col("bucket_value")
    mean = _rounded_avg_co2()
    desc_sort_key = F.struct(-mean, bucket)
    asc_sort_key = F.struct(mean, bucket)
    return (
        _add_avg_co2(totals)
        .dropna(subset=["bucket_value", "avg_co2"])
        .groupBy(*keys, "dimension")
        .agg(
            F.min_by(bucket, desc_sort_key).alias("heaviest"),
            F.min_by("avg_co2", desc_sort_key).alias("heaviest_avg_co2"),
            F.min_by(bucket, asc_sort_key).alias("lightest"),
            F.min_by("avg_co2", asc_sort_key).alias("lightest_avg_co2"),
        )
    )


def emissions_report(
    trips: DataFrame,
    dimensions: Sequence[str] = tuple(DIMENSIONS),
    summed: bool = False,
) -> DataFrame:
    """Return the labelled buckets with the highest and lowest mean CO2 per fleet and dimension."""
    return extreme_buckets(
        bucket_totals(trips, dimensions=dimensions, summed=summed)
    ).select(
        "fleet",
        "dimension",
        "heaviest",
        _bucket_label("heaviest").alias("heaviest_label"),
        "heaviest_avg_co2",
        "lightest",
        _bucket_label("lightest").alias("lightest_label"),
        "lightest_avg_co2",
    )


def yearly_emissions_report(trips: DataFrame) -> DataFrame:
    """Return the buckets with the highest and lowest mean CO2 per fleet and pickup year."""
    keys = ("fleet", "pickup_year")
    trips_with_year = trips.withColumn("pickup_year", year_of("pickup_ts"))
    return extreme_buckets(bucket_totals(trips_with_year, keys), keys)


def ranked_co2_buckets(trips: DataFrame) -> DataFrame:
    """Rank the buckets of each fleet and dimension by descending mean CO2 per trip."""
    window = Window.partitionBy("fleet", "dimension").orderBy(
        *_avg_co2_desc_order("bucket_value")
    )
    return _add_avg_co2(bucket_totals(trips)).select(
        "fleet",
        "dimension",
        "bucket_value",
        "trips",
        "avg_co2",
        F.row_number().over(window).cast("bigint").alias("co2_rank"),
    )


def avg_co2_by(trips: DataFrame, dimension: str) -> DataFrame:
    """Compute mean CO2 per trip by fleet and one calendar dimension."""
    return trips.groupBy("fleet", DIMENSIONS[dimension]).agg(
        F.avg("trip_co2_kgs").alias("avg_co2")
    )


def sort_buckets_by_co2(
    trips: DataFrame, dimensions: Sequence[str] = tuple(DIMENSIONS)
) -> DataFrame:
    """Return each bucket's mean CO2, sorted by fleet, dimension and descending mean."""
    means = _add_avg_co2(bucket_totals(trips, dimensions=dimensions))
    means = means.select("fleet", "dimension", "bucket_value", "avg_co2")
    return means.orderBy("fleet", "dimension", *_avg_co2_desc_order("bucket_value"))


def total_co2_by_month(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and CO2 by fleet and month of year, sorted with null months last."""
    return (
        trips.groupBy("fleet", "month_of_year")
        .agg(F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("total_co2"))
        .orderBy("fleet", F.asc_nulls_last("month_of_year"))
    )


def monthly_co2_series(
    trips: DataFrame, fleets: Sequence[Fleet] = FLEETS, summed: bool = False
) -> DataFrame:
    """Pivot CO2 (million kg) for the monthly chart: one row per month, one column per fleet."""
    time_col, co2_col = (
        ("month_of_year", "total_co2") if summed else ("pickup_ts", "trip_co2_kgs")
    )

    def sum_fleet_co2(fleet: Fleet) -> Column:
        kgs = F.sum(F.when(F.col("fleet") == fleet.name, F.col(co2_col)))
        return co2_million_kgs(kgs).alias(f"{fleet.name}_million_kgs")

    by_month = trips.filter(F.isnotnull(time_col)).groupBy("month_of_year")
    label = month_abbrev("month_of_year").alias("month_label")
    return by_month.agg(label, *map(sum_fleet_co2, fleets)).orderBy("month_of_year")


def _add_avg_co2(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_co2", F.try_divide("total_co2", "priced_trips"))


def _rounded_avg_co2() -> Column:
    return F.round("avg_co2", _MEAN_DECIMALS)


def _avg_co2_desc_order(bucket_col: str) -> list[Column]:
    return [_rounded_avg_co2().desc_nulls_last(), F.asc_nulls_last(bucket_col)]


def _bucket_label(bucket_col: str) -> Column:
    dimension = F.col("dimension")
    return (
        F.when(dimension == "weekday", weekday_name(bucket_col))
        .when(dimension == "month", month_name(bucket_col))
        .otherwise(F.col(bucket_col).cast("string"))
    )
