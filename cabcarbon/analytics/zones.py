"""Emissions by zone, borough and route, and graph analytics on the route network.

Trips are aggregated by zone or route before zone joins and window functions. This limits skew:
even a zone with a third of all trips is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, year_of
from cabcarbon.functions.measures import trip_totals
from cabcarbon.operators.emissions import filter_with_pickup_and_co2
from cabcarbon.operators.graphs import page_rank, shortest_paths
from cabcarbon.operators.joins import broadcast_if_few, join_null_safe, join_zone
from cabcarbon.operators.order_statistics import exact_median
from cabcarbon.schema import ROUTE_KEYS
from cabcarbon.session import checkpoint_dataframe

# Round totals before ranking so that floating-point summation order cannot break ties.
_TOTAL_DECIMALS = 6
_MILE_TOLERANCE = 1e-6


def co2_by_pickup_zone(transformed_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each fleet's pickup zones by CO2, including IDs missing from the zone table."""
    keys = ["fleet", "pu_location_id"]
    sum_exprs = {"trips": F.lit(1), "co2": F.col("trip_co2_kgs")}
    enriched_df = join_zone(
        exact_median(transformed_df, keys, "trip_co2_kgs", "median_co2", **sum_exprs),
        zones,
        "pu_location_id",
        known_zone=F.lit(True),
        borough=F.col("borough"),
        zone_name=F.col("zone_name"),
    )
    return enriched_df.select(
        *keys,
        F.isnotnull("known_zone").alias("known_zone"),
        "borough",
        "zone_name",
        F.col("total_trips").alias("trips"),
        "total_co2",
        "median_co2",
        _co2_rank(["fleet"], ties=["pu_location_id"]),
    )


def borough_flow_matrix(transformed_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and CO2 per borough pair, with each pair's share of its origin's CO2."""
    borough = F.lower(F.trim("borough"))
    origin_co2 = F.sum("total_co2").over(Window.partitionBy("fleet", "from_borough"))
    return (
        transformed_df.groupBy("fleet", *ROUTE_KEYS)
        .agg(*trip_totals())
        .transform(join_zone, zones, "pu_location_id", from_borough=borough)
        .transform(join_zone, zones, "do_location_id", to_borough=borough)
        .groupBy("fleet", "from_borough", "to_borough")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "total_miles", "total_co2"))
        )
        .withColumn("co2_share", F.try_divide("total_co2", origin_co2))
    )


def top_routes_by_co2(
    transformed_df: DataFrame, zones: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` highest-emitting routes per fleet and year, with zone names."""
    keys = ["fleet", "pickup_year"]
    zone_name = F.col("zone_name")
    return (
        filter_with_pickup_and_co2(transformed_df)
        .dropna(subset=ROUTE_KEYS)
        .withColumn("pickup_year", year_of("pickup_ts"))
        .groupBy(*keys, *ROUTE_KEYS)
        .agg(*trip_totals())
        .select("*", _co2_rank(keys, ties=list(ROUTE_KEYS)))
        .filter(F.col("co2_rank") <= k)
        .transform(join_zone, zones, "pu_location_id", pickup_zone=zone_name)
        .transform(join_zone, zones, "do_location_id", dropoff_zone=zone_name)
        .select(
            *keys,
            "co2_rank",
            *ROUTE_KEYS,
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "total_co2",
        )
    )


def zone_day_totals(transformed_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, miles and CO2 per fleet, day and pickup zone, and add the zone name."""
    keys = ["fleet", "pickup_date", "pu_location_id"]
    return (
        transformed_df.withColumn("pickup_date", date_of("pickup_ts"))
        .groupBy(*keys)
        .agg(*trip_totals())
        .transform(join_zone, zones, "pu_location_id", zone_name=F.col("zone_name"))
        .select(*keys, "zone_name", "trips", "total_miles", "total_co2")
    )


def route_distance_outliers(
    clean_df: DataFrame, max_ratio: float = 3, min_route_trips: int = 5
) -> DataFrame:
    """Return trips over ``max_ratio`` times their route's median miles: detours or meter faults."""
    valid_trips = _filter_valid_routes(clean_df).select(
        "fleet", "pickup_ts", "dropoff_ts", *ROUTE_KEYS, "trip_distance"
    )
    route_medians = checkpoint_dataframe(
        exact_median(valid_trips, ROUTE_KEYS, "trip_distance", "route_median_miles")
        .withColumnRenamed("total_n", "route_trips")
        .filter(F.col("route_trips") >= min_route_trips)
    )
    excess_miles = F.col("trip_distance") - F.col("route_median_miles") * max_ratio
    return join_null_safe(
        valid_trips, broadcast_if_few(route_medians), ROUTE_KEYS
    ).filter(excess_miles > _MILE_TOLERANCE)


def zone_pagerank(transformed_df: DataFrame) -> DataFrame:
    """Compute zone PageRank on the CO2-weighted route graph to show where traffic concentrates."""
    edges = checkpoint_dataframe(
        transformed_df.filter("trip_co2_kgs > 0")
        .dropna(subset=ROUTE_KEYS)
        .groupBy(*ROUTE_KEYS)
        .agg(F.sum("trip_co2_kgs"))
        .toDF("source", "target", "weight")
    )
    unpivot_expr = (
        "stack(2, source, weight, 0D, target, 0D, weight) AS (node, outgoing, incoming)"
    )
    return (
        edges.selectExpr(unpivot_expr)
        .groupBy("node")
        .agg(
            F.sum("outgoing").alias("outgoing_co2"),
            F.sum("incoming").alias("incoming_co2"),
        )
        .join(page_rank(edges), "node")
        .withColumnRenamed("node", "location_id")
    )


def shortest_zone_distances(clean_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting routes by median distance.

    Catch-all zones (null ``service_zone``) are not physical locations, so they are excluded.
    """
    physical_zones = zones.filter("service_zone IS NOT NULL")
    interzone_trips = (
        _filter_valid_routes(clean_df)
        .filter("pu_location_id <> do_location_id")
        .transform(join_zone, physical_zones, "pu_location_id", how="semi")
        .transform(join_zone, physical_zones, "do_location_id", how="semi")
    )
    medians = exact_median(interzone_trips, ROUTE_KEYS, "trip_distance", "length")
    edges = checkpoint_dataframe(
        medians.select(*ROUTE_KEYS, "length").toDF("source", "target", "length")
    )
    return (
        shortest_paths(edges)
        .join(edges, ["source", "target"], "left")
        .toDF("from_location_id", "to_location_id", "shortest_miles", "direct_miles")
    )


def _filter_valid_routes(trips: DataFrame) -> DataFrame:
    return trips.filter("trip_distance > 0").dropna(subset=ROUTE_KEYS)


def _co2_rank(partition_keys: list[str], ties: list[str]) -> Column:
    co2_desc = F.round("total_co2", _TOTAL_DECIMALS).desc_nulls_last()
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        co2_desc, *map(F.asc_nulls_last, ties)
    )
    return F.row_number().over(rank_window).cast("bigint").alias("co2_rank")
