"""Low-cost profiles of the raw trips: each takes one scan and shuffles only partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import row_hash
from cabcarbon.functions.rules import METER_COLUMNS
from cabcarbon.operators.joins import join_null_safe
from cabcarbon.schema import ROUTE_KEYS

# Log2 of the HyperLogLog bucket counts. The standard errors are 0.15% for trips and 0.8% for
# routes, so errors of 1% and 5% respectively exceed six standard deviations.
_TRIP_SKETCH_BITS = 19
_ROUTE_SKETCH_BITS = 14


def approx_distance_quantiles(
    raw: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate distance percentiles per fleet, with relative rank error at most ``rank_error``."""
    fractions = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("trip_distance", fractions, round(1 / rank_error))
    return (
        raw.filter("trip_distance IS NOT NULL")
        .groupBy("fleet")
        .agg(F.count("*").alias("n_values"), quantiles.alias("approx_distance"))
        .withColumn("quantile_percent", F.lit(list(percents)).cast("array<bigint>"))
        .select(
            "fleet",
            "n_values",
            F.inline(F.arrays_zip("quantile_percent", "approx_distance")),
        )
        .select("fleet", "quantile_percent", "n_values", "approx_distance")
    )


def file_sketches(raw: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of meter readings and routes per monthly file."""
    hashed = raw.select(
        "fleet",
        "source_file",
        row_hash(*METER_COLUMNS).alias("trip"),
        row_hash(*ROUTE_KEYS).alias("route"),
    )
    return hashed.groupBy("fleet", "source_file").agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg("trip", _TRIP_SKETCH_BITS).alias("trip_sketch"),
        F.hll_sketch_agg("route", _ROUTE_SKETCH_BITS).alias("route_sketch"),
    )


def estimate_distinct(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct trip and route counts by ``keys`` from any subset of ``file_sketches``."""
    return sketches.groupBy(*keys).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trip_sketch")).alias("approx_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("route_sketch")).alias("approx_routes"),
    )


def busiest_routes(raw: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of their fleet's trips.

    With only a few hundred zones, route cardinality is low enough for each task to count every
    route. A heavy-hitter sketch would save nothing, so the counts are exact.
    """
    route_counts = (
        raw.dropna(subset=ROUTE_KEYS)
        .groupBy("fleet", *ROUTE_KEYS)
        .agg(F.count("*").alias("trips"))
    )
    fleet_totals = route_counts.groupBy("fleet").agg(
        F.sum("trips").alias("fleet_trips")
    )
    meets_min_share = F.col("trips") >= F.col("fleet_trips") * min_share
    with_totals = join_null_safe(route_counts, fleet_totals, ["fleet"])
    return with_totals.filter(meets_min_share).select(
        "fleet", *ROUTE_KEYS, "fleet_trips", "trips"
    )
