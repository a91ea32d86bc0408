"""Detect voided and near-duplicate trips that exact deduplication misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import (
    date_of,
    epoch_micros,
    seconds_interval,
    year_of,
)
from cabcarbon.functions.columns import floor_div, sum_or_zero
from cabcarbon.operators.graphs import connected_components
from cabcarbon.schema import ROUTE_KEYS
from cabcarbon.session import checkpoint_dataframe

# Columns that must match across all records of the same ride.
_RIDE_KEYS = ("fleet", *ROUTE_KEYS, "trip_distance")

# Offsets from a grid cell to itself and four of its neighbours. Symmetry covers the other four.
_NEIGHBOUR_CELL_OFFSETS = ((0, 0), (1, 0), (0, 1), (1, 1), (1, -1))


def voided_trip_co2(transformed: DataFrame) -> DataFrame:
    """Summarize voids (refunds), those matching a billed trip, and their CO2 per fleet and year.

    Grouping by absolute amount puts a void and its charges in one group, avoiding a self-join.
    """
    amount = F.col("total_amount")
    is_void = amount < 0
    charges = (
        transformed.filter(amount != 0)
        .groupBy(*_RIDE_KEYS, "vendor_id", "pickup_ts", "dropoff_ts", F.abs(amount))
        .agg(
            F.count_if(is_void).alias("voids"),
            sum_or_zero("trip_co2_kgs", where=is_void).alias("void_co2"),
            F.bool_or(~is_void).alias("billed"),
        )
    )
    return (
        charges.filter("voids > 0")
        .groupBy("fleet", year_of("pickup_ts").alias("pickup_year"))
        .agg(
            F.sum("voids").alias("voids"),
            sum_or_zero("voids", where=F.col("billed")).alias("matched_voids"),
            sum_or_zero("void_co2", where=F.col("billed")).alias("double_counted_co2"),
        )
    )


def near_duplicate_clusters(clean: DataFrame, max_gap_seconds: int = 30) -> DataFrame:
    """Cluster records with the same fleet, route and distance and nearly equal timestamps.

    Two records are linked if their pickups and their dropoffs each differ by at most
    ``max_gap_seconds``. Clusters are the connected components. To avoid all-pairs comparison, one
    sort groups the records into sessions (``series``) in which each is linked to the previous one.
    Nearly every cluster is a single session, so only sessions that overlap in time or come near
    midnight are searched for further edges.
    """
    non_null = clean.select(*_RIDE_KEYS, "pickup_ts", "dropoff_ts").dropna()
    points = non_null.groupBy(*non_null.columns).agg(F.count("*").alias("trips"))
    points = checkpoint_dataframe(_sessionize_points(points, max_gap_seconds))
    components = connected_components(
        _build_series_edges(points.filter("tangled"), max_gap_seconds)
    )
    earliest = F.min(F.struct("pickup_ts", "dropoff_ts"))
    return (
        points.join(components.withColumnRenamed("node", "series"), "series", "left")
        .groupBy(F.coalesce("root", "series").alias("cluster"), *_RIDE_KEYS)
        .agg(
            earliest["pickup_ts"].alias("first_pickup"),
            earliest["dropoff_ts"].alias("first_dropoff"),
            F.max("pickup_ts").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .filter("trips > 1")
        .withColumn("surplus_miles", F.col("trip_distance") * (F.col("trips") - 1))
        .drop("cluster")
    )


def _sessionize_points(points: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Drop isolated points and assign the rest a session ID in ``series``.

    ``tangled`` flags sessions that may be linked to another session. The window is also
    partitioned by day, which spreads a busy route across many tasks to limit skew.
    """
    pickup = F.col("pickup_ts")
    dropoff = F.col("dropoff_ts")
    gap = seconds_interval(max_gap_seconds)
    day_window = Window.partitionBy(*_RIDE_KEYS, "day").orderBy(pickup, dropoff)

    def compare_adjacent(offset: int) -> tuple[Column, Column]:
        """Return whether the pickup at ``offset`` is within the gap, and whether both times are."""
        is_close = (
            F.abs(F.lead(pickup, offset).over(day_window) - pickup) <= gap
        ).eqNullSafe(True)
        return is_close, is_close & (
            F.abs(F.lead(dropoff, offset).over(day_window) - dropoff) <= gap
        )

    (close_to_prev, linked_to_prev), (close_to_next, linked_to_next) = compare_adjacent(
        -1
    ), compare_adjacent(1)
    near_midnight = date_of(pickup - gap) != date_of(pickup + gap)
    flags = {
        "continues": linked_to_prev,
        "continued": linked_to_next,
        "tangled": near_midnight
        | (close_to_prev != linked_to_prev)
        | (close_to_next != linked_to_next),
    }
    return (
        points.withColumn("day", date_of(pickup))
        .withColumns(flags)
        .filter("continues OR continued OR tangled OR trips > 1")
        .withColumn(
            "series", F.when(~F.col("continues"), F.monotonically_increasing_id())
        )
        .withColumn("series", F.last("series", ignorenulls=True).over(day_window))
        .withColumn(
            "tangled",
            F.max("tangled").over(Window.partitionBy("series", *_RIDE_KEYS, "day")),
        )
        .select(*points.columns, "series", "tangled")
    )


def _build_series_edges(points: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build at most five edges per point, preserving the full graph's connected components.

    Points are bucketed into a (pickup, dropoff) grid with cells ``max_gap_seconds`` wide. All
    points in a cell are linked, so a point needs only one match in its own cell and one in each
    neighbouring cell. With in-cell offsets measured towards the neighbour, a point in that cell is
    within the gap if and only if neither of its offsets exceeds the current point's. One sweep
    over each 2x2 block of cells finds these matches.
    """
    cell_width = max_gap_seconds * 1_000_000
    block_points = (
        points.withColumns(
            {"x": epoch_micros("pickup_ts"), "y": epoch_micros("dropoff_ts")}
        )
        .selectExpr(
            *_RIDE_KEYS,
            "series",
            "x",
            "y",
            "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (east, north)",
        )
        .withColumn("block_x", floor_div("x", cell_width) - F.col("east"))
        .withColumn("block_y", floor_div("y", cell_width) - F.col("north"))
        .withColumns({axis: F.pmod(axis, F.lit(cell_width)) for axis in ("x", "y")})
    )
    sweep_window = Window.partitionBy("block_x", "block_y", *_RIDE_KEYS).orderBy("x")
    block_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def find_linked_series(dx: int, dy: int) -> Column:
        source_north = int(dy < 0)
        offset = F.col("y") * dy
        in_source_cell = (F.col("east") == 0) & (F.col("north") == source_north)
        in_target_cell = (F.col("east") == dx) & (F.col("north") == source_north + dy)
        window = sweep_window if dx else block_window
        within_gap = F.min(F.when(in_target_cell, offset)).over(window) <= offset
        return F.when(
            in_source_cell & within_gap,
            F.min(F.when(in_target_cell, F.col("series"))).over(window),
        )

    return (
        block_points.withColumn(
            "partners",
            F.array(*(find_linked_series(*delta) for delta in _NEIGHBOUR_CELL_OFFSETS)),
        )
        .select(F.col("series").alias("source"), F.explode("partners").alias("target"))
        .filter("source <> target")
    )
