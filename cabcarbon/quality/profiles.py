"""Profiling statistics for the trips in the source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cabcarbon.functions.calendar import year_of
from cabcarbon.functions.file_names import file_month
from cabcarbon.operators.cleaning import get_trip_key_columns
from cabcarbon.operators.layout import to_fleet_schema
from cabcarbon.operators.order_statistics import (
    percentile_of,
    running_totals,
    value_counts,
)
from cabcarbon.schema import INTEGER, DOUBLE, STRING, TIMESTAMP, Fleet


def row_counts(raw: DataFrame, factors: DataFrame) -> DataFrame:
    """Count the rows in each fleet's trips and in the factor lookup."""
    trip_counts = (
        raw.groupBy("fleet").count().select(F.concat("fleet", F.lit("_trips")), "count")
    )
    factor_count = factors.select(F.lit("emission_factors"), F.count("*"))
    return trip_counts.union(factor_count).toDF("table_name", "row_count")


def reconciliation_aggregates() -> list[Column]:
    """Return aggregates for reconciling a group of stored raw trips with its source."""
    return [
        F.count("*").alias("stored_rows"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
        F.sum("trip_distance").alias("total_miles"),
    ]


def distance_statistics(raw: DataFrame) -> DataFrame:
    """Compute the mean, exact median and standard deviation of trip distance per fleet.

    All three are derived from the same value counts.
    """
    miles, n = F.col("trip_distance"), F.col("n")
    counts = value_counts(raw, ["fleet"], "trip_distance", miles=miles)
    totals = running_totals(counts, ["fleet"], miles, ["n", "miles"])
    mean = F.try_divide("total_miles", "total_n")
    variance = F.try_divide(F.sum(n * (miles - mean) ** 2), F.sum(n) - 1)
    return totals.groupBy("fleet").agg(
        F.max(mean).alias("avg_distance"),
        percentile_of("trip_distance", "n", 0.5).alias("median_distance"),
        F.sqrt(variance).alias("stddev_distance"),
    )


def distance_profile(raw: DataFrame) -> DataFrame:
    """Return ``distance_statistics`` with file and row counts, which read no trip columns."""
    fleet_counts = raw.groupBy("fleet").agg(
        F.count_distinct("source_file").alias("source_files"),
        F.count("*").alias("raw_rows"),
    )
    return fleet_counts.join(distance_statistics(raw), "fleet")


def monthly_column_profile(raw: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max per file and column for one fleet.

    The data is unpivoted into one value column per data type, so values are compared without
    casting. Equal values in a file's column are partially aggregated before the shuffle.
    """
    value_columns = {
        "integer": INTEGER,
        "number": DOUBLE,
        "time": TIMESTAMP,
        "text": STRING,
    }
    fields = fleet.file_schema.fields

    def build_stack_row(position: int, field: StructField) -> str:
        values = (
            field.name if field.dataType == dtype else "NULL"
            for dtype in value_columns.values()
        )
        return f"{position}, {', '.join(values)}"

    stack_args = ", ".join(
        build_stack_row(position, field) for position, field in enumerate(fields)
    )
    is_null = F.expr(" AND ".join(f"{name} IS NULL" for name in value_columns))
    numeric_value = F.coalesce("number", F.col("integer").cast("double"))
    return (
        to_fleet_schema(raw, fleet)
        .selectExpr(
            "source_file",
            f"stack({len(fields)}, {stack_args}) AS (position, {', '.join(value_columns)})",
        )
        .groupBy("source_file", "position", *value_columns)
        .agg(F.count("*").alias("n"))
        .groupBy(F.lit(fleet.name).alias("fleet"), "source_file", "position")
        .agg(
            F.get(F.lit(fleet.file_schema.names), "position").alias("column_name"),
            F.sum("n").alias("raw_rows"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
        .drop("position")
    )


def late_trip_lag(raw: DataFrame) -> DataFrame:
    """Count distinct trips per fleet by months from pickup to first appearance in a file."""

    def to_month_index(date: Column) -> Column:
        return year_of(date) * 12 + F.month(date)

    lag = to_month_index(F.col("filed")) - to_month_index(F.col("pickup_ts"))
    fleet_window = Window.partitionBy("fleet")
    cumulative_trips = F.sum("trips").over(
        fleet_window.orderBy(F.asc_nulls_last("lag_months"))
    )
    fleet_trips = F.sum("trips").over(fleet_window)
    return (
        raw.groupBy(*get_trip_key_columns(raw))
        .agg(F.min(file_month()).alias("filed"))
        .groupBy("fleet", lag.alias("lag_months"))
        .agg(F.count("*").alias("trips"))
        .withColumn("trip_share", F.col("trips") / fleet_trips)
        .withColumn(
            "cumulative_share",
            F.when(F.isnotnull("lag_months"), cumulative_trips / fleet_trips),
        )
    )


def yearly_distance_drift(clean: DataFrame) -> DataFrame:
    """Measure the year-over-year drift in each fleet's distance distribution.

    ``max_share_gap`` is the two-sample Kolmogorov-Smirnov statistic, computed exactly.
    """
    keys = ["fleet", "pickup_year"]
    with_year = clean.filter("pickup_ts IS NOT NULL").withColumn(
        "pickup_year", year_of("pickup_ts")
    )
    stack_expr = "stack(2, pickup_year, n, 0L, pickup_year + 1, 0L, n) AS (pickup_year, n, prior)"
    current_and_prior_counts = (
        value_counts(with_year, keys, "trip_distance")
        .selectExpr("fleet", "trip_distance", stack_expr)
        .groupBy(*keys, "trip_distance")
        .agg(F.sum("n").alias("n"), F.sum("prior").alias("prior"))
    )
    cdf_diff = F.expr("abs(running_n / total_n - running_prior / total_prior)")
    return (
        running_totals(
            current_and_prior_counts, keys, F.col("trip_distance"), ["n", "prior"]
        )
        .filter("total_n > 0 AND total_prior > 0")
        .groupBy(*keys)
        .agg(
            F.max("total_n").alias("trips"),
            F.max("total_prior").alias("prior_trips"),
            percentile_of("trip_distance", "n", 0.5).alias("median_miles"),
            percentile_of("trip_distance", "prior", 0.5).alias("prior_median_miles"),
            F.max(cdf_diff).alias("max_share_gap"),
        )
    )
