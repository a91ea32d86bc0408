"""Trip metrics: duration, speed and CO2 emissions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.columns import ColumnOrName, as_column


def duration_seconds(
    pickup: ColumnOrName = "pickup_ts", dropoff: ColumnOrName = "dropoff_ts"
) -> Column:
    """Return the signed wall-clock duration from pickup to dropoff in fractional seconds."""
    return (
        (as_column(dropoff) - as_column(pickup)).cast("decimal(19, 6)").cast("double")
    )


def avg_mph(miles: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the average speed in miles per hour, or null if the duration is zero."""
    return F.try_divide(miles, as_column(seconds) / 3600.0)


def trip_co2_kgs(miles: ColumnOrName, grams_per_mile: ColumnOrName) -> Column:
    """Return the kilograms of CO2 emitted over a distance."""
    return as_column(miles) * as_column(grams_per_mile) / 1000.0


def co2_million_kgs(kgs: ColumnOrName) -> Column:
    """Convert kilograms to millions of kilograms, the unit used in the monthly chart."""
    return as_column(kgs) / 1_000_000.0


def trip_totals() -> list[Column]:
    """Return the ``trips``, ``total_miles`` and ``total_co2`` aggregates for transformed trips."""
    return [
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("total_miles"),
        F.sum("trip_co2_kgs").alias("total_co2"),
    ]
