"""Data quality rules that flag implausible trips.

A rule is violated only when its condition is true. Nulls and negative distances or durations are
not violations; ``quality.audits.residual_anomalies`` measures the anomalies that remain as a result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import seconds_interval
from cabcarbon.functions.columns import any_of

# Upper limits for a valid trip: 100 miles and one day.
MAX_MILES = 100
MAX_SECONDS = 86_400

# Columns recorded by the taxi meter. These are the only columns the rules read.
METER_COLUMNS = ("passenger_count", "trip_distance", "pickup_ts", "dropoff_ts")


def zero_passengers() -> Column:
    return F.col("passenger_count") == 0


def zero_distance() -> Column:
    return F.col("trip_distance") == 0


def long_distance(max_miles: float = MAX_MILES) -> Column:
    return F.col("trip_distance") > max_miles


def long_duration(max_seconds: float = MAX_SECONDS) -> Column:
    return F.col("dropoff_ts") - F.col("pickup_ts") > seconds_interval(max_seconds)


def passes_rule(violation: Column, column_name: str | None = None) -> Column:
    """Return true unless ``violation`` is true. A plain negation would also drop rows with nulls.

    If the condition reads a single column, pass ``column_name`` to allow Parquet predicate pushdown.
    """
    return (
        F.isnull(column_name) | ~violation
        if column_name
        else ~violation.eqNullSafe(True)
    )


def has_valid_distance() -> Column:
    """Check whether the trip distance is positive and at most ``MAX_MILES``."""
    return (F.col("trip_distance") > 0) & ~long_distance()


def too_many_bad_rows(max_bad_percent: int) -> Column:
    """Check whether ``bad_rows`` exceeds a percentage of ``raw_rows``, using integer arithmetic."""
    return F.col("bad_rows") * 100 > F.col("raw_rows") * max_bad_percent


@dataclass(frozen=True)
class CleaningRules:
    """The four cleaning rules and their thresholds. A trip exactly at a threshold is kept."""

    max_miles: float = MAX_MILES
    max_seconds: float = MAX_SECONDS

    def violations(self) -> dict[str, Column]:
        """Map each rule's report label to its violation condition."""
        return {
            "0 passengers": zero_passengers(),
            "0 miles": zero_distance(),
            f">{self.max_miles:g} miles": long_distance(self.max_miles),
            f">{self.max_seconds / 3600:g} hours": long_duration(self.max_seconds),
        }

    def any_violation(self) -> Column:
        """Return true if any rule is violated, and false or null otherwise."""
        return any_of(self.violations().values())

    def first_violation(self) -> Column:
        """Return the label of the first violated rule, or null for a valid trip."""
        return F.coalesce(
            *(F.when(cond, label) for label, cond in self.violations().items())
        )


DEFAULT_RULES = CleaningRules()
