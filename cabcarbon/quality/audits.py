"""Cleaning audits: removed rows, remaining anomalies and sensitivity to thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions import rules as rule
from cabcarbon.functions.calendar import date_of
from cabcarbon.functions.columns import any_of, explode_values, sum_or_zero
from cabcarbon.functions.measures import duration_seconds
from cabcarbon.functions.rules import DEFAULT_RULES, METER_COLUMNS, CleaningRules
from cabcarbon.operators.cleaning import (
    DUPLICATES,
    count_trip_occurrences,
    count_row_occurrences,
    distinct_trips,
)
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.operators.sieves import BloomFilter
from cabcarbon.period import REPORTING_PERIOD, Period

# A file or vendor is flagged when more than this percentage of its rows violates a rule.
MAX_BAD_PERCENT = 10


def cleaning_audit(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count each fleet's rows before and after cleaning, and those removed by each step in turn."""
    steps = {
        "zero_passengers_removed": rule.zero_passengers(),
        "distance_removed": rule.zero_distance() | rule.long_distance(rules.max_miles),
        "duration_removed": rule.long_duration(rules.max_seconds),
        "rows_after": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(steps.values()))
    )
    return (
        count_trip_occurrences(raw)
        .select("fleet", "copies", first_match.alias("fate"))
        .groupBy("fleet")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.sum(F.col("copies") - 1).alias("duplicates_removed"),
            *(
                F.count_if(F.col("fate") == i).alias(name)
                for i, name in enumerate(steps)
            ),
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def removal_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the raw and clean row counts per fleet, and their difference."""
    before = raw.groupBy("fleet").agg(F.count("*").alias("rows_before"))
    after = clean.groupBy("fleet").agg(F.count("*").alias("rows_after"))
    joined = before.join(after, "fleet", "left").fillna(0, subset=["rows_after"])
    return joined.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def count_violations(trips: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each check's condition, per fleet and ``check_name``, in one pass."""
    counts = [F.count_if(condition).alias(name) for name, condition in checks.items()]
    return (
        trips.groupBy("fleet")
        .agg(*counts)
        .unpivot("fleet", None, "check_name", "violations")
    )


def run_checks(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES, sift: bool = False
) -> DataFrame:
    """Run the five quality checks on any trip table and count violations per fleet.

    'duplicates' counts rows that duplicate another row's meter readings. Cleaning deduplicates on
    *all* columns, so this count can be nonzero afterwards. ``sift`` enables a Bloom prefilter,
    which suits clean trips: it takes two scans, but shuffles only the readings that are candidate
    duplicates or violate a rule.
    """
    readings = trips.select("fleet", *METER_COLUMNS)
    row_count = F.col("copies")
    if sift:
        readings = _mask_valid_readings(readings, rules)
        row_count = F.when(F.col("suspect"), row_count).otherwise(0)
    return _count_reading_violations(
        count_trip_occurrences(readings).withColumn("n", row_count), ["fleet"], rules
    )


def _mask_valid_readings(readings: DataFrame, rules: CleaningRules) -> DataFrame:
    """Null out the readings that cannot fail a check, and flag the others as ``suspect``.

    Partial aggregation then collapses the valid readings to one row per fleet in each task, so
    fleets without violations still appear in the result.
    """
    flagged = BloomFilter.of_repeats(readings, readings.columns).marked(
        readings, "may_repeat"
    )
    is_suspect = F.col("may_repeat") | ~rule.passes_rule(rules.any_violation())
    masked_columns = (
        F.when(F.col("suspect"), F.col(name)).alias(name) for name in METER_COLUMNS
    )
    return flagged.withColumn("suspect", is_suspect).select(
        "fleet", "suspect", *masked_columns
    )


def quality_checks(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Run the five quality checks before and after cleaning, in a single scan of the raw trips."""
    clean_count = F.when(rules.any_violation(), 0).otherwise(F.count("*"))
    readings = (
        count_trip_occurrences(raw)
        .groupBy("fleet", *METER_COLUMNS)
        .agg(F.sum("copies").alias("raw"), clean_count.alias("clean"))
        .unpivot(["fleet", *METER_COLUMNS], ["raw", "clean"], "stage", "n")
    )
    return _count_reading_violations(readings, ["fleet", "stage"], rules)


def _count_reading_violations(
    readings: DataFrame, keys: list[str], rules: CleaningRules
) -> DataFrame:
    """Count violations per check, given distinct meter readings and their row counts ``n``."""
    row_count = F.col("n")
    counts = readings.groupBy(*keys).agg(
        sum_or_zero(row_count - 1, where=row_count > 1).alias(DUPLICATES),
        *(
            sum_or_zero(row_count, condition).alias(name)
            for name, condition in rules.violations().items()
        ),
    )
    return counts.unpivot(keys, None, "check_name", "violations")


def file_verdicts(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    max_bad_percent: int = MAX_BAD_PERCENT,
    sift: bool = False,
) -> DataFrame:
    """Count invalid, incomplete and duplicate rows per monthly file, and flag accepted files."""
    is_incomplete = any_of(map(F.isnull, METER_COLUMNS))
    return (
        count_row_occurrences(raw, sift)
        .groupBy("fleet", "source_file")
        .agg(
            F.sum("copies").alias("raw_rows"),
            sum_or_zero("copies", where=rules.any_violation()).alias("bad_rows"),
            sum_or_zero("copies", where=is_incomplete).alias("incomplete_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
        .withColumn("accepted", ~rule.too_many_bad_rows(max_bad_percent))
    )


def vendor_alerts(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    max_bad_percent: int = MAX_BAD_PERCENT,
) -> DataFrame:
    """Count rule violations per file and meter vendor, setting ``alert`` above the threshold."""
    conditions = {
        "zero_passengers": rule.zero_passengers(),
        "zero_distance": rule.zero_distance(),
        "long_distance": rule.long_distance(rules.max_miles),
        "long_duration": rule.long_duration(rules.max_seconds),
        "bad_rows": rules.any_violation(),
    }
    return (
        raw.groupBy("fleet", "source_file", "vendor_id")
        .agg(
            F.count("*").alias("raw_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .withColumn("alert", rule.too_many_bad_rows(max_bad_percent))
    )


def combine_vendor_alerts(
    alerts: DataFrame, max_bad_percent: int = MAX_BAD_PERCENT
) -> DataFrame:
    """Sum the ``vendor_alerts`` counts across batches and recompute ``alert`` from the totals."""
    keys = ["fleet", "source_file", "vendor_id"]
    sums = [
        F.sum(name).alias(name)
        for name in alerts.columns
        if name not in (*keys, "alert")
    ]
    totals = alerts.groupBy(*keys).agg(*sums)
    return totals.withColumn("alert", rule.too_many_bad_rows(max_bad_percent))


def cleaning_threshold_sweep(
    raw: DataFrame,
    factors: DataFrame,
    mile_limits: Sequence[int] = (25, 50, 100, 200),
    second_limits: Sequence[int] = (10_800, 43_200, 86_400),
) -> DataFrame:
    """Compute retained trips and their CO2 for every combination of distance and duration limits.

    Trips are aggregated once, bucketed by the tightest limits they satisfy. Only that small
    aggregate is exploded across the combinations.
    """
    distance_buckets = [
        F.when(rule.passes_rule(rule.long_distance(x)), x) for x in sorted(mile_limits)
    ]
    duration_buckets = [
        F.when(rule.passes_rule(rule.long_duration(x)), x)
        for x in sorted(second_limits)
    ]
    bucket_totals = (
        transform_trips(distinct_trips(raw), factors)
        .groupBy(
            "fleet",
            rule.passes_rule(rule.zero_passengers() | rule.zero_distance()).alias(
                "eligible"
            ),
            F.coalesce(*distance_buckets).alias("needs_miles"),
            F.coalesce(*duration_buckets).alias("needs_seconds"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count("trip_co2_kgs").alias("priced_trips"),
            F.sum("trip_co2_kgs").alias("co2"),
        )
    )
    is_retained = F.expr(
        "eligible AND needs_miles <= miles AND needs_seconds <= seconds"
    )
    retained_co2 = F.sum(F.when(is_retained, F.col("co2")))
    return (
        bucket_totals.withColumn("miles", explode_values(mile_limits))
        .withColumn("seconds", explode_values(second_limits))
        .groupBy(
            "fleet",
            F.col("miles").cast("bigint").alias("max_miles"),
            F.col("seconds").cast("bigint").alias("max_seconds"),
        )
        .agg(
            sum_or_zero("trips", is_retained).alias("kept_trips"),
            (F.sum("trips") - sum_or_zero("trips", is_retained)).alias("removed_trips"),
            retained_co2.alias("total_co2"),
            F.try_divide(retained_co2, sum_or_zero("priced_trips", is_retained)).alias(
                "avg_co2"
            ),
        )
    )


def residual_anomalies(
    transformed: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count trips and sum their CO2 per fleet for each anomaly that the cleaning rules miss."""
    miles = F.col("trip_distance")
    seconds = F.col("seconds")
    anomalies = {
        "missing_distance": miles.isNull(),
        "negative_distance": miles < 0,
        "missing_time": seconds.isNull(),
        "nonpositive_duration": seconds <= 0,
        "over_100_mph": (seconds > 0) & (miles * 36 > seconds),
        "outside_period": ~date_of("pickup_ts").between(
            period.first_month, period.last_day
        ),
    }
    totals = [
        F.struct(
            F.lit(name).alias("anomaly"),
            F.count_if(condition).alias("trips"),
            sum_or_zero("trip_co2_kgs", condition).alias("total_co2"),
        )
        for name, condition in anomalies.items()
    ]
    per_fleet = transformed.withColumn("seconds", duration_seconds()).groupBy("fleet")
    return per_fleet.agg(F.array(*totals).alias("totals")).select(
        "fleet", F.inline("totals")
    )
