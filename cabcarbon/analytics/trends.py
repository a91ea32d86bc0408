"""Daily, monthly and yearly CO2 time series.

All functions take transformed trips and pre-aggregate them by day or month. Window functions
therefore process a few thousand rows per fleet, regardless of trip volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, month_start, year_of
from cabcarbon.functions.columns import sum_or_zero
from cabcarbon.functions.measures import trip_totals
from cabcarbon.period import REPORTING_PERIOD, Period

# Tolerance in kg for comparing totals, since floating-point sums depend on summation order.
_TOLERANCE = 1e-6


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips, miles, CO2 and the non-null CO2 count per fleet and ``pickup_month``."""
    return trips.groupBy("fleet", month_start("pickup_ts").alias("pickup_month")).agg(
        *trip_totals(), F.count("trip_co2_kgs").alias("priced_trips")
    )


def daily_series(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return zero-filled ``trips`` and ``total_co2`` for every ``pickup_date`` in the period."""
    day = date_of("pickup_ts")
    return _gap_filled_series(
        trips, day, "pickup_date", period.first_month, period.last_day, "1 DAY"
    )


def monthly_series(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return zero-filled ``trips`` and ``total_co2`` for every ``pickup_month`` in the period."""
    month = month_start("pickup_ts")
    return _gap_filled_series(
        trips, month, "pickup_month", period.first_month, period.last_month, "1 MONTH"
    )


def _gap_filled_series(
    trips: DataFrame,
    bucket_expr: Column,
    bucket_col: str,
    start_date: date,
    end_date: date,
    step: str,
) -> DataFrame:
    """Aggregate trips into time buckets and fill the gaps with zeros.

    Each observed bucket generates the empty buckets that follow it. Trips outside the period are
    excluded from the totals but map to the first bucket, so a fleet with only such trips still
    gets an all-zero series.
    """
    in_period = bucket_expr.between(start_date, end_date)
    bucket = F.when(in_period, bucket_expr).otherwise(start_date).alias("at")
    bucket_totals = trips.groupBy("fleet", bucket).agg(
        F.count_if(in_period).alias("trips"),
        sum_or_zero("trip_co2_kgs", in_period).alias("total_co2"),
    )
    fleet_window = Window.partitionBy("fleet").orderBy("at")
    interval = F.expr(f"INTERVAL {step}")
    start = F.when(F.row_number().over(fleet_window) == 1, start_date).otherwise(
        F.col("at")
    )
    stop = F.coalesce(
        (F.lead("at").over(fleet_window) - interval).cast("date"), F.lit(end_date)
    )
    filled_metrics = [
        F.when(F.col(bucket_col) == F.col("at"), F.col(metric))
        .otherwise(0)
        .alias(metric)
        for metric in ("trips", "total_co2")
    ]
    return (
        bucket_totals.withColumn("steps", F.sequence(start, stop, interval))
        .withColumn(bucket_col, F.explode("steps"))
        .select("fleet", bucket_col, *filled_metrics)
    )


def co2_calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up emissions by fleet, year and month, with subtotals and a grand total."""
    keys = ["fleet", "pickup_year", "month_of_year"]
    monthly_df = (
        trips.withColumn("pickup_year", year_of("pickup_ts"))
        .groupBy(*keys)
        .agg(
            *trip_totals(),
            F.count("trip_co2_kgs").alias("priced_trips"),
            F.max("trip_co2_kgs").alias("max_co2"),
        )
    )
    level = F.get(
        F.lit(["month", "year", "fleet", "all"]), F.bit_count(F.grouping_id())
    )
    sum_cols = ["trips", "total_miles", "total_co2"]
    return (
        monthly_df.rollup(*keys)
        .agg(
            level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in sum_cols),
            F.try_divide(F.sum("total_co2"), F.sum("priced_trips")).alias("avg_co2"),
            F.max("max_co2").alias("max_co2"),
        )
        .select("rollup_level", *keys, *sum_cols, "avg_co2", "max_co2")
    )


def monthly_co2_year_over_year(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly CO2 with its year-to-date total, prior-year comparison and fleet share."""
    month = F.col("pickup_month")
    total = F.col("total_co2")
    ytd_window = Window.partitionBy("fleet", F.year(month)).orderBy(month)
    prior_year_co2 = F.lag(total, 12).over(Window.partitionBy("fleet").orderBy(month))
    return monthly_series(trips, period).select(
        "fleet",
        month,
        total,
        F.sum(total).over(ytd_window).alias("year_to_date_co2"),
        prior_year_co2.alias("prior_year_co2"),
        F.try_divide(total, prior_year_co2).alias("prior_year_ratio"),
        F.try_divide(total, F.sum(total).over(Window.partitionBy(month))).alias(
            "fleet_share"
        ),
    )


def daily_co2_trend(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the daily series with trailing 7-day and 28-day moving averages of CO2."""
    fleet_window = Window.partitionBy("fleet").orderBy("pickup_date")
    moving_averages = {
        f"avg_co2_{days}_days": F.avg("total_co2").over(
            fleet_window.rowsBetween(1 - days, 0)
        )
        for days in (7, 28)
    }
    return daily_series(trips, period).withColumns(moving_averages)


def unusual_co2_days(
    trips: DataFrame,
    period: Period = REPORTING_PERIOD,
    lookback_weeks: int = 8,
    max_ratio: float = 2,
) -> DataFrame:
    """Return outlier days whose CO2 is more than ``max_ratio`` times above or below the baseline.

    The baseline is the median for the same weekday over the previous ``lookback_weeks`` weeks.
    """
    fleet_window = Window.partitionBy("fleet").orderBy("pickup_date")
    lags = [
        F.lag("total_co2", 7 * week).over(fleet_window)
        for week in range(1, lookback_weeks + 1)
    ]
    sorted_lags = F.array_sort(F.array(*lags))
    total = F.col("total_co2")
    baseline = F.col("baseline_co2")
    direction = F.when(total - baseline * max_ratio > _TOLERANCE, "high").when(
        baseline / max_ratio - total > _TOLERANCE, "low"
    )
    has_history = F.col("pickup_date") >= period.first_month + timedelta(
        weeks=lookback_weeks
    )
    return (
        daily_series(trips, period)
        .withColumn(
            "baseline_co2",
            (sorted_lags[(lookback_weeks - 1) // 2] + sorted_lags[lookback_weeks // 2])
            / 2,
        )
        .withColumn("direction", direction)
        .filter(has_history & (baseline > _TOLERANCE) & F.isnotnull("direction"))
        .drop("trips")
    )
