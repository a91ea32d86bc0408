"""Forecasting and level shift detection for each fleet's monthly CO2.

Spark aggregates the trips to one total per fleet and month. Each fleet's time series is then
processed in a single task, and has one row per month in the period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.analytics.trends import monthly_series
from cabcarbon.period import REPORTING_PERIOD, Period

# The damping exponent applied to the median year-over-year growth, and the weight of the latest
# year in each month's seasonal share.
_TREND_DAMPING = 0.5
_LATEST_YEAR_WEIGHT = 0.25


def forecast_monthly_co2(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backtest the forecast on the period's last twelve months, returning forecasts and actuals.

    ``prior_year_co2`` is the seasonal naive baseline: the same month a year earlier.
    """
    if len(period.months()) < 24:
        raise ValueError("a forecast needs a year to learn from and a year to test on")

    def backtest_fleet(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("pickup_month")
        history = series["total_co2"].to_numpy()[:-12]
        holdout = series.iloc[-12:].rename(columns={"total_co2": "actual_co2"})
        return holdout.assign(
            forecast_co2=forecast_next_year(history), prior_year_co2=history[-12:]
        )

    schema = "fleet string, pickup_month date, actual_co2 double, forecast_co2 double, "
    series = monthly_series(trips, period).drop("trips")
    return series.groupBy("fleet").applyInPandas(
        backtest_fleet, schema + "prior_year_co2 double"
    )


def forecast_next_year(history: np.ndarray) -> np.ndarray:
    """Forecast twelve monthly totals from the latest annual total, damped growth and seasonality.

    Growth and seasonality use medians across years to be robust to a one-off drop.
    """
    years = np.clip(history[len(history) % 12 :], 0, None).reshape(-1, 12)
    totals = years.sum(axis=1)
    if totals[-1] == 0:
        return np.zeros(12)
    shares = years[totals > 0] / totals[totals > 0, None]
    seasonality = (1 - _LATEST_YEAR_WEIGHT) * np.median(shares, axis=0)
    seasonality += _LATEST_YEAR_WEIGHT * shares[-1]
    comparable = (totals[:-1] > 0) & (totals[1:] > 0)
    growth = (
        np.median(totals[1:][comparable] / totals[:-1][comparable])
        if comparable.any()
        else 1
    )
    return totals[-1] * growth**_TREND_DAMPING * seasonality / seasonality.sum()


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and the prior-year baseline per fleet."""
    actual = F.col("actual_co2")
    return backtest.groupBy("fleet").agg(
        F.avg(F.abs(actual - F.col("forecast_co2"))).alias("forecast_error"),
        F.avg(F.abs(actual - F.col("prior_year_co2"))).alias("prior_year_error"),
    )


def detect_co2_level_shifts(
    trips: DataFrame,
    period: Period = REPORTING_PERIOD,
    num_segments: int = 4,
    min_months: int = 3,
) -> DataFrame:
    """Split each fleet's monthly series into contiguous segments that minimize squared error."""
    if len(period.months()) < num_segments * min_months:
        raise ValueError(
            f"the period is too short for {num_segments} parts of {min_months} months"
        )

    def segment_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("pickup_month")
        months = series["pickup_month"].tolist()
        totals = series["total_co2"].to_numpy()
        bounds = find_segment_bounds(totals, num_segments, min_months)
        fleet = series["fleet"].iloc[0]
        return pd.DataFrame(
            (fleet, period_no, months[start], months[end - 1], totals[start:end].mean())
            for period_no, (start, end) in enumerate(zip(bounds, bounds[1:]), start=1)
        )

    schema = "fleet string, period_no bigint, first_month date, last_month date, avg_monthly_co2 double"
    return (
        monthly_series(trips, period)
        .groupBy("fleet")
        .applyInPandas(segment_series, schema)
    )


def find_segment_bounds(
    values: np.ndarray, num_segments: int, min_length: int
) -> list[int]:
    """Return the boundaries, from 0 to ``len(values)``, that minimize within-segment squared error.

    Dynamic programming finds the exact optimum. Ties resolve to the earliest boundaries.
    """
    size = len(values)
    segment_cost = np.full((size + 1, size + 1), np.inf)
    for start in range(size - min_length + 1):
        shifted = values[start:] - values[start]
        sse = np.cumsum(shifted**2) - np.cumsum(shifted) ** 2 / np.arange(
            1, len(shifted) + 1
        )
        segment_cost[start, start + min_length :] = sse[min_length - 1 :]

    # suffix_costs[k][i] is the minimum cost of splitting values[i:] into k + 1 segments.
    suffix_costs = [segment_cost[:, size]]
    for _ in range(num_segments - 2):
        suffix_costs.append((segment_cost + suffix_costs[-1]).min(axis=1))
    tolerance = 1e-13 * np.sum((values - values.mean()) ** 2) + 1e-26 * np.sum(
        values**2
    )
    bounds = [0]
    for suffix_cost in reversed(suffix_costs[: num_segments - 1]):
        total_costs = segment_cost[bounds[-1]] + suffix_cost
        bounds.append(int(np.argmax(total_costs <= total_costs.min() + tolerance)))
    return [*bounds, size]
