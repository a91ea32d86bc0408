"""Distance statistics with iterative sigma clipping, repeated until no outliers remain.

The trips are scanned once and aggregated to a count per distinct distance. The retained distances
always form an interval, so only a few numbers per fleet are carried between iterations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabcarbon.operators.order_statistics import value_counts
from cabcarbon.session import checkpoint_dataframe

# The sum of squares loses too much precision when its centre is more than this many standard
# deviations from the mean.
_MAX_CENTRE_ERROR = 100


class _ClipState(NamedTuple):
    """A fleet's clipping bounds and round count, with a centre near the mean for stable sums."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    rounds: float = 0.0


def clipped_distance_profile(raw: DataFrame, max_deviations: float = 4) -> DataFrame:
    """Return sigma-clipped distance statistics per fleet, and the ``rounds`` needed to converge."""
    non_null = raw.filter("trip_distance IS NOT NULL")
    counts = checkpoint_dataframe(value_counts(non_null, ["fleet"], "trip_distance"))
    states: dict[str, _ClipState] = {}
    while True:
        profile = _compute_clipped_stats(counts, states)
        next_states = {
            stats.fleet: _update_clip_state(
                states.get(stats.fleet, _ClipState()), stats, max_deviations
            )
            for stats in profile.collect()
        }
        if next_states == states:
            return profile
        states = next_states


def _update_clip_state(
    state: _ClipState, stats: Row, max_deviations: float
) -> _ClipState:
    mean = stats.avg_distance
    stddev = stats.stddev_distance or 0.0
    if not math.isfinite(mean + stddev):
        return state
    if abs(mean - state.centre) > _MAX_CENTRE_ERROR * stddev:
        return state._replace(centre=mean)
    low = mean - max_deviations * stddev
    high = mean + max_deviations * stddev
    if low <= stats.min_distance and stats.max_distance <= high:
        return state
    return _ClipState(
        max(low, state.low), min(high, state.high), mean, state.rounds + 1
    )


def _compute_clipped_stats(
    counts: DataFrame, states: Mapping[str, _ClipState]
) -> DataFrame:
    state_cases = [
        F.when(F.col("fleet") == name, F.lit(list(state)))
        for name, state in states.items()
    ]
    fields = [
        f"clip[{position}] AS {name}"
        for position, name in enumerate(_ClipState._fields)
    ]
    return (
        counts.withColumn("clip", F.coalesce(*state_cases, F.lit(list(_ClipState()))))
        .selectExpr("fleet", "n", "trip_distance", *fields)
        .selectExpr(
            "*", "IF(trip_distance BETWEEN low AND high, trip_distance, NULL) AS kept"
        )
        .groupBy("fleet", "centre", "rounds")
        .agg(
            F.expr("sum(n) AS all_values"),
            F.expr("sum(n) FILTER (WHERE kept IS NOT NULL) AS kept_values"),
            F.expr("sum(n * (kept - centre)) AS offsets"),
            F.expr("sum(n * (kept - centre) * (kept - centre)) AS squares"),
            F.expr("min(kept) AS min_distance"),
            F.expr("max(kept) AS max_distance"),
        )
        .withColumn(
            "spread", F.expr("greatest(squares - offsets / kept_values * offsets, 0)")
        )
        .selectExpr(
            "fleet",
            "CAST(rounds AS bigint) AS rounds",
            "kept_values",
            "all_values - kept_values AS removed_values",
            "centre + offsets / kept_values AS avg_distance",
            "sqrt(try_divide(spread, kept_values - 1)) AS stddev_distance",
            "min_distance",
            "max_distance",
        )
    )
