"""Score trips for anomalies that fixed validation rules do not catch.

Three metrics are compared with a trip's peer group: distance with trips on the same route,
duration with trips of similar length in the same hour, and fare with trips of similar length with
the same rate code and year. Baselines use the median and interquartile range (IQR), which are
robust to outliers. If a peer group is too small, scoring falls back to a broader one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.columns import row_hash
from cabcarbon.functions.measures import duration_seconds
from cabcarbon.operators.joins import broadcast_if_few
from cabcarbon.schema import ROUTE_KEYS

# Grouping keys for each metric's peer groups, from the finest level to the coarsest.
_PEER_GROUP_KEYS = {
    "distance": [ROUTE_KEYS, ("fleet",)],
    "duration": [("length_class", "pickup_hour"), ("length_class",)],
    "fare": [
        ("length_class", "rate_code", "pickup_year"),
        ("length_class", "rate_code"),
    ],
}
_MIN_PEER_GROUP_SIZE = 8

# Values are log-transformed and binned to this width. That caps a group at about 1,400 distinct
# values, so its exact quartiles need little memory regardless of the trip count.
_LOG_BIN_WIDTH = 0.02
_CLIP_RANGE = (1e-3, 1e9)
_LENGTH_CLASS_WIDTH = 0.2

# The IQR of a normal distribution is 1.349 standard deviations. The minimum spread keeps a 10%
# difference to about one deviation even when all peers are identical, as with a flat fare.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.1


def compute_peer_baselines(clean_trips: DataFrame) -> DataFrame:
    """Compute ``median`` and ``spread`` per ``level`` and ``peer_group``, omitting small groups."""
    observations = [
        F.struct(
            F.lit(_format_level_name(metric, keys)).alias("level"),
            _hash_peer_group(metric, keys).alias("peer_group"),
            F.col(metric).alias("value"),
        )
        for metric, levels in _PEER_GROUP_KEYS.items()
        for keys in levels
    ]
    quartiles = F.percentile(
        F.col("step") * _LOG_BIN_WIDTH, [0.25, 0.5, 0.75], F.col("n")
    )
    spread = F.greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return (
        _add_anomaly_features(clean_trips)
        .select(F.inline(F.array(*observations)))
        .filter("value IS NOT NULL")
        .groupBy(
            "level",
            "peer_group",
            F.rint(F.col("value") / _LOG_BIN_WIDTH).cast("int").alias("step"),
        )
        .agg(F.count("*").alias("n"))
        .groupBy("level", "peer_group")
        .agg(
            F.sum("n").alias("peers"),
            quartiles[1].alias("median"),
            spread.alias("spread"),
        )
        .filter(F.col("peers") >= _MIN_PEER_GROUP_SIZE)
    )


def score_trips(
    clean_trips: DataFrame, baselines: DataFrame, threshold: float = 6
) -> DataFrame:
    """Add each trip's signed deviations from its baselines (robust z-scores) and flag anomalies.

    ``anomaly_score`` is the largest absolute deviation, or 0 if no metric can be scored.
    ``suspect`` names the metric responsible when the score is at least the threshold.
    """
    df = _add_anomaly_features(clean_trips)
    for metric, levels in _PEER_GROUP_KEYS.items():
        deviation_column = f"{metric}_deviation"
        df = df.withColumn(deviation_column, F.lit(None).cast("double"))
        for keys in levels:
            # Join each level separately: a coarse level's few large groups would skew a shared shuffle.
            level_baselines = broadcast_if_few(
                baselines.filter(F.col("level") == _format_level_name(metric, keys))
            )
            deviation = (F.col(metric) - F.col("median")) / F.col("spread")
            df = (
                df.withColumn("peer_group", _hash_peer_group(metric, keys))
                .join(level_baselines, "peer_group", "left")
                .withColumn(deviation_column, F.coalesce(deviation_column, deviation))
                .drop(*baselines.columns)
            )
    abs_deviations = {
        metric: F.abs(f"{metric}_deviation") for metric in _PEER_GROUP_KEYS
    }
    score = F.greatest(*abs_deviations.values(), F.lit(0.0))
    top_metric = F.coalesce(
        *(F.when(value == score, metric) for metric, value in abs_deviations.items())
    )
    return df.select(
        *clean_trips.columns,
        *(f"{metric}_deviation" for metric in _PEER_GROUP_KEYS),
        score.alias("anomaly_score"),
        F.when(score >= threshold, top_metric).alias("suspect"),
    )


def _add_anomaly_features(trips: DataFrame) -> DataFrame:
    log_abs_distance = _clipped_log(F.abs("trip_distance"))
    return trips.withColumns(
        {
            "distance": _clipped_log(F.col("trip_distance")),
            "duration": _clipped_log(duration_seconds()),
            "fare": _clipped_log(F.col("fare_amount")),
            "length_class": F.floor(log_abs_distance / _LENGTH_CLASS_WIDTH),
            "pickup_hour": F.hour("pickup_ts"),
            "pickup_year": F.year("pickup_ts"),
        }
    )


def _clipped_log(value: Column) -> Column:
    """Return the log of the value clipped to ``_CLIP_RANGE``.

    Zero and negative values map to the lower bound, far from any typical baseline.
    """
    low, high = _CLIP_RANGE
    return F.log(F.when(value < low, low).when(value > high, high).otherwise(value))


def _format_level_name(metric: str, keys: tuple[str, ...]) -> str:
    return f"{metric} by {', '.join(keys)}"


def _hash_peer_group(metric: str, keys: tuple[str, ...]) -> Column:
    return F.xxhash64(F.lit(metric), row_hash(*keys))
