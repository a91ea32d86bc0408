"""Predict a trip's CO2 from the features available at booking time.

The prediction is a hierarchically smoothed mean of similar historical trips, from coarse to fine:
fleet, pickup and dropoff areas, route, and time of day. Each level shifts the estimate towards its
own mean, weighted by its trip count, so a rare or unseen route falls back to the coarser levels.
Means are computed on a log scale, which approximates the median and is robust to detours.

The model is a table of counts and sums, so training is a single aggregation at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import hour_of_day
from cabcarbon.operators.joins import broadcast_if_small, join_null_safe, join_zone
from cabcarbon.operators.order_statistics import exact_median

# Grouping sets from coarse to fine, each with its prior weight: the trip count at which the
# group's mean and the previous level's estimate are weighted equally.
_GROUPS = {
    ("fleet",): 1,
    ("fleet", "from_area", "to_area", "same_zone"): 2,
    ("fleet", "pu_location_id", "to_area", "same_zone"): 3,
    ("fleet", "pu_location_id", "do_location_id"): 0.5,
    ("fleet", "pu_location_id", "do_location_id", "quarter_of_day"): 30,
}
_FEATURES = list(dict.fromkeys(key for keys in _GROUPS for key in keys))


def fit_booking_model(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Fit the model on transformed trips with positive CO2, returning one row per trip group."""
    base_stats = (
        _add_features(trips, zones)
        .groupBy(*_FEATURES)
        .agg(F.count("*").alias("trips"), F.sum(F.log("trip_co2_kgs")).alias("log_co2"))
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(key) == 0, key) for key in _FEATURES)
    )
    return base_stats.groupingSets([list(keys) for keys in _GROUPS], *_FEATURES).agg(
        grouped_by.alias("grouped_by"),
        F.sum("trips").alias("trips"),
        F.sum("log_co2").alias("log_co2"),
    )


def predict_co2(bookings: DataFrame, model: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``predicted_co2`` to rows with a fleet, a pickup time and two location ids."""
    global_mean = (
        _select_group_stats(model, ("fleet",))
        .selectExpr("sum(log_co2) / sum(trips)")
        .first()[0]
    )
    df = _add_features(bookings, zones).withColumn(
        "estimate", F.lit(global_mean).cast("double")
    )
    for keys, prior_weight in _GROUPS.items():
        group_stats = broadcast_if_small(_select_group_stats(model, keys))
        smoothed_mean = (F.col("log_co2") + F.col("estimate") * prior_weight) / (
            F.col("trips") + prior_weight
        )
        df = (
            join_null_safe(df, group_stats, keys, "left")
            .withColumn("estimate", F.coalesce(smoothed_mean, "estimate"))
            .drop("trips", "log_co2")
        )
    return df.select(*bookings.columns, F.exp("estimate").alias("predicted_co2"))


def prediction_errors(predictions: DataFrame, training_trips: DataFrame) -> DataFrame:
    """Compute the per-fleet mean absolute error of the model and of a training-median baseline."""
    fleet_medians = F.broadcast(
        exact_median(training_trips, ["fleet"], "trip_co2_kgs", "median_co2")
    )
    actual = F.col("trip_co2_kgs")
    return (
        predictions.join(fleet_medians, "fleet", "left")
        .groupBy("fleet")
        .agg(
            F.count("*").alias("trips"),
            F.avg(F.abs(actual - F.col("predicted_co2"))).alias("model_error"),
            F.avg(F.abs(actual - F.col("median_co2"))).alias("median_guess_error"),
        )
    )


def _select_group_stats(model: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    grouped_by = ",".join(key for key in _FEATURES if key in keys)
    return model.filter(F.col("grouped_by") == grouped_by).select(
        *keys, "trips", "log_co2"
    )


def _add_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    area = F.concat_ws("/", F.lower(F.trim("borough")), "service_zone")
    return (
        trips.transform(join_zone, zones, "pu_location_id", from_area=area)
        .transform(join_zone, zones, "do_location_id", to_area=area)
        .withColumn("same_zone", F.col("pu_location_id") == F.col("do_location_id"))
        .withColumn("quarter_of_day", F.floor(hour_of_day("pickup_ts") / 6))
    )
