"""Queries that fit a model or draw a sample. The last year of the period is the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.models import (
    anomalies,
    booking,
    calendar_effects,
    distance,
    monthly,
    resampling,
    zone_clusters,
)
from cabcarbon.period import REPORTING_PERIOD
from cabcarbon.schema import ROUTE_KEYS
from cabcarbon.session import checkpoint_dataframe
from cabcarbon.sources.trip_data import TripData
from cabcarbon.sources.warehouse import Table, Warehouse

HOLDOUT_YEAR = REPORTING_PERIOD.last_month.year

SAMPLED_TRIPS = Table("sampled_trips")
BOOKING_MODEL = Table("booking_model")
BOOKING_PREDICTIONS = Table("booking_predictions")
BOOKING_ERRORS = Table("booking_errors")
FORECAST = Table("forecast")
FORECAST_ERRORS = Table("forecast_errors")
CALENDAR_EFFECTS = Table("calendar_effects")
CLUSTER_PROFILES = Table("cluster_profiles")
TRIP_NORMS = Table("trip_norms")


def sampled_hourly_co2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample stratified by fleet and hour; estimate mean CO2 from it."""
    data = TripData(spark, data_dir)
    sample = resampling.stratified_sample(data.clean(), data.factors())
    stored_sample = Warehouse.at(spark, warehouse).replace(SAMPLED_TRIPS, sample)
    return resampling.estimate_hourly_co2(stored_sample)


def bootstrap_heaviest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each fleet's highest-emitting hour by bootstrapping."""
    return resampling.bootstrap_heaviest_hour(TripData(spark, data_dir).transformed())


def impute_missing_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trip distances, and predict the holdout year's distances for evaluation."""
    return distance.impute_missing_distance(
        TripData(spark, data_dir).raw(), HOLDOUT_YEAR
    )


def predict_trip_co2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a booking-time CO2 model; write the model, holdout predictions and error metrics."""
    data = TripData(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    positive_co2_trips = data.transformed().filter("trip_co2_kgs > 0")
    trips = positive_co2_trips.select("fleet", "pickup_ts", *ROUTE_KEYS, "trip_co2_kgs")
    trips = trips if data.stores_clean() else checkpoint_dataframe(trips)
    year = F.year("pickup_ts")
    train_df = trips.filter(year < HOLDOUT_YEAR)
    holdout_df = trips.filter(year == HOLDOUT_YEAR)
    model = target.replace(
        BOOKING_MODEL, booking.fit_booking_model(train_df, data.zones())
    )
    predictions = target.replace(
        BOOKING_PREDICTIONS, booking.predict_co2(holdout_df, model, data.zones())
    )
    target.replace(BOOKING_ERRORS, booking.prediction_errors(predictions, train_df))
    return predictions


def forecast_monthly_co2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Forecast the holdout year's monthly CO2 from prior years; write it with its error metrics."""
    trips = TripData(spark, data_dir).transformed()
    target = Warehouse.at(spark, warehouse)
    forecast = target.replace(FORECAST, monthly.forecast_monthly_co2(trips))
    target.replace(FORECAST_ERRORS, monthly.forecast_errors(forecast))
    return forecast.drop("prior_year_co2")


def detect_co2_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fleet's monthly CO2 at change points into four segments stable enough to pool."""
    return monthly.detect_co2_level_shifts(TripData(spark, data_dir).transformed())


def calendar_effects_on_co2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and write additive hour, weekday and month effects; return fitted and observed CO2."""
    trips = TripData(spark, data_dir).transformed()
    fitted = checkpoint_dataframe(calendar_effects.fit_calendar_effects(trips))
    Warehouse.at(spark, warehouse).replace(
        CALENDAR_EFFECTS, calendar_effects.build_effects_table(fitted)
    )
    return fitted.select(*calendar_effects.CELL_COLUMNS)


def cluster_zones_by_hourly_co2(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Group pickup zones into four clusters by hourly CO2 profile, and write the centroids."""
    clusters = zone_clusters.cluster_zones(TripData(spark, data_dir).transformed())
    Warehouse.at(spark, warehouse).replace(CLUSTER_PROFILES, clusters.centres)
    return clusters.zones


def score_trip_anomalies(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write peer-group baselines and use them to compute each clean trip's anomaly score."""
    feature_cols = [
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_KEYS,
        "rate_code",
        "trip_distance",
        "fare_amount",
    ]
    data = TripData(spark, data_dir)
    trips = data.clean().select("fleet", "vendor_id", *feature_cols)
    trips = trips if data.stores_clean() else checkpoint_dataframe(trips)
    baselines = Warehouse.at(spark, warehouse).replace(
        TRIP_NORMS, anomalies.compute_peer_baselines(trips)
    )
    return anomalies.score_trips(trips, baselines)
