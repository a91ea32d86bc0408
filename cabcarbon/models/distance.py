"""Impute the distance of trips for which the meter recorded none.

The model is a linear regression of log distance on the fare, the duration and the route's typical
distance. Metered fares are highly predictive of distance while flat fares are uninformative, so
the two trip types get separate coefficients. The regression is solved with the normal equations,
which takes one pass over the trips and does not depend on row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.measures import duration_seconds
from cabcarbon.functions.rules import MAX_MILES, has_valid_distance
from cabcarbon.operators.cleaning import distinct_trips
from cabcarbon.operators.joins import broadcast_if_few, join_null_safe
from cabcarbon.schema import ROUTE_KEYS
from cabcarbon.session import checkpoint_dataframe, exceeds_one_task

# Rate codes for flat (unmetered) fares.
_AIRPORT_RATE_CODE = 2
_NEGOTIATED_RATE_CODE = 5

# Fares and durations outside these ranges are treated as missing.
_VALID_FARE_RANGE = (1, 1000)
_VALID_SECONDS_RANGE = (30, 4 * 3600)

# Fares rise over time, so each of the most recent training years gets its own intercept.
_PRICE_YEARS = 3


@dataclass(frozen=True)
class DistanceModel:
    """Route statistics and regression coefficients, fitted on trips up to ``last_year``."""

    routes: DataFrame
    coefficients: tuple[float, ...]
    intercept: float | None
    last_year: int

    @classmethod
    def fit(cls, training_trips: DataFrame, last_year: int) -> DistanceModel:
        """Fit the model on trips with a positive distance."""
        input_columns = [
            "pickup_ts",
            "dropoff_ts",
            *ROUTE_KEYS,
            "fare_amount",
            "rate_code",
        ]
        trips = checkpoint_dataframe(
            training_trips.select(*input_columns, F.log("trip_distance").alias("label"))
        )
        route_stats = trips.groupBy(*ROUTE_KEYS).agg(
            F.count("*").alias("route_trips"), F.sum("label").alias("route_log_miles")
        )
        route_stats = broadcast_if_few(checkpoint_dataframe(route_stats))
        if trips.isEmpty():
            return cls(route_stats, (), None, last_year)
        # Exclude each trip's own distance from its route statistics to avoid target leakage.
        leave_one_out_stats = {
            "route_trips": F.col("route_trips") - 1,
            "route_log_miles": F.col("route_log_miles") - F.col("label"),
        }
        examples = _add_predictors(
            join_null_safe(trips, route_stats, ROUTE_KEYS).withColumns(
                leave_one_out_stats
            )
        )
        features = array_to_vector(F.array(*_build_features(last_year))).alias(
            "features"
        )
        regression = LinearRegression(solver="normal", regParam=1e-5)
        model = regression.fit(examples.select(features, "label"))
        return cls(
            route_stats,
            tuple(map(float, model.coefficients)),
            model.intercept,
            last_year,
        )

    def estimate(self, trips: DataFrame) -> DataFrame:
        """Add ``estimated_miles``, computed without using the trip's recorded distance."""
        terms = zip(_build_features(self.last_year), self.coefficients)
        log_miles = sum(
            (feature * weight for feature, weight in terms), F.lit(self.intercept)
        )
        miles = F.exp(log_miles.cast("double"))
        return _add_predictors(
            join_null_safe(trips, self.routes, ROUTE_KEYS, "left")
        ).select(
            *trips.columns,
            F.when(miles > MAX_MILES, float(MAX_MILES))
            .otherwise(miles)
            .alias("estimated_miles"),
        )


def impute_missing_distance(raw_trips: DataFrame, holdout_year: int) -> DataFrame:
    """Estimate distances for trips with a null or zero distance and for a one-year holdout set.

    The model is trained on the years before ``holdout_year``, so the rows with ``trip_role``
    'holdout', which have a valid recorded distance, indicate the accuracy of the 'imputed' rows.
    """
    miles = F.col("trip_distance")
    year = F.year("pickup_ts")
    has_distance = has_valid_distance()
    role = F.when(has_distance & (year == holdout_year), "holdout").when(
        miles.isNull() | (miles == 0), "imputed"
    )
    training_trips = distinct_trips(
        raw_trips.filter(has_distance & (year < holdout_year)),
        exceeds_one_task(raw_trips),
    )
    model = DistanceModel.fit(training_trips, holdout_year - 1)
    return model.estimate(distinct_trips(raw_trips).filter(role.isNotNull())).select(
        "fleet",
        role.alias("trip_role"),
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_KEYS,
        "fare_amount",
        "trip_distance",
        "estimated_miles",
    )


def _add_predictors(trips: DataFrame) -> DataFrame:
    fare = F.abs("fare_amount")
    seconds = duration_seconds()
    is_flat_fare = (
        F.col("rate_code")
        .isin(_AIRPORT_RATE_CODE, _NEGOTIATED_RATE_CODE)
        .eqNullSafe(True)
    )
    return trips.withColumns(
        {
            "log_fare": F.when(
                fare.between(*_VALID_FARE_RANGE) & ~is_flat_fare, F.log(fare)
            ),
            "log_seconds": F.when(
                seconds.between(*_VALID_SECONDS_RANGE), F.log(seconds)
            ),
            "route_mean": F.col("route_log_miles") / (F.col("route_trips") + 1),
            "route_trust": F.col("route_trips") / (F.col("route_trips") + 1),
        }
    )


def _build_features(last_year: int) -> list[Column]:
    log_fare = F.col("log_fare")
    log_seconds = F.col("log_seconds")
    route_weight = F.col("route_trust")
    has_duration = log_seconds.isNotNull().cast("double")
    year_offset = F.greatest(last_year - F.year("pickup_ts"), F.lit(0))
    shared = [
        has_duration,
        log_seconds,
        route_weight,
        F.col("route_mean"),
        route_weight * has_duration,
        route_weight * log_seconds,
    ]
    metered = [
        F.lit(1),
        log_fare,
        log_fare**2,
        log_fare**3,
        route_weight * log_fare,
        *shared,
    ]
    metered += [year_offset == offset for offset in range(_PRICE_YEARS)]
    unmetered = [F.col("rate_code") == _AIRPORT_RATE_CODE, *shared]
    return [
        F.coalesce(F.when(condition, feature.cast("double")), F.lit(0.0))
        for condition, features in (
            (log_fare.isNotNull(), metered),
            (log_fare.isNull(), unmetered),
        )
        for feature in features
    ]
