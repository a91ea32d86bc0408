"""Stratified sampling and bootstrap resampling of trips by fleet and pickup hour.

Every random number is derived from the seed and the row's values, so the draws are deterministic
across reruns, task retries and changes in partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.columns import ceil_div, row_hash
from cabcarbon.operators.emissions import (
    add_trip_features,
    fleet_factors,
    filter_with_pickup_and_co2,
)
from cabcarbon.operators.joins import broadcast_if_small, join_null_safe
from cabcarbon.operators.order_statistics import compute_bucket_offsets, value_counts
from cabcarbon.schema import TRANSFORMED_SCHEMA

_STRATUM_KEYS = ["fleet", "hour_of_day"]
_DRAW_BITS = 62

# The SplitMix64 state increment, and the (shift, multiplier) pairs of its mixing function.
_SPLITMIX_STEP = 0x9E3779B97F4A7C15
_SPLITMIX_MIXES = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def stratified_sample(
    clean_df: DataFrame, factors: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` trips per fleet and hour, rounded up, without replacement.

    Only trips with a pickup time and a CO2 value are eligible. The result has the transformed trip
    columns, the stratum size as ``stratum_trips``, and the sampling ``weight``.

    Each trip gets a random draw, and the lowest draws in each stratum are selected. Draws are
    counted in buckets that halve in width towards the expected cutoff. Buckets below the actual
    cutoff are selected in full, so only the bucket containing it is sorted. Its size is about the
    square root of the stratum size.
    """
    # Duplicate lookup keys can produce identical rows, each of which needs an independent draw.
    factor_row = F.row_number().over(
        Window.partitionBy("fleet").orderBy("co2_grams_per_mile")
    )
    lookup = fleet_factors(factors).select(
        "fleet", "co2_grams_per_mile", factor_row.alias("copy")
    )
    with_factors = clean_df.join(broadcast_if_small(lookup), "fleet")
    population = filter_with_pickup_and_co2(add_trip_features(with_factors))

    draw = F.shiftrightunsigned(
        row_hash("copy", *clean_df.columns, seed=seed), 64 - _DRAW_BITS
    )
    cutoff_delta = F.col("draw") - 2**_DRAW_BITS // one_in
    bucket_id = F.signum(cutoff_delta) * F.floor(F.log2(F.abs(cutoff_delta) + 1))
    bucketed = population.withColumn("draw", draw).withColumn(
        "slice", bucket_id.cast("int")
    )

    sample_size = ceil_div("total_n", one_in)
    offset = F.col("before_n")
    # Safe to broadcast: at most 2 * _DRAW_BITS + 1 narrow rows per stratum, for any trip count.
    buckets = F.broadcast(
        compute_bucket_offsets(bucketed.withColumn("n", F.lit(1)), _STRATUM_KEYS, ["n"])
    )
    fully_sampled = offset + F.col("slice_n") <= sample_size
    window = Window.partitionBy(
        *_STRATUM_KEYS, F.when(fully_sampled, F.col("draw"))
    ).orderBy("draw")
    return (
        join_null_safe(bucketed, buckets, [*_STRATUM_KEYS, "slice"])
        .where(offset < sample_size)
        .withColumn("place", offset + F.row_number().over(window))
        .where(F.col("place") <= sample_size)
        .select(
            *TRANSFORMED_SCHEMA.names,
            F.col("total_n").alias("stratum_trips"),
            (F.col("total_n") / sample_size).alias("weight"),
        )
    )


def estimate_hourly_co2(sample: DataFrame) -> DataFrame:
    """Estimate the mean CO2 per fleet and pickup hour from a ``stratified_sample``."""
    return sample.groupBy(*_STRATUM_KEYS).agg(
        F.max("stratum_trips").alias("trips"),
        F.count("*").alias("sampled_trips"),
        F.avg("trip_co2_kgs").alias("estimated_avg_co2"),
    )


def bootstrap_heaviest_hour(
    transformed: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return mean CO2, its standard error and how often it ranks highest, per fleet and hour.

    Uses the Poisson bootstrap, in which each trip has a Poisson(1) weight in each resample. The
    combined weight of n trips with the same CO2 is Poisson(n), so resampling runs on value counts
    rather than on individual trips.
    """
    counts = value_counts(
        filter_with_pickup_and_co2(transformed), _STRATUM_KEYS, "trip_co2_kgs"
    )
    seeded = counts.withColumn(
        "seed", F.xxhash64(F.lit(seed), *_STRATUM_KEYS, "trip_co2_kgs")
    )

    def resample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _compute_resample_sums(batch, num_resamples)
            for batch in batches
            if len(batch)
        )

    schema = (
        "fleet string, hour_of_day bigint, resample bigint, trips bigint, co2 double"
    )
    resample_window = Window.partitionBy("fleet", "resample")
    rank_window = resample_window.orderBy(F.round("mean", 9).desc(), "hour_of_day")
    is_original = F.col("resample") == 0
    return (
        seeded.repartition(
            transformed.sparkSession.sparkContext.defaultParallelism, "seed"
        )
        .mapInPandas(resample_batches, schema)
        .groupBy(*_STRATUM_KEYS, "resample")
        .agg(
            F.sum("trips").alias("trips"), (F.sum("co2") / F.sum("trips")).alias("mean")
        )
        .withColumn("won", F.row_number().over(rank_window) == 1)
        .groupBy(*_STRATUM_KEYS)
        .agg(
            F.max(F.when(is_original, F.col("trips"))).alias("trips"),
            F.max(F.when(is_original, F.col("mean"))).alias("avg_co2"),
            F.stddev_samp(F.when(~is_original, F.col("mean"))).alias("std_error"),
            F.count_if(F.col("won") & ~is_original).alias("wins"),
        )
        .withColumn(
            "heaviest_share",
            F.try_divide("wins", F.sum("wins").over(Window.partitionBy("fleet"))),
        )
        .drop("wins")
    )


def _compute_resample_sums(batch: pd.DataFrame, num_resamples: int) -> pd.DataFrame:
    """Sum a batch's trips and CO2 per stratum and resample. Resample 0 is the original data."""
    counts = batch["n"].to_numpy()
    seeds = batch["seed"].to_numpy().view(np.uint64)
    resampled_counts = _draw_poisson(counts, _draw_uniforms(seeds, num_resamples))
    weights = pd.DataFrame(
        np.column_stack([counts, resampled_counts]),
        index=pd.MultiIndex.from_frame(batch[_STRATUM_KEYS]),
        columns=pd.RangeIndex(num_resamples + 1, name="resample"),
    )
    metrics = {
        "trips": weights,
        "co2": weights.mul(batch["trip_co2_kgs"].to_numpy(), axis=0),
    }
    sums = {
        name: metric.groupby(_STRATUM_KEYS).sum().stack()
        for name, metric in metrics.items()
    }
    return pd.DataFrame(sums)[sums["trips"] > 0].reset_index()


def _draw_uniforms(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` SplitMix64 values for each seed, scaled to [0, 1)."""
    state = seeds[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
        _SPLITMIX_STEP
    )
    for shift, multiplier in _SPLITMIX_MIXES:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2.0**53


def _draw_poisson(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Draw Poisson samples by CDF inversion, with one table for each of the few distinct means."""
    samples = np.empty(uniforms.shape, np.int64)
    for mean in np.unique(means):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_weights = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = means == mean
        samples[mask] = support[
            np.searchsorted(cumulative, uniforms[mask] * cumulative[-1])
        ]
    return samples
