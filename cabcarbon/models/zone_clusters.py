"""Cluster pickup zones by their hourly CO2 distribution."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_dataframe

# Round shares to this precision so that floating-point summation order cannot change a profile.
_SHARE_DECIMALS = 12
_PARTITIONS = 8
_SEEDS = range(1, 21)
_MAX_ITERATIONS = 1000


class ZoneClusters(NamedTuple):
    """Cluster assignments per zone, and each cluster's mean share of CO2 per hour."""

    zones: DataFrame
    centres: DataFrame


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's trip count (``trips``) and 24 hourly CO2 shares (``profile``)."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "co2")))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.round(
            F.zeroifnull(F.try_element_at("by_hour", hour)) / F.col("co2"),
            _SHARE_DECIMALS,
        ),
    )
    return (
        trips.filter(
            "trip_co2_kgs > 0 AND pickup_ts IS NOT NULL AND pu_location_id IS NOT NULL"
        )
        .groupBy("pu_location_id", "hour_of_day")
        .agg(F.count("*").alias("trips"), F.sum("trip_co2_kgs").alias("co2"))
        .groupBy("pu_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("co2").alias("co2"),
            by_hour.alias("by_hour"),
        )
        .select("pu_location_id", "trips", shares.alias("profile"))
    )


def cluster_zones(trips: DataFrame, clusters: int = 4) -> ZoneClusters:
    """Run k-means on the zone profiles until convergence, weighting all zones equally."""
    # Seeded initialization depends on row order, so partition and sort deterministically.
    profiles = hourly_profiles(trips).repartition(_PARTITIONS, "pu_location_id")
    profiles = checkpoint_dataframe(profiles.sortWithinPartitions("pu_location_id"))
    clusters = min(clusters, profiles.select("profile").distinct().count())
    shares = _assign_clusters(profiles, clusters).select(
        "pu_location_id",
        "trips",
        F.col("cluster_id").cast("bigint"),
        F.posexplode("profile").alias("hour_of_day", "share"),
    )
    centroids = shares.groupBy("cluster_id", "hour_of_day").agg(
        F.avg("share").alias("mean_share")
    )
    distance = F.sqrt(F.sum((F.col("share") - F.col("mean_share")) ** 2))
    zones = (
        shares.join(centroids, ["cluster_id", "hour_of_day"])
        .groupBy("pu_location_id", "trips", "cluster_id")
        .agg(distance.alias("centre_distance"))
    )
    return ZoneClusters(zones, centroids)


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id``, retrying with the next seed if any cluster is empty."""
    if clusters <= 1:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    k_means = KMeans(
        k=clusters, tol=0, maxIter=_MAX_ITERATIONS, predictionCol="cluster_id"
    )
    for seed in _SEEDS:
        model = k_means.setInitSteps(clusters).setSeed(seed).fit(vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the zones were still moving after {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(vectors)
    raise RuntimeError(f"no start gave {clusters} clusters that all have zones")
