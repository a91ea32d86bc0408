"""Exact running totals and percentiles over groups of any size.

A window over a group sorts the whole group in one task, and Spark's exact ``percentile`` holds all
of a group's distinct values in one task's memory. This module pre-aggregates equal values and
splits each group's value range into narrow buckets (the ``slice`` column). Only bucket totals are
accumulated per group; values are sorted within buckets, which are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket's width is about 0.4% of its values' magnitude: 0 to 100 spans roughly 1,200 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **sums: Column
) -> DataFrame:
    """Aggregate the count ``n`` (0 for a null value) and any ``sums`` per group and value."""
    return df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("n"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )


def compute_bucket_offsets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per group and bucket (``slice``), with three sums of each measure.

    ``slice_<measure>`` covers the bucket, ``before_<measure>`` the group's preceding buckets, and
    ``total_<measure>`` the whole group.
    """
    bucket_totals = df.groupBy(*keys, "slice").agg(
        *(F.sum(measure).alias(f"slice_{measure}") for measure in measures)
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = {}
    for measure in measures:
        sums[f"before_{measure}"] = F.coalesce(
            F.sum(f"slice_{measure}").over(preceding), F.lit(0)
        )
        sums[f"total_{measure}"] = F.sum(f"slice_{measure}").over(unbounded)
    return bucket_totals.withColumns(sums)


def running_totals(
    df: DataFrame, keys: Sequence[str], sort_key: Column, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and the group's ``total_<measure>``.

    ``sort_key`` must be numeric and unique per group, as after ``value_counts``. Nulls sort first.
    """
    bucket_id = F.signum(sort_key) * F.floor(
        F.log1p(F.abs(sort_key)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed = df.withColumn("slice", bucket_id.cast("bigint"))
    # Union each bucket's offsets in as a header row to avoid a join.
    headers = compute_bucket_offsets(bucketed, keys, measures).withColumn(
        "is_header", F.lit(True)
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(F.isnull("is_header"), sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for measure in measures:
        offset = F.first(f"before_{measure}").over(running_window)
        totals[f"running_{measure}"] = offset + F.sum(measure).over(running_window)
        totals[f"total_{measure}"] = F.first(f"total_{measure}").over(running_window)
    return (
        bucketed.unionByName(headers, allowMissingColumns=True)
        .withColumns(totals)
        .filter("is_header IS NULL")
        .select(*df.columns, *totals)
    )


def percentile_of(value_col: str, count_col: str, quantile: float) -> Column:
    """Build an exact percentile aggregate over the ``running_totals`` of ``count_col``.

    The result is the value at position ``quantile * (n - 1)``, with linear interpolation.
    """
    position = (F.col(f"total_{count_col}") - 1) * float(quantile)

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col(f"running_{count_col}") > index, F.col(value_col)))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **sums: Column,
) -> DataFrame:
    """Compute exact percentiles of each group's non-null values, one column per named quantile.

    The same pass computes the non-null count ``total_n`` and ``total_<name>`` for each of ``sums``.
    """
    measures = ["n", *sums]
    return (
        running_totals(
            value_counts(df, keys, value_col, **sums), keys, F.col(value_col), measures
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max_by(f"running_{name}", "running_n").alias(f"total_{name}")
                for name in measures
            ),
            *(
                percentile_of(value_col, "n", q).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str, **sums: Column
) -> DataFrame:
    """Compute each group's exact median as column ``name``. See ``exact_percentiles``."""
    return exact_percentiles(df, keys, value_col, {name: 0.5}, **sums)
