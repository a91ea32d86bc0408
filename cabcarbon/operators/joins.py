"""Null-safe joins, salted joins for skewed keys, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.session import checkpoint_dataframe

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 100_000

# Only the most frequent keys are salted. Any key beyond this limit has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


def broadcast_if_small(
    side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``side`` is at most ``max_bytes``.

    A larger side, or one of unknown size, is returned unchanged. Spark then uses a shuffle join,
    and adaptive query execution (AQE) handles skewed keys.
    """
    size_bytes = side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(side) if int(str(size_bytes)) <= max_bytes else side


def broadcast_if_few(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint by row count, for narrow, checkpointed data with no size estimate."""
    return F.broadcast(side) if side.count() <= max_rows else side


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys in ``rows`` to spread them across tasks.

    AQE measures skew in compressed bytes, so it underestimates partitions with many identical rows.
    This uses each key's row ``count`` instead, which is computed unless ``counts`` is provided. The
    join keys must have the same types in all inputs.
    """
    if counts is None:
        counts = rows.groupBy(*keys).count()
    key_hash, salt_col = F.xxhash64(*keys), "slice"
    while salt_col in map(str.lower, rows.columns + lookup.columns):
        salt_col += "_"
    salt_counts = counts.select(
        key_hash.alias("key"), F.ceil(F.col("count") / slice_rows).alias("slices")
    )
    top_keys = (
        salt_counts.filter("slices > 1")
        .orderBy(F.desc("slices"), "key")
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(
        checkpoint_dataframe(top_keys.select(F.struct("*").alias(salt_col)))
    )
    num_salts = F.coalesce(F.col(salt_col)["slices"], F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            hot_keys, key_hash == F.col(salt_col)["key"], "left"
        ).withColumn(salt_col, salt)

    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, checkpointed lookup by broadcast if it is small, else with ``join_salted``."""
    if lookup.count() <= max_rows:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_zone(
    rows: DataFrame,
    zones: DataFrame,
    id_column: str,
    how: str = "left",
    **details: Column,
) -> DataFrame:
    """Join the zone table on ``id_column`` and add ``details``, expressions over its columns."""
    lookup = zones.select(
        F.col("location_id").alias(id_column),
        *(expr.alias(name) for name, expr in details.items()),
    )
    return rows.join(broadcast_if_small(lookup), id_column, how)
