"""Reconcile trips from the monthly files against reissued files or the live feed.

Both sides are unioned and aggregated rather than joined, so duplicates cannot cause fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, second_start
from cabcarbon.functions.columns import quoted, sum_or_zero
from cabcarbon.operators.feed import FEED_TRIP_KEYS, get_complete_trip_messages
from cabcarbon.operators.joins import broadcast_if_few
from cabcarbon.session import checkpoint_dataframe
from cabcarbon.sources.raw_table import collect_file_keys, in_files


def diff_reissued_months(stored: DataFrame, reissued: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per reissued file, and sum removed and added miles."""
    counts = _count_rows_per_side(
        stored.filter(in_files(collect_file_keys(reissued))), reissued, "old", "new"
    )
    unchanged = F.least("old", "new")
    removed = F.col("old") - unchanged
    added = F.col("new") - unchanged
    return counts.groupBy("source_file").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(unchanged).alias("unchanged_rows"),
        F.sum(removed).alias("removed_rows"),
        F.sum(added).alias("added_rows"),
        sum_or_zero(removed * F.col("trip_distance")).alias("removed_miles"),
        sum_or_zero(added * F.col("trip_distance")).alias("added_miles"),
    )


def reconcile_feed_with_files(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Count matched, feed-only and file-only trips for each fleet and day in the feed.

    File timestamps are truncated to seconds to match the feed's precision. The feed covers only
    recent days, so trips on other days are filtered out before the shuffle.
    """
    day_keys = ["fleet", "pickup_date"]
    pickup_date = date_of("pickup_ts").alias("pickup_date")
    feed_trips = checkpoint_dataframe(
        get_complete_trip_messages(feed).select(*FEED_TRIP_KEYS, pickup_date)
    )
    feed_days = broadcast_if_few(
        checkpoint_dataframe(feed_trips.select(*day_keys).distinct())
    )
    file_trips = (
        raw.dropna(subset=FEED_TRIP_KEYS)
        .select(*FEED_TRIP_KEYS, pickup_date)
        .join(feed_days, day_keys, "semi")
        .withColumns({name: second_start(name) for name in ("pickup_ts", "dropoff_ts")})
    )
    feed_only = F.col("filed") == 0
    file_only = F.col("sent") == 0
    return (
        _count_rows_per_side(feed_trips, file_trips, "sent", "filed")
        .groupBy(*day_keys)
        .agg(
            F.count_if(~feed_only & ~file_only).alias("matched_trips"),
            F.count_if(feed_only).alias("feed_only_trips"),
            F.count_if(file_only).alias("file_only_trips"),
            sum_or_zero("trip_distance", where=feed_only).alias("feed_only_miles"),
        )
    )


def _count_rows_per_side(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``left`` and in ``right``."""
    unioned = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return unioned.groupBy(*map(quoted, left.columns)).agg(
        F.count_if("_left").alias(left_name),
        F.count_if(~F.col("_left")).alias(right_name),
    )
