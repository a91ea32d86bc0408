"""Identify new trips in an incremental batch without a full scan of the stored trips.

Spark can push date predicates down to Parquet, but not ``timestamp_ntz`` predicates. Incrementally
loaded tables therefore store each trip's pickup month in a date column, ``MONTH_KEY``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, month_start
from cabcarbon.functions.columns import ColumnOrName, any_of
from cabcarbon.operators.sieves import BloomFilter

MONTH_KEY = "month_key"

# Timestamps that are null or outside this century map to one sentinel key, which bounds the key
# cardinality even when clocks are wrong.
_FIRST_DAY = date(2000, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_STRAY_DAY = date(1999, 12, 1)


def day_key(timestamp: ColumnOrName) -> Column:
    day = date_of(timestamp)
    return F.when(day.between(_FIRST_DAY, _LAST_DAY), day).otherwise(_STRAY_DAY)


def month_key(timestamp: ColumnOrName) -> Column:
    return month_start(day_key(timestamp))


def collect_month_keys(trips: DataFrame) -> dict[str, list[date]]:
    """Collect each fleet's distinct month keys to the driver (at most 1,201 per fleet)."""
    months = defaultdict(list)
    for fleet, month in (
        trips.select("fleet", month_key("pickup_ts")).distinct().collect()
    ):
        months[fleet].append(month)
    return months


def in_months(months: dict[str, list[date]]) -> Column:
    """Build a filter on each fleet's ``MONTH_KEY`` values that is pushed down to Parquet."""

    def month_key_in(keys: list[date]) -> Column:
        literals = ", ".join(f"DATE '{key}'" for key in sorted(keys))
        return F.expr(f"{MONTH_KEY} IN ({literals})")

    return any_of(
        (F.col("fleet") == fleet) & month_key_in(keys) for fleet, keys in months.items()
    )


def in_trip_months(trips: DataFrame) -> Column:
    """Build a filter for stored rows that share a fleet and month key with any of ``trips``.

    Duplicates and corrections of a trip have the same pickup time, so no other row can match.
    """
    return in_months(collect_month_keys(trips))


def prefilter_match_candidates(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all stored rows that match the batch on ``keys``, plus some false positives.

    A bounded-size Bloom filter prunes the stored rows before they are shuffled.
    """
    return BloomFilter.of(batch_df, keys).held(stored_df)
