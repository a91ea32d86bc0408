"""Apply a new delivery to the stored tables incrementally, without rebuilding ten years of data.

A delivery is a DataFrame of raw trips, such as the output of ``sources.monthly_files.scan_files``.
Each job reads only the stored files or pickup months affected by the delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.analytics.trends import monthly_totals
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.operators.increments import (
    MONTH_KEY,
    month_key,
    prefilter_match_candidates,
    in_trip_months,
)
from cabcarbon.operators.joins import broadcast_if_few, join_null_safe
from cabcarbon.operators.layout import union_trips
from cabcarbon.operators.sieves import BloomFilter
from cabcarbon.quality.comparisons import diff_reissued_months
from cabcarbon.schema import ROUTE_KEYS, STRING, TRIP_SCHEMA, extend_schema
from cabcarbon.session import checkpoint_dataframe
from cabcarbon.sources.raw_table import (
    FileKey,
    RawTable,
    collect_file_keys,
    rebalance_by_file_if_needed,
    in_files,
    rebalance_by_file,
)
from cabcarbon.sources.summary_table import SummaryTable
from cabcarbon.sources.warehouse import CLEAN_TRIPS, Table, Warehouse

# Join key that matches a correction to the record it replaces.
CORRECTION_KEY = ("fleet", "vendor_id", "pickup_ts", "dropoff_ts", *ROUTE_KEYS)

# The clean table plus merged_from, the delivery name, which is set only for merged trips.
MERGED_TRIPS = replace(
    CLEAN_TRIPS, schema=extend_schema(TRIP_SCHEMA, merged_from=STRING)
)

MONTHLY_TOTALS = "monthly_totals"
DELIVERY_DIFF = Table("delivery_diff")


def store_diff(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Write and return a diff of each delivered file against the raw table, without applying it."""
    stored = RawTable(warehouse).read()
    return warehouse.replace(
        DELIVERY_DIFF,
        diff_reissued_months(stored, _align_to_stored_schema(stored, delivery)),
    )


def append_delivery(
    table: RawTable, delivery: DataFrame, files: Sequence[FileKey] = ()
) -> DataFrame:
    """Append all delivered rows and return the table.

    Nothing is appended if any value is incompatible with the schema. ``files`` lists the files
    that the delivery contains in full, which later loads will skip.
    """
    table.append(delivery, files, files)
    return table.read()


def replace_months(table: RawTable, delivery: DataFrame) -> DataFrame:
    """Atomically add or overwrite the delivered monthly files.

    Returns the table, with each file's ``outcome``: 'kept', 'replaced' or 'added'.
    """
    delivered_files = collect_file_keys(delivery)
    replaced_files = collect_file_keys(table.read().filter(in_files(delivered_files)))
    table.store_files(delivery, delivered_files)
    outcome = F.when(in_files(replaced_files), "replaced").when(
        in_files(delivered_files), "added"
    )
    return table.read().withColumn("outcome", outcome.otherwise("kept"))


def upsert_corrections(table: RawTable, delivery: DataFrame) -> DataFrame:
    """Upsert the delivered rows, replacing all stored rows with the same ``CORRECTION_KEY``.

    Only files with a matching row are rewritten, and only their candidate rows are joined.
    Returns the table, with each row's ``outcome``: 'kept', 'updated' or 'inserted'.
    """
    keys = checkpoint_dataframe(delivery.select(*CORRECTION_KEY).distinct())
    lookup = broadcast_if_few(keys)
    candidates = prefilter_match_candidates(
        table.read(in_trip_months(keys)), keys, CORRECTION_KEY
    )
    candidates = candidates.select(*CORRECTION_KEY, "source_file").distinct()
    matches = checkpoint_dataframe(
        join_null_safe(candidates, lookup, CORRECTION_KEY, "semi")
    )
    affected_files = collect_file_keys(matches)
    affected_file_rows = table.read().filter(in_files(affected_files))
    bloom_filter = BloomFilter.of(matches, CORRECTION_KEY)
    non_candidates = rebalance_by_file_if_needed(
        bloom_filter.passed(affected_file_rows)
    )
    unmatched = join_null_safe(
        bloom_filter.held(affected_file_rows), lookup, CORRECTION_KEY, "anti"
    )
    table.rewrite(
        union_trips(non_candidates, rebalance_by_file(unmatched), delivery),
        affected_files,
    )

    outcomes = (
        keys.unionByName(matches, allowMissingColumns=True)
        .groupBy(*CORRECTION_KEY)
        .agg(
            F.when(F.count("source_file") > 0, "updated")
            .otherwise("inserted")
            .alias("outcome")
        )
    )
    outcomes = broadcast_if_few(checkpoint_dataframe(outcomes))
    stored = table.read()
    in_delivered_files = in_files(collect_file_keys(delivery))
    return (
        join_null_safe(
            stored.filter(in_delivered_files), outcomes, CORRECTION_KEY, "left"
        )
        .unionByName(stored.filter(~in_delivered_files), allowMissingColumns=True)
        .fillna({"outcome": "kept"})
    )


def merge_new_clean_trips(
    warehouse: Warehouse,
    delivery: DataFrame,
    name: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the delivery's new clean trips to the clean table, tagged with the delivery ``name``.

    The merge is idempotent: trips are checked against the table itself, so a rerun or restart adds
    no duplicates. Returns the table, with ``merged_from`` null for trips from the last full build.
    """
    new_trips = find_new_clean_trips(warehouse, delivery, rules)
    return warehouse.append(
        MERGED_TRIPS, new_trips.withColumn("merged_from", F.lit(name)), by="name"
    )


def find_new_clean_trips(
    warehouse: Warehouse, delivery: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the delivery's clean trips that are not yet in the clean table."""
    stored = warehouse.read(CLEAN_TRIPS, in_trip_months(delivery))
    candidates = prefilter_match_candidates(stored, delivery, CORRECTION_KEY)
    clean_delivery = _align_to_stored_schema(stored, clean_trips(delivery, rules))
    return join_null_safe(clean_delivery, candidates, stored.columns, "anti")


def rebuild_monthly_totals(
    warehouse: Warehouse,
    raw: DataFrame,
    factors: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute, write and return the totals for every fleet and pickup month."""
    totals = SummaryTable(warehouse, MONTHLY_TOTALS)
    return totals.write(
        _compute_monthly_totals(raw, factors, rules), totals.latest_version() + 1
    )


def refresh_monthly_totals(
    warehouse: Warehouse,
    delivery: DataFrame,
    factors: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add or overwrite the delivered files and recompute the months their old or new rows affect.

    Builds the totals first if they do not exist, and drops months that no longer have any trips.
    The totals are written before the files are replaced, so a retry after a failure between the two
    writes can still use the old rows to find which months to recompute.
    """
    table = RawTable(warehouse)
    totals = SummaryTable(warehouse, MONTHLY_TOTALS)
    stored = table.read()
    delivered_files = collect_file_keys(delivery)
    if totals.latest_version() < 0:
        rebuild_monthly_totals(warehouse, stored, factors, rules)
    is_affected = in_trip_months(
        union_trips(stored.filter(in_files(delivered_files)), delivery)
    )
    current_trips = union_trips(
        table.read(is_affected).filter(~in_files(delivered_files)), delivery
    )
    keyed_totals = totals.read().withColumn(MONTH_KEY, month_key("pickup_month"))
    unchanged = keyed_totals.filter(~is_affected).drop(MONTH_KEY)
    recomputed = _compute_monthly_totals(current_trips, factors, rules)
    refreshed = totals.write(
        unchanged.unionByName(recomputed), totals.latest_version() + 1
    )
    table.store_files(delivery, delivered_files)
    return refreshed


def _align_to_stored_schema(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Add null columns to the delivery for fields that only other fleets' stored trips have."""
    return union_trips(stored.limit(0), delivery)


def _compute_monthly_totals(
    raw: DataFrame, factors: DataFrame, rules: CleaningRules
) -> DataFrame:
    return monthly_totals(transform_trips(clean_trips(raw, rules), factors))
