"""Quarantine rejected rows and files for later inspection or reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.jobs.stages import cleaning_origin
from cabcarbon.operators.cleaning import add_rejection_reason, explode_copies
from cabcarbon.quality.audits import MAX_BAD_PERCENT, file_verdicts
from cabcarbon.schema import RAW_SCHEMA, STRING, TRIP_SCHEMA, build_schema
from cabcarbon.session import materialize_shuffles, run_concurrently
from cabcarbon.sources.raw_table import (
    FileKey,
    RawTable,
    collect_file_keys,
    rebalance_by_file_if_needed,
    in_files,
)
from cabcarbon.sources.warehouse import CLEAN_TRIPS, Lineage, Table, Warehouse

QUARANTINE = Table(
    "quarantined_trips",
    StructType(
        [*build_schema({"source_file": STRING, "reason": STRING}), *TRIP_SCHEMA]
    ),
    partition_by=("fleet",),
    open_ended=True,
)
FILE_VERDICTS = Table("file_verdicts")
HELD_BACK_TRIPS = Table(
    "held_back_trips", RAW_SCHEMA, partition_by=FileKey._fields, open_ended=True
)


def clean_with_quarantine(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    origin: Lineage | None = None,
) -> DataFrame:
    """Route each raw row to the clean or quarantine table, and return the quarantine table.

    Both writes share a single shuffle of the trips. See ``store_clean_trips`` for ``origin``.
    """
    labeled = materialize_shuffles(add_rejection_reason(raw, rules))
    stored = warehouse.replace_all(
        {
            CLEAN_TRIPS: labeled.filter("reason IS NULL").drop(
                "source_file", "reason", "copies"
            ),
            QUARANTINE: explode_copies(labeled.filter("reason IS NOT NULL")),
        },
        cleaning_origin(warehouse, rules, origin),
    )
    return stored[QUARANTINE]


def load_valid_files(
    warehouse: Warehouse,
    delivery: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    max_bad_percent: int = MAX_BAD_PERCENT,
) -> DataFrame:
    """Load files that pass validation into the raw table, and quarantine the others in full.

    Returns the validation results. Both the results and the quarantined files are overwritten on
    each run, so they cover only this delivery.
    """
    results = file_verdicts(delivery, rules, max_bad_percent, sift=True)
    stored_results = warehouse.replace(FILE_VERDICTS, results)
    accepted_files = collect_file_keys(stored_results.filter("accepted"))
    is_accepted = in_files(accepted_files)
    run_concurrently(
        warehouse.spark,
        lambda: RawTable(warehouse).store_files(
            rebalance_by_file_if_needed(delivery.filter(is_accepted)), accepted_files
        ),
        lambda: warehouse.replace(
            HELD_BACK_TRIPS, rebalance_by_file_if_needed(delivery.filter(~is_accepted))
        ),
    )
    return stored_results
