"""Rebuild stale stages after a change to the raw trips, emission factors or cleaning rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.jobs import stages
from cabcarbon.schema import STRING, build_schema
from cabcarbon.session import create_small_dataframe
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)

REBUILD_REPORT = Table(
    "rebuild_report", build_schema({"stage": STRING, "outcome": STRING})
)


def rebuild_stale_stages(
    warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild missing or stale stages, and report each stage as 'rebuilt' or 'kept'.

    Every table records its input versions, so changes are detected automatically. Rebuilding a
    stage creates a new version, which in turn invalidates the downstream stages.
    """
    lineages = {
        "clean": stages.cleaning_origin(warehouse, rules),
        "transform": warehouse.origin(CLEAN_TRIPS, FACTORS),
        "report": warehouse.origin(TRANSFORMED_TRIPS),
    }
    # After a merge only the audit is stale; rebuilding the clean table would lose the merged trips.
    trips_up_to_date = warehouse.is_current(CLEAN_TRIPS, lineages["clean"])
    build_clean_stage = (
        stages.store_audit if trips_up_to_date else stages.store_clean_trips
    )
    builders = {
        "clean": lambda: build_clean_stage(
            warehouse, RawTable(warehouse).read(), rules
        ),
        "transform": lambda: stages.store_transformed_trips(warehouse),
        "report": lambda: stages.store_report(warehouse),
    }
    outcomes = []
    for name, build in builders.items():
        up_to_date = all(
            warehouse.is_current(table, lineages[name]) for table in stages.TABLES[name]
        )
        if not up_to_date:
            log.info("stage %s is missing or out of date", name)
            build()
        outcomes.append((name, "kept" if up_to_date else "rebuilt"))
    report = create_small_dataframe(warehouse.spark, outcomes, REBUILD_REPORT.schema)
    return warehouse.replace(REBUILD_REPORT, report)
