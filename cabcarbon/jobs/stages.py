"""Pipeline stages downstream of the load: clean, transform and report.

Each stage fully overwrites its output tables, leaves its input unchanged and rejects stale input.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators import reports
from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.quality.audits import removal_counts, run_checks
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    Lineage,
    Table,
    Warehouse,
)

CLEANING_AUDIT = Table("cleaning_audit")
CLEAN_CHECKS = Table("clean_checks")
CALENDAR_TOTALS = Table("calendar_totals")
FINDINGS = Table("findings")
TOP_TRIPS = Table("top_trips")
MONTHLY_SERIES = Table("monthly_series")

TABLES = {
    "clean": (CLEAN_TRIPS, CLEANING_AUDIT, CLEAN_CHECKS),
    "transform": (TRANSFORMED_TRIPS,),
    "report": (CALENDAR_TOTALS, FINDINGS, TOP_TRIPS, MONTHLY_SERIES),
}


def cleaning_origin(
    warehouse: Warehouse, rules: CleaningRules, raw: Lineage | None = None
) -> Lineage:
    """Combine the rules with the ``raw`` lineage, which defaults to that of the raw table."""
    return (raw or RawTable(warehouse).origin()) | Lineage(
        settings={"rules": asdict(rules)}
    )


def store_clean_trips(
    warehouse: Warehouse,
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    origin: Lineage | None = None,
) -> DataFrame:
    """Write the clean trips, then audit and validate the output. Returns the clean table.

    ``origin`` is the lineage of ``raw``. Omit it when ``raw`` is the warehouse's own raw table.
    """
    origin = cleaning_origin(warehouse, rules, origin)
    clean = warehouse.replace(CLEAN_TRIPS, clean_trips(raw, rules, sift=True), origin)
    store_audit(warehouse, raw, rules)
    return clean


def store_audit(
    warehouse: Warehouse, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Write row counts and data quality check results for the existing clean table."""
    clean = warehouse.read(CLEAN_TRIPS)
    checks = run_checks(clean, rules, sift=True)
    warehouse.replace_all(
        {CLEANING_AUDIT: removal_counts(raw, clean), CLEAN_CHECKS: checks},
        warehouse.origin(CLEAN_TRIPS),
    )


def store_transformed_trips(warehouse: Warehouse) -> DataFrame:
    """Apply the stored emission factors to the clean table, then write and return the result."""
    inputs = CLEAN_TRIPS, FACTORS
    transformed = transform_trips(*map(warehouse.read_current, inputs))
    return warehouse.replace(TRANSFORMED_TRIPS, transformed, warehouse.origin(*inputs))


def store_report(warehouse: Warehouse) -> DataFrame:
    """Write the findings, top trips and monthly series. Returns the findings.

    The calendar totals take one full scan. After that, only Parquet pages that may contain a top
    trip are read.
    """
    trips = warehouse.read_current(TRANSFORMED_TRIPS)
    lineage = warehouse.origin(TRANSFORMED_TRIPS)
    totals = warehouse.replace(CALENDAR_TOTALS, reports.calendar_totals(trips), lineage)
    top_co2 = reports.top_co2(_to_single_partition(totals))
    stored = warehouse.replace_all(
        {
            FINDINGS: reports.emissions_report(
                _to_single_partition(totals), summed=True
            ),
            TOP_TRIPS: reports.top_co2_trip(trips, least_co2=top_co2),
            MONTHLY_SERIES: reports.monthly_co2_series(totals, summed=True),
        },
        lineage,
    )
    return stored[FINDINGS]


def stage_summary(warehouse: Warehouse) -> DataFrame:
    """Return each fleet's row counts per stage and its key findings."""
    fleet_totals = (
        _to_single_partition(warehouse.read_current(CALENDAR_TOTALS))
        .groupBy("fleet")
        .agg(
            F.sum("trips").alias("transformed_rows"),
            F.sum("total_co2").alias("total_co2"),
            F.max("max_trip_co2").alias("max_trip_co2"),
        )
    )
    return (
        warehouse.read_current(CLEANING_AUDIT)
        .join(fleet_totals, "fleet", "left")
        .join(
            warehouse.read_current(FINDINGS).filter("dimension = 'hour'"),
            "fleet",
            "left",
        )
        .selectExpr(
            "fleet",
            "rows_before AS raw_rows",
            "rows_after AS clean_rows",
            "coalesce(transformed_rows, 0) AS transformed_rows",
            "total_co2",
            "max_trip_co2",
            "heaviest AS heaviest_hour",
            "lightest AS lightest_hour",
        )
    )


def _to_single_partition(calendar_totals: DataFrame) -> DataFrame:
    """Coalesce to one partition so that grouping needs no shuffle.

    The row count is bounded by the number of calendar periods, so a single task is enough.
    """
    return calendar_totals.coalesce(1)
