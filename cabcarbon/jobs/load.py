"""Load monthly trip files and the emission factor lookup table into a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.layout import infer_fleet_schema
from cabcarbon.quality.profiles import distance_profile
from cabcarbon.schema import Fleet, merge_schemas
from cabcarbon.session import tune_partitions_by_rows, run_concurrently
from cabcarbon.sources.factor_csv import scan_factor_csv
from cabcarbon.sources.monthly_files import (
    TripFile,
    fleet_folder,
    group_file_names_by_fleet,
    list_physical_files,
    require_files,
    scan_physical_files,
)
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import FACTORS, Table, Warehouse

log = logging.getLogger(__name__)

LOAD_REPORT = Table("load_report")
REJECTED_FACTOR_LINES = Table("rejected_factor_lines")

# One year of files for both fleets: enough to saturate a cluster, but cheap to retry on failure.
FILES_PER_LOAD = 24
_MAX_CONCURRENT_LOADS = 4


def ingest_files(
    table: RawTable,
    landing_dir: str,
    files: Sequence[TripFile],
    files_per_load: int = FILES_PER_LOAD,
) -> list[TripFile]:
    """Ingest the files that are not yet in the table, and return them.

    Rows are not shuffled, modified or dropped. Progress is committed every ``files_per_load``
    files, so an interrupted run can resume. A fleet's first file determines its schema. Part files
    already ingested by a stream are skipped, and late-arriving rows from other physical files are
    preserved.
    """
    loaded_files = table.whole_files()
    pending = [file for file in dict.fromkeys(files) if file.key not in loaded_files]
    require_files(table.spark, landing_dir, pending)
    log.info("%d of %d files are still to be loaded", len(pending), len(files))
    layouts = _resolve_layouts(table, landing_dir, pending)

    def ingest_batch(start: int) -> None:
        batch = [
            TripFile(layouts[fleet], name)
            for fleet, name in pending[start:][:files_per_load]
        ]
        parts = list_physical_files(table.spark, landing_dir, batch)
        new_keys = table.not_ingested(part.key for part in parts)
        raw = scan_physical_files(
            table.spark, landing_dir, [part for part in parts if part.key in new_keys]
        )
        file_keys = [file.key for file in batch]
        fleets = [file.fleet for file in batch]
        table.append(
            raw,
            new_keys,
            file_keys,
            fleets,
            late_apart=not tune_partitions_by_rows(raw),
        )
        log.info("loaded %s to %s", batch[0].name, batch[-1].name)

    loads = (
        partial(ingest_batch, start) for start in range(0, len(pending), files_per_load)
    )
    run_concurrently(table.spark, *loads, at_once=_MAX_CONCURRENT_LOADS)
    return pending


def _resolve_layouts(
    table: RawTable, landing_dir: str, files: Sequence[TripFile]
) -> dict[Fleet, Fleet]:
    """Map each fleet to its stored schema, or to one inferred from its first file if it is new."""
    layouts, schema = {}, table.schema()
    for fleet, names in group_file_names_by_fleet(files).items():
        if fleet.name in table.fleets():
            layouts[fleet] = table.layout(fleet)
        else:
            part = list_physical_files(
                table.spark, landing_dir, [TripFile(fleet, names[0])]
            )[0]
            (file_schema,) = fleet_folder(
                table.spark, landing_dir, fleet
            ).parquet_layouts([part.name])
            layouts[fleet] = infer_fleet_schema(fleet, file_schema, schema)
            schema = merge_schemas(schema, layouts[fleet].extras)
    return layouts


def read_valid_factors(
    warehouse: Warehouse, factor_csv: str, by_header: bool = False
) -> DataFrame:
    """Return the valid CSV records, and store the rejected lines with their rejection reasons."""
    factors, rejected = scan_factor_csv(warehouse.spark, factor_csv, by_header)
    num_rejected = warehouse.replace(REJECTED_FACTOR_LINES, rejected).count()
    if num_rejected:
        log.warning(
            "%d lines of %s are in %s",
            num_rejected,
            factor_csv,
            REJECTED_FACTOR_LINES.name,
        )
    return factors


def refresh_emission_factors(
    warehouse: Warehouse, factor_csv: str, by_header: bool = False
) -> DataFrame:
    """Overwrite the emission factor table with the valid records of a CSV file, and return it."""
    return warehouse.replace(
        FACTORS, read_valid_factors(warehouse, factor_csv, by_header)
    )


def load_trips(
    warehouse: Warehouse,
    landing_dir: str,
    files: Sequence[TripFile],
    factors: DataFrame,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Ingest new files, overwrite the emission factors, and write and return a raw data profile."""
    table = RawTable(warehouse)
    ingest_files(table, landing_dir, files, files_per_load)
    factor_count = F.lit(warehouse.replace(FACTORS, factors).count()).cast("bigint")
    report = distance_profile(table.read()).withColumn("factor_rows", factor_count)
    return warehouse.replace(
        LOAD_REPORT, report, table.origin() | warehouse.origin(FACTORS)
    )
