"""Validate a micro-batch's trip files against their fleet's schema and read them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.operators.layout import normalize_fleet, union_trips
from cabcarbon.schema import FLEETS, RAW_SCHEMA, STRING, Fleet, build_schema
from cabcarbon.session import create_small_dataframe
from cabcarbon.sources.batch_table import BatchTable
from cabcarbon.sources.monthly_files import (
    TripFile,
    fleet_folder,
    group_file_names_by_fleet,
    scanned_file_name,
)
from cabcarbon.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_REJECTED_FILE_SCHEMA = build_schema(
    {"fleet": STRING, "file": STRING, "reason": STRING}
)


def get_rejected_files_table(warehouse: Warehouse, stream_name: str) -> BatchTable:
    """Return the table of a stream's rejected files and reasons. A batch load can ingest them."""
    return BatchTable(
        warehouse, Table(f"{stream_name}_refused_files", _REJECTED_FILE_SCHEMA)
    )


def collect_trip_files(
    batch_df: DataFrame, landing: str, fleets: Sequence[Fleet] = FLEETS
) -> list[TripFile]:
    """Collect a ``read_file_stream`` batch, at most ``max_files_per_batch`` files per fleet."""
    rows, files = batch_df.collect(), []
    for fleet in fleets:
        paths = [row.path for row in rows if row.fleet == fleet.name]
        names = fleet_folder(batch_df.sparkSession, landing, fleet).relative(paths)
        files += [TripFile(fleet, name) for name in names]
    return files


def validate_file_schemas(
    warehouse: Warehouse,
    landing: str,
    files: Sequence[TripFile],
    stream_name: str,
    batch_id: int,
) -> list[TripFile]:
    """Return files matching their fleet's schema and record the rest in the rejected files table.

    Without this check, Spark would read a renamed column as null.
    """
    spark = warehouse.spark
    valid_files = []
    rejections = []
    for fleet, names in group_file_names_by_fleet(files).items():
        for schema, file_group in (
            fleet_folder(spark, landing, fleet).parquet_layouts(names).items()
        ):
            if reason := _describe_schema_mismatch(schema, fleet):
                rejections += [(fleet.name, name, reason) for name in file_group]
                log.warning(
                    "stream %s refuses %s: %s",
                    stream_name,
                    ", ".join(file_group),
                    reason,
                )
            else:
                valid_files += [TripFile(fleet, name) for name in file_group]
    if rejections:
        get_rejected_files_table(warehouse, stream_name).append(
            create_small_dataframe(spark, rejections, _REJECTED_FILE_SCHEMA), batch_id
        )
    return valid_files


def read_files(
    spark: SparkSession, landing: str, files: Sequence[TripFile]
) -> DataFrame:
    """Read validated files as raw trips, matching columns to their fleet's schema by name.

    A file spanning several months identifies each row's monthly file in a ``source_file`` column.
    """
    fleet_dfs = []
    for fleet, names in group_file_names_by_fleet(files).items():
        folder = fleet_folder(spark, landing, fleet)
        df = folder.read_parquet(names, fleet.table_schema)
        source_file = F.coalesce("source_file", scanned_file_name(folder))
        fleet_dfs.append(
            normalize_fleet(df.withColumn("source_file", source_file), fleet)
        )
    return (
        union_trips(*fleet_dfs)
        if fleet_dfs
        else create_small_dataframe(spark, [], RAW_SCHEMA)
    )


def _describe_schema_mismatch(actual_schema: StructType, fleet: Fleet) -> str:
    def format_fields(schema: StructType) -> set[str]:
        return {
            f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
        }

    diffs = {
        "lacks": format_fields(fleet.file_schema) - format_fields(actual_schema),
        "has": format_fields(actual_schema) - format_fields(fleet.table_schema),
    }
    return "; ".join(
        f"{label} {', '.join(sorted(fields))}"
        for label, fields in diffs.items()
        if fields
    )
