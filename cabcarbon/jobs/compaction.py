"""Compact the small files left by repeated warehouse writes. This module never deletes files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.schema import STRING, build_schema
from cabcarbon.session import checkpoint_dataframe, create_small_dataframe
from cabcarbon.sources.files import Folder
from cabcarbon.sources.raw_table import FileKey, RawTable, collect_file_keys
from cabcarbon.sources.warehouse import Table, Warehouse

COMPACTION_REPORT = Table("compaction_report")
EXPIRABLE_FOLDERS = Table(
    "expirable_folders", build_schema({"table_name": STRING, "folder": STRING})
)

SMALL_FILE_BYTES = 32 * 1024 * 1024


def compact_raw_trips(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact each monthly file stored as several small data files, and list expirable folders.

    Returns ``files_before`` and ``files_after`` for every monthly file. Row contents, ingestion
    state and downstream stages are unchanged, and a second run rewrites nothing.
    """
    table = RawTable(warehouse)
    before = checkpoint_dataframe(
        _count_data_files(table, "files_before", small_file_bytes)
    )
    if (
        fragmented := collect_file_keys(before.filter("small_files > 1"))
        - table.compacted_files()
    ):
        table.compact(fragmented)
    after = _count_data_files(table, "files_after", small_file_bytes)
    report = before.join(after, list(FileKey._fields)).drop("small_files")
    report = warehouse.replace(COMPACTION_REPORT, report)
    list_expirable_folders(warehouse)
    return report


def list_expirable_folders(warehouse: Warehouse) -> DataFrame:
    """Write and return the list of folders containing only superseded rows or uncommitted writes.

    These folders are safe to delete once all jobs that are already reading have finished.
    """
    folders = [
        (table.name, folder)
        for table in warehouse.tables()
        for folder in _unused_folders(warehouse, table)
    ]
    folders_df = create_small_dataframe(
        warehouse.spark, folders, EXPIRABLE_FOLDERS.schema
    )
    return warehouse.replace(EXPIRABLE_FOLDERS, folders_df)


def _count_data_files(
    table: RawTable, count_col: str, small_file_bytes: int
) -> DataFrame:
    """Count the total and small data files per monthly file, without reading any data columns."""
    files = table.read().select(
        *FileKey._fields, "_metadata.file_path", "_metadata.file_size"
    )
    num_small = F.count_if(F.col("file_size") < small_file_bytes).alias("small_files")
    return (
        files.distinct()
        .groupBy(*FileKey._fields)
        .agg(F.count("*").alias(count_col), num_small)
    )


def _unused_folders(warehouse: Warehouse, table: Table) -> list[str]:
    """Return a table's outermost folders that are neither live nor ancestors of a live folder."""
    root = Folder(warehouse.spark, warehouse.path(table.name))
    live = set(warehouse.journal(table).last()["folders"])
    ancestors = {
        name.rsplit("/", i)[0] for name in live for i in range(1, name.count("/") + 1)
    }
    unused, current_level, used = [], root.names(), live | ancestors
    while current_level:
        unused += [f"{root.path}/{name}" for name in current_level if name not in used]
        current_level = root.inside(
            [name for name in current_level if name in ancestors]
        )
    return unused
