"""The raw trips table, which is the only table that cannot be rebuilt from the others.

Each write creates one folder per monthly file:
``raw_trips/write_id=<id>/fleet=<fleet>/source_file=<file>``. The latest journal record lists the
active folders, so a delivery can replace some files without touching the rest. Stored rows are
never deleted or overwritten.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.functions.columns import sum_or_zero, text_in
from cabcarbon.operators.layout import SchemaMismatchError
from cabcarbon.schema import RAW_SCHEMA, Fleet, merge_schemas
from cabcarbon.session import enable_concurrent_writers
from cabcarbon.sources.files import Folder, reads_large_files
from cabcarbon.sources.warehouse import Lineage, VersionRecord, Table, Warehouse


class FileKey(NamedTuple):
    """Identifies a monthly file in the raw table, or a physical file under a landing folder."""

    fleet: str
    source_file: str


RAW_TRIPS = Table(
    "raw_trips", RAW_SCHEMA, FileKey._fields, by_month=True, open_ended=True
)

# A write may produce one data file per monthly file, plus one extra file per this many rows.
_ROWS_PER_EXTRA_FILE = 10_000

_EMPTY_STATE = {
    "schema": RAW_SCHEMA.jsonValue(),
    "folders": [],
    "inputs": {},
    "settings": {},
    "layouts": {},
    "whole_files": [],
    "ingested": [],
    "compacted": [],
}


def collect_file_keys(raw_df: DataFrame) -> set[FileKey]:
    """Collect the distinct file keys: one per fleet and month, regardless of data volume."""
    return {
        FileKey(*row) for row in raw_df.select(*FileKey._fields).distinct().collect()
    }


def in_files(files: Iterable[FileKey]) -> Column:
    """Return a predicate for trips from ``files``. It prunes partitions of the stored table."""
    return text_in("concat_ws('/', fleet, source_file)", map("/".join, files))


def rebalance_by_file_if_needed(raw_df: DataFrame) -> DataFrame:
    """Rebalance by source file if writing as is would produce too many small files.

    One pass over the file key columns counts the output files under the current partitioning.
    """
    keys = _get_file_key_columns(raw_df)
    partition_counts_df = raw_df.groupBy(
        *keys, F.spark_partition_id().alias("task")
    ).count()
    stats_df = partition_counts_df.agg(
        F.count("*") - F.count_distinct(F.struct(*keys)), sum_or_zero("count")
    )
    extra_file_count, row_count = stats_df.first()
    return (
        rebalance_by_file(raw_df)
        if extra_file_count * _ROWS_PER_EXTRA_FILE > row_count
        else raw_df
    )


def rebalance_by_file(raw_df: DataFrame) -> DataFrame:
    """Rebalance rows by source file, splitting large files evenly across tasks."""
    return raw_df.hint("rebalance", *_get_file_key_columns(raw_df))


class RawTable:
    """A warehouse's raw trips table. Supports concurrent readers and a single writer job."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._journal = warehouse.journal(RAW_TRIPS)
        self._appending = threading.Lock()

    def exists(self) -> bool:
        return len(self._journal) > 0

    def read(self, month_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the current trips that is unaffected by later writes."""
        return self._warehouse.read(RAW_TRIPS, month_filter)

    def schema(self) -> StructType:
        return StructType.fromJson(self._state()["schema"])

    def fleets(self) -> list[str]:
        """Return the names of all loaded fleets, including those with no rows."""
        return sorted(self._state()["layouts"])

    def origin(self) -> Lineage:
        """Return the lineage for data derived from the full raw table."""
        return self._warehouse.origin(RAW_TRIPS) | Lineage(
            settings={"fleets": self.fleets()}
        )

    def layout(self, fleet: Fleet) -> Fleet:
        """Return the fleet with its first file's columns, falling back to its declared columns."""
        columns = self._state()["layouts"].get(fleet.name)
        return fleet.with_columns(columns, self.schema()) if columns else fleet

    def whole_files(self) -> set[FileKey]:
        """Return the fully loaded files, including empty ones."""
        return _keys(self._state()["whole_files"])

    def not_ingested(self, physical_files: Iterable[FileKey]) -> set[FileKey]:
        """Return the files neither ingested by a load or stream nor superseded by a reissue."""
        ingested = _keys(self._state()["ingested"])
        return {
            file
            for file in physical_files
            if file not in ingested
            and (file.fleet, file.source_file.partition("/")[0]) not in ingested
        }

    def compacted_files(self) -> set[FileKey]:
        """Return the files that have had no appends since they were compacted."""
        state = self._state()
        uncompacted_files = map(
            _parse_file_key, set(state["folders"]) - set(state["compacted"])
        )
        return set(map(_parse_file_key, state["compacted"])) - set(uncompacted_files)

    def append(
        self,
        raw_df: DataFrame,
        physical_files: Iterable[FileKey] = (),
        completed_files: Iterable[FileKey] = (),
        fleets: Sequence[Fleet] = (),
        late_apart: bool = False,
    ) -> None:
        """Append rows, recording the physical files ingested and the monthly files completed.

        ``fleets`` sets the columns of any fleet loaded for the first time. Multiple threads in one
        job may append concurrently. With ``late_apart``, or when reading large files, only trips
        outside their source file's month are sorted.
        """
        extra_schemas = [fleet.extras for fleet in fleets]
        late_apart = late_apart or reads_large_files(raw_df)
        new_folders = self._write(
            raw_df, merge_schemas(self.schema(), *extra_schemas), late_apart
        )
        with self._appending:
            state = self._noting(physical_files, completed_files)
            state["schema"] = merge_schemas(
                StructType.fromJson(state["schema"]), *extra_schemas
            ).jsonValue()
            state["layouts"] = {fleet.name: fleet.columns for fleet in fleets} | state[
                "layouts"
            ]
            self._record(_replace_files_in_state(state, new_folders, replaced=()))

    def store_files(self, raw_df: DataFrame, files: Iterable[FileKey]) -> None:
        """Store ``raw_df`` as the complete contents of ``files``, replacing any existing rows."""
        files = set(files)
        new_folders = self._write(raw_df, self.schema(), reads_large_files(raw_df))
        self._record(
            _replace_files_in_state(self._noting(files, files), new_folders, files)
        )

    def rewrite(self, raw_df: DataFrame, files: Iterable[FileKey]) -> None:
        """Atomically replace the rows of ``files`` with ``raw_df``."""
        new_folders = self._write(raw_df, self.schema())
        self._record(_replace_files_in_state(self._state(), new_folders, files))

    def compact(self, files: set[FileKey]) -> None:
        """Compact the files, keeping the version so that downstream stages do not become stale."""
        rebalanced_df = rebalance_by_file(self.read().filter(in_files(files)))
        new_folders = self._write(rebalanced_df, self.schema())
        old_state = self._state()
        new_state = _replace_files_in_state(old_state, new_folders, files)
        compacted_folders = sorted(
            {*old_state["compacted"], *new_folders}.intersection(new_state["folders"])
        )
        self._record(
            new_state
            | {"compacted": compacted_folders, "version": old_state["version"]}
        )

    def _state(self) -> VersionRecord:
        return self._journal.last() or dict(_EMPTY_STATE)

    def _noting(
        self, physical_files: Iterable[FileKey], completed_files: Iterable[FileKey]
    ) -> VersionRecord:
        state = self._state()
        return state | {
            "ingested": sorted(_keys(state["ingested"]).union(physical_files)),
            "whole_files": sorted(_keys(state["whole_files"]).union(completed_files)),
        }

    def _write(
        self, raw_df: DataFrame, schema: StructType, late_apart: bool = False
    ) -> list[str]:
        """Write the rows without committing them, and return one folder per source file."""
        if unknown_columns := set(raw_df.columns) - set(schema.names):
            raise SchemaMismatchError(
                f"the raw trips have no column {', '.join(sorted(unknown_columns))}"
            )
        folder = Folder(self.spark, self._warehouse.path(RAW_TRIPS.name))
        if late_apart:
            enable_concurrent_writers(self.spark)
        table = replace(RAW_TRIPS, late_apart=late_apart)
        return folder.inside(
            folder.inside([self._warehouse.write_folder(table, raw_df)])
        )

    def _record(self, state: VersionRecord) -> None:
        """Commit a write atomically by appending the new state to the journal."""
        self._journal.append(state)


def _replace_files_in_state(
    state: VersionRecord, new_folders: list[str], replaced: Iterable[FileKey]
) -> VersionRecord:
    """Return the next state, with ``new_folders`` in place of the replaced files' folders."""
    replaced = set(replaced)
    retained_folders = [
        folder for folder in state["folders"] if _parse_file_key(folder) not in replaced
    ]
    columns_by_fleet = {
        _parse_file_key(folder).fleet: None for folder in new_folders
    } | state["layouts"]
    return state | {
        "folders": retained_folders + new_folders,
        "layouts": columns_by_fleet,
        "version": uuid.uuid4().hex,
    }


def _get_file_key_columns(raw_df: DataFrame) -> list[str]:
    """Return the file key columns in ``raw_df``. Fleet-specific schemas have no ``fleet``."""
    return [name for name in FileKey._fields if name in raw_df.columns]


def _keys(pairs: Iterable[Sequence[str]]) -> set[FileKey]:
    return {FileKey(*pair) for pair in pairs}


def _parse_file_key(folder: str) -> FileKey:
    return FileKey(*(unquote(part.partition("=")[2]) for part in folder.split("/")[1:]))
