"""Versioned Parquet tables under a single root directory.

Each write goes to a new subdirectory of the table and is then committed by appending a record to
the table's version log. The latest record lists the directories to read and their lineage. A failed
write therefore leaves the table unchanged, and readers keep the snapshot they started with.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cabcarbon.functions.columns import quoted
from cabcarbon.functions.file_names import file_matches_month
from cabcarbon.operators.increments import MONTH_KEY, month_key
from cabcarbon.operators.layout import ColumnMatchMode, conform_to_schema
from cabcarbon.schema import (
    DATE,
    FACTOR_SCHEMA,
    TRANSFORMED_SCHEMA,
    TRIP_SCHEMA,
    extend_schema,
    merge_schemas,
)
from cabcarbon.session import TASK_BYTES, run_concurrently, new_scratch_path
from cabcarbon.sources.files import Folder, Journal, new_folder

# The first two options are pinned because cluster defaults could retain old partitions or omit the
# _SUCCESS marker. Small Parquet pages let a scan skip to the rows of a given month.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Row groups cannot be split across tasks, so large ones would make every downstream stage spill.
PARQUET_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.block.size": str(TASK_BYTES // 2),
}

VERSION_LOG_DIR = "_versions"
VersionRecord = dict[str, Any]


class StaleTableError(RuntimeError):
    """Raised when a table's inputs have changed since it was built."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    If ``schema`` is set, only its columns are stored, unless ``open_ended`` allows extra columns.
    ``by_month`` sorts each file by a hidden ``MONTH_KEY`` column so scans can skip other months.
    ``late_apart`` scans the input twice: rows that match their source file's month are written
    unsorted, and only the remaining rows are sorted and written to separate data files.
    """

    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    by_month: bool = False
    open_ended: bool = False
    late_apart: bool = False

    def columns_of(self, df: DataFrame) -> DataFrame:
        """Select the columns that the table stores, in schema order."""
        if self.schema is None:
            return df
        column_names = dict.fromkeys(
            [*self.schema.names, *(df.columns if self.open_ended else [])]
        )
        return df.selectExpr(*map(quoted, column_names))

    def writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        """Return a writer for ``df`` configured with the table's storage layout."""
        df = self.columns_of(df)
        options = (
            _WRITE_OPTIONS
            | PARQUET_OPTIONS
            | (_SMALL_PAGE_OPTIONS if self.by_month else {})
        )
        if self.by_month:
            df = self._in_month_order(df.withColumn(MONTH_KEY, month_key("pickup_ts")))
        return df.write.mode(mode).options(**options).partitionBy(*self.partition_by)

    def _in_month_order(self, df: DataFrame) -> DataFrame:
        sort_columns = [*self.partition_by, MONTH_KEY]
        if not self.late_apart:
            return df.sortWithinPartitions(*sort_columns)
        is_on_time = file_matches_month(MONTH_KEY)
        return df.filter(is_on_time).union(
            df.filter(~is_on_time).sortWithinPartitions(*sort_columns)
        )


FACTORS = Table("emission_factors", FACTOR_SCHEMA, open_ended=True)
CLEAN_TRIPS = Table(
    "clean_trips", TRIP_SCHEMA, ("fleet",), by_month=True, open_ended=True
)
TRANSFORMED_TRIPS = Table(
    "transformed_trips", TRANSFORMED_SCHEMA, ("fleet",), open_ended=True
)


@dataclass(frozen=True)
class Lineage:
    """A table's input paths (tables or files) and build settings, such as the included fleets."""

    inputs: Sequence[str] = ()
    settings: Mapping[str, Any] = field(default_factory=dict)

    def __or__(self, other: Lineage) -> Lineage:
        return Lineage(
            [*self.inputs, *other.inputs], {**self.settings, **other.settings}
        )


EMPTY_LINEAGE = Lineage()


@dataclass(frozen=True)
class Warehouse:
    """A set of tables, one per subdirectory of ``root``. Other contents are left untouched."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return the warehouse at ``root``, defaulting to a new one in shared scratch storage."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        return self._inside(name)

    def journal(self, table: Table) -> Journal:
        return Journal(self.spark, f"{self.path(table.name)}/{VERSION_LOG_DIR}")

    def origin(self, *tables: Table) -> Lineage:
        """Return the lineage of data derived from the given tables."""
        return Lineage([self.path(table.name) for table in tables])

    def tables(self) -> list[Table]:
        """List the tables that have a version log, with only their names populated."""
        names = filter(str.isidentifier, Folder(self.spark, self.root).names())
        return [Table(name) for name in names if self.has(Table(name))]

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed version. Partial writes do not count."""
        return len(self.journal(table)) > 0

    def is_current(self, table: Table, lineage: Lineage = EMPTY_LINEAGE) -> bool:
        """Return whether the table was built from ``lineage`` and its inputs are unchanged."""
        record = self.journal(table).last()
        return (
            record is not None
            and self._input_names(table, lineage) <= record["inputs"].keys()
            and all(
                record["settings"].get(key) == value
                for key, value in lineage.settings.items()
            )
            and all(
                self._version(name) == version
                for name, version in record["inputs"].items()
            )
        )

    def read(self, table: Table, month_filter: Column | None = None) -> DataFrame:
        """Read the latest commit. ``month_filter`` comes from ``increments.in_trip_months``."""
        return self._scan(table, self._last_record(table), month_filter)

    def read_current(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``StaleTableError`` if the table is stale."""
        df = self.read(table)
        if not self.is_current(table):
            raise StaleTableError(
                f"{self.path(table.name)} is out of date and must be rebuilt"
            )
        return df

    def folders(self, table: Table) -> list[str]:
        """Return the latest version's data directories, for use with any Parquet reader."""
        return [
            f"{self.path(table.name)}/{name}"
            for name in self._last_record(table)["folders"]
        ]

    def create(
        self, table: Table, df: DataFrame, lineage: Lineage = EMPTY_LINEAGE
    ) -> DataFrame:
        """Write a new table and read it back. Fails if a committed version already exists."""
        if self.has(table):
            raise FileExistsError(f"{self.root} already has a table {table.name}")
        return self.replace(table, df, lineage)

    def create_if_absent(
        self, table: Table, df: DataFrame, lineage: Lineage = EMPTY_LINEAGE
    ) -> DataFrame:
        """Reuse the table if it is current for ``lineage``; otherwise compute and write ``df``."""
        if self.is_current(table, lineage):
            return self.read(table)
        return self.replace(table, df, lineage)

    def replace(
        self, table: Table, df: DataFrame, lineage: Lineage = EMPTY_LINEAGE
    ) -> DataFrame:
        """Write a new version alongside the old one, commit it, and read it back."""
        base_record = {"folders": [], "schema": table.columns_of(df).schema.jsonValue()}
        return self._write(table, df, base_record | self._trace(table, lineage))

    def replace_all(
        self, tables: Mapping[Table, DataFrame], lineage: Lineage = EMPTY_LINEAGE
    ) -> dict[Table, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [
            partial(self.replace, table, df, lineage) for table, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(
        self, table: Table, df: DataFrame, by: ColumnMatchMode = "position"
    ) -> DataFrame:
        """Conform ``df`` to an existing table's schema and append it without deduplicating."""
        record = self._last_record(table)
        return self._write(
            table, conform_to_schema(df, _resolve_schema(table, record), by), record
        )

    def write_folder(self, table: Table, df: DataFrame) -> str:
        """Stage ``df`` in a new data directory, not yet visible to readers, and return its name."""
        with new_folder(self.spark, f"{self.path(table.name)}/write_id=") as path:
            table.writer(df, "errorifexists").parquet(path)
        return path.rpartition("/")[2]

    def _write(self, table: Table, df: DataFrame, record: VersionRecord) -> DataFrame:
        folders = [*record["folders"], self.write_folder(table, df)]
        record = {**record, "folders": folders, "version": uuid.uuid4().hex}
        self.journal(table).append(record)
        return self._scan(table, record)

    def _scan(
        self, table: Table, record: VersionRecord, month_filter: Column | None = None
    ) -> DataFrame:
        schema = _resolve_schema(table, record)
        folder = Folder(self.spark, self.path(table.name))
        if month_filter is None:
            df = folder.read_parquet(record["folders"], schema)
        else:
            physical_schema = extend_schema(schema, **{MONTH_KEY: DATE})
            df = folder.read_parquet(record["folders"], physical_schema).filter(
                month_filter
            )
        return df.selectExpr(*map(quoted, schema.names))

    def _last_record(self, table: Table) -> VersionRecord:
        record = self.journal(table).last()
        if record is None:
            raise FileNotFoundError(f"{self.root} has no finished table {table.name}")
        return record

    def _trace(self, table: Table, lineage: Lineage) -> VersionRecord:
        """Collect the versions and settings of all direct and transitive inputs."""
        inputs, settings = {}, {}
        for name in sorted(self._input_names(table, lineage)):
            if name.isidentifier() and (record := self.journal(Table(name)).last()):
                inputs = inputs | record["inputs"]
                settings = settings | record["settings"]
            inputs.setdefault(name, self._version(name))
        return {"inputs": inputs, "settings": {**settings, **lineage.settings}}

    def _input_names(self, table: Table, lineage: Lineage) -> set[str]:
        """Return the input paths, relative if directly under the root so the warehouse can move."""
        basenames = {path: path.rpartition("/")[2] for path in lineage.inputs}
        inputs = {
            name if path == self._inside(name) else path
            for path, name in basenames.items()
        }
        return inputs - {table.name}

    def _version(self, name: str) -> str | None:
        path = name if "/" in name else self._inside(name)
        may_be_table = path.rpartition("/")[2].isidentifier()
        record = (
            may_be_table and Journal(self.spark, f"{path}/{VERSION_LOG_DIR}").last()
        )
        return record["version"] if record else Folder(self.spark, path).fingerprint()

    def _inside(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _resolve_schema(table: Table, record: VersionRecord) -> StructType:
    """Merge the recorded schema with any additional columns that ``table`` declares."""
    return merge_schemas(
        StructType.fromJson(record["schema"]), table.schema or StructType()
    )
