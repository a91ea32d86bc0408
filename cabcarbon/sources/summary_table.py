"""Small, incrementally updated tables, such as totals and rankings.

A Parquet path cannot be overwritten while it is being read, so each table is double-buffered: an
update reads one copy, writes the other, and only then commits a version marker. The last committed
state survives a failure at any point, and storage does not grow with the number of updates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.sources.files import Folder
from cabcarbon.sources.warehouse import Warehouse

_VERSION_FILE = "_version.json"


class SummaryTable:
    """A table with sequential versions starting at 0. Streams use their batch IDs as versions."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._spark = warehouse.spark
        self._folder = Folder(self._spark, warehouse.path(name))

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._versions(), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, defaulting to the latest. Only the last two versions are retained."""
        schemas = self._versions()
        version = max(schemas, default=0) if version is None else version
        if version not in schemas:
            raise FileNotFoundError(f"{self._folder.path} has no version {version}")
        reader = self._spark.read.schema(StructType.fromJson(schemas[version]))
        return reader.parquet(f"{self._folder.path}/{_slot_for_version(version)}")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write the next version or overwrite the latest, and return the stored data."""
        latest = self.latest_version()
        if version not in (latest, latest + 1):
            raise ValueError(
                f"{self._folder.path} is at version {latest}; cannot write {version}"
            )
        df.write.mode("overwrite").parquet(
            f"{self._folder.path}/{_slot_for_version(version)}"
        )
        marker = {"version": version, "schema": df.schema.jsonValue()}
        self._folder.write_json(f"{_slot_for_version(version)}/{_VERSION_FILE}", marker)
        return self.read(version)

    def fold(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], version: int
    ) -> DataFrame:
        """Apply ``combine`` to the union of the previous version and ``df``, and store the result.

        Retrying a version is idempotent because it starts from the same previous state.
        """
        if version > 0:
            df = self.read(version - 1).select(*df.columns).unionByName(df)
        return self.write(combine(df), version)

    def add(self, df: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
        """Upsert ``df`` by ``keys``, adding its non-key columns to the stored totals."""
        sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return self.fold(
            df, lambda union_df: union_df.groupBy(*keys).agg(*sum_exprs), version
        )

    def _versions(self) -> dict[int, Any]:
        """Return the schema of each committed version."""
        marker_paths = (
            f"{_slot_for_version(parity)}/{_VERSION_FILE}" for parity in (0, 1)
        )
        markers = [
            self._folder.read_json(path)
            for path in marker_paths
            if self._folder.has(path)
        ]
        return {marker["version"]: marker["schema"] for marker in markers}


def _slot_for_version(version: int) -> str:
    return f"copy_{version % 2}"
