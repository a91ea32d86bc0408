"""Running totals that are too large to rewrite in full, such as streaming window aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.increments import day_key
from cabcarbon.sources.files import Folder
from cabcarbon.sources.warehouse import Table, Warehouse


class DailyTotalsTable:
    """Running totals partitioned by day. Updates read and rewrite only the affected partitions."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._table = Table(name, partition_by=("day",))

    def read(self) -> DataFrame:
        return self._warehouse.read(self._table)

    def add(
        self, df: DataFrame, keys: Sequence[str], time_col: str, batch_id: int
    ) -> None:
        """Add the non-key columns of ``df`` to the running totals for each key.

        ``keys`` must include ``time_col``. A committed batch is never applied twice.
        """
        journal = self._warehouse.journal(self._table)
        record = journal.last() or {
            "folders": [],
            "inputs": {},
            "settings": {},
            "version": -1,
        }
        if batch_id == record["version"]:
            return
        if batch_id < record["version"]:
            raise ValueError(
                f"{self._table.name} is at batch {record['version']}, not {batch_id}"
            )
        day_partitions = {
            f"day={day}" for (day,) in df.select(day_key(time_col)).distinct().collect()
        }
        affected_folders = {
            name
            for name in record["folders"]
            if name.partition("/")[2] in day_partitions
        }
        table_folder = Folder(
            self._warehouse.spark, self._warehouse.path(self._table.name)
        )
        totals_df = (
            table_folder.read_parquet(sorted(affected_folders), df.schema)
            .select(*df.columns)
            .unionByName(df)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in df.columns if name not in keys))
        )
        rebalanced_df = totals_df.withColumn("day", day_key(time_col)).hint(
            "rebalance", "day"
        )
        new_folders = table_folder.inside(
            [self._warehouse.write_folder(self._table, rebalanced_df)]
        )
        active_folders = sorted(set(record["folders"]) - affected_folders) + new_folders
        schema = totals_df.schema.jsonValue()
        journal.append(
            record | {"folders": active_folders, "schema": schema, "version": batch_id}
        )
