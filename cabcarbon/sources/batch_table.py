"""An append-only table for streaming output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabcarbon.sources.files import Folder
from cabcarbon.sources.warehouse import Table, Warehouse


class BatchTable:
    """A table partitioned by micro-batch ID, which makes replaying a batch idempotent."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._spark = warehouse.spark
        self._table = table
        self._path = warehouse.path(table.name)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.writer(df, "overwrite").parquet(
            f"{self._path}/batch_id={batch_id:d}"
        )

    def read(self) -> DataFrame:
        folder = Folder(self._spark, self._path)
        schema = self._table.schema
        return folder.read_parquet(folder.names(), schema).select(*schema.names)
