"""Lossless CSV exports for consumers outside the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cabcarbon.sources.warehouse import Table, Warehouse

# RFC 4180 quoting in UTF-8, with a header. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Overwrite the export. Nulls are written as empty fields and empty strings as ``""``."""
    table.writer(df, "overwrite").options(**_CSV_OPTIONS).csv(
        warehouse.path(table.name)
    )


def read_csv(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read an export with its declared schema, failing on malformed records."""
    # nullValue defaults to the empty string; use a sentinel so empty strings are not read as null.
    null_sentinel = uuid.uuid4().hex
    return (
        warehouse.spark.read.schema(table.schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=null_sentinel
        )
        .csv(warehouse.path(table.name))
        .select(*table.schema.names)
    )
