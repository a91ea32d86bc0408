"""Expose warehouse tables as temporary SQL views over their files, without copying data."""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cabcarbon.sources.warehouse import Warehouse

# Session config key that tracks the views registered by the previous call.
_REGISTERED_VIEWS_KEY = "spark.cabcarbon.views"

# View names are session-scoped, so queries on different warehouses must be resolved one at a time.
_VIEW_REGISTRATION_LOCK = threading.Lock()


def register_views(warehouse: Warehouse) -> list[str]:
    """Register a temporary view for each up-to-date table and return the names of stale tables.

    Each view is pinned to the table version at call time. Views from earlier calls are dropped.
    """
    spark = warehouse.spark
    tables = warehouse.tables()
    current_tables = [table for table in tables if warehouse.is_current(table)]
    for view_name in spark.conf.get(_REGISTERED_VIEWS_KEY, "").split():
        spark.catalog.dropTempView(view_name)
    spark.conf.set(
        _REGISTERED_VIEWS_KEY, " ".join(table.name for table in current_tables)
    )
    for table in current_tables:
        warehouse.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in tables if table not in current_tables]


def query_stages(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run SQL against the latest table versions. Referencing a missing or stale table fails."""
    with _VIEW_REGISTRATION_LOCK:
        stale_tables = register_views(warehouse)
        try:
            return warehouse.spark.sql(sql)
        except AnalysisException as error:
            if stale_tables:
                error.add_note(
                    f"Out of date, and therefore not offered: {', '.join(stale_tables)}"
                )
            raise
