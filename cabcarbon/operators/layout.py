"""Normalize the schemas of different fleets and years to a common schema."""

from __future__ import annotations

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from cabcarbon.functions.calendar import utc_wall_clock
from cabcarbon.functions.columns import quoted
from cabcarbon.functions.rules import METER_COLUMNS
from cabcarbon.operators.increments import MONTH_KEY
from cabcarbon.schema import (
    RAW_SCHEMA,
    TIMESTAMP,
    TRANSFORMED_SCHEMA,
    TRIP_COLUMNS,
    Fleet,
    merge_schemas,
)

ColumnMatchMode = Literal["position", "name"]

# The stored tables use these names, so extra columns in a source file must not.
_RESERVED_COLUMNS = {
    *TRANSFORMED_SCHEMA.names,
    "co2_grams_per_mile",
    "merged_from",
    "write_id",
    MONTH_KEY,
}


class SchemaMismatchError(ValueError):
    """Raised when a batch's columns cannot be mapped to the target table's schema."""


def infer_fleet_schema(
    fleet: Fleet, file_schema: StructType, table_schema: StructType = RAW_SCHEMA
) -> Fleet:
    """Return the fleet with the schema inferred from its first file, which later files must match.

    Known columns are matched ignoring case and underscores, and take their type from
    ``table_schema``; other columns keep their source name and type. If the file differs from the
    declared schema only in some column names, the declared schema is used.
    """

    def normalize(name: str) -> str:
        return name.lower().replace("_", "")

    source_names = {
        name: fleet.time_columns.get(name, name) for name in TRIP_COLUMNS[1:]
    }
    name_map = {
        normalize(source_name): name for name, source_name in source_names.items()
    }
    columns = [
        name_map.get(normalize(name), name)
        for name in file_schema.names
        if name != "source_file"
    ]
    if missing := [source_names[name] for name in METER_COLUMNS if name not in columns]:
        raise SchemaMismatchError(
            f"the first {fleet.name} file lacks the column {', '.join(missing)}"
        )
    for name in columns:
        if columns.count(name) > 1 or (
            name not in source_names and name.lower() in _RESERVED_COLUMNS
        ):
            raise SchemaMismatchError(
                f"the first {fleet.name} file cannot have a further column {name}"
            )
    is_reordered = any(
        name != expected and name in source_names
        for name, expected in zip(columns, fleet.columns)
    )
    if not is_reordered and len(columns) == len(fleet.columns):
        return fleet
    return fleet.with_columns(columns, merge_schemas(table_schema, file_schema))


def normalize_fleet(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Map a fleet's rows to the raw trip schema, adding ``fleet`` and nulls for missing columns."""
    source_exprs = {name: fleet.time_columns.get(name, name) for name in fleet.columns}
    source_exprs |= {"source_file": "source_file", "fleet": f"'{fleet.name}'"}

    def get_source_expr(field: StructField) -> str:
        return source_exprs.get(
            field.name, f"CAST(NULL AS {field.dataType.simpleString()})"
        )

    common_exprs = (f"{get_source_expr(field)} AS {field.name}" for field in RAW_SCHEMA)
    return trips.selectExpr(
        *common_exprs, *(quoted(field.name) for field in fleet.extras)
    )


def to_fleet_schema(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Filter to one fleet, drop the trip columns it lacks and restore its source column names."""
    unused_columns = set(TRIP_COLUMNS) - set(fleet.columns)
    fleet_trips = trips.filter(F.col("fleet") == fleet.name)
    return fleet_trips.drop(*unused_columns).withColumnsRenamed(fleet.time_columns)


def union_trips(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(
    batch: DataFrame, schema: StructType, by: ColumnMatchMode = "position"
) -> DataFrame:
    """Rename and cast a batch's columns to match ``schema``.

    Publishers change column names and types over the years but keep their order, so columns are
    matched by position by default. Casts from fractional to integral types round half to even.
    A value that cannot be cast fails the job rather than becoming null.
    """
    if len(batch.columns) != len(schema):
        raise SchemaMismatchError(
            f"expected {len(schema)} columns, found {len(batch.columns)}"
        )
    if by == "name":
        missing = {name.lower() for name in schema.names} - {
            name.lower() for name in batch.columns
        }
        if missing:
            raise SchemaMismatchError(f"missing columns: {', '.join(sorted(missing))}")
        batch = batch.select(*map(quoted, schema.names))
    if all(
        source.dataType == target.dataType
        for source, target in zip(batch.schema, schema)
    ):
        return batch.toDF(*schema.names)
    columns = [
        _cast_or_raise(source.dataType, target)
        for source, target in zip(batch.schema, schema)
    ]
    return batch.toDF(*schema.names).select(*columns)


def _cast_or_raise(source_type: DataType, target: StructField) -> Column:
    value = F.col(quoted(target.name))
    if source_type == target.dataType:
        return value
    if isinstance(source_type, TimestampType) and target.dataType == TIMESTAMP:
        return utc_wall_clock(value).alias(target.name)
    needs_rounding = isinstance(source_type, FractionalType) and isinstance(
        target.dataType, IntegralType
    )
    converted = (F.bround(value) if needs_rounding else value).try_cast(target.dataType)
    error_message = F.concat(
        value.cast("string"), F.lit(f" does not fit column {target.name}")
    )
    cast_error = F.when(value.isNotNull(), F.raise_error(error_message))
    return F.coalesce(converted, cast_error).alias(target.name)
