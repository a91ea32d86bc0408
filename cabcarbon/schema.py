"""Fleet definitions, their source file schemas, and the common schema used by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Meters record wall-clock time, so timestamps have no time zone and ignore the session time zone.
TIMESTAMP = TimestampNTZType()
DATE = DateType()
STRING = StringType()
INTEGER = LongType()
DOUBLE = DoubleType()

# The join key into the emission factor lookup is the fleet name followed by this suffix.
VEHICLE_TYPE_SUFFIX = "_taxi"

_TRIP_TYPES = {
    "fleet": STRING,
    "vendor_id": INTEGER,
    "pickup_ts": TIMESTAMP,
    "dropoff_ts": TIMESTAMP,
    "passenger_count": INTEGER,
    "trip_distance": DOUBLE,
    "rate_code": INTEGER,
    "store_and_fwd_flag": STRING,
    "pu_location_id": INTEGER,
    "do_location_id": INTEGER,
    "payment_type": INTEGER,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "congestion_surcharge": DOUBLE,
    "airport_fee": DOUBLE,
    "ehail_fee": DOUBLE,
    "trip_type": INTEGER,
}
_FEATURE_TYPES = {
    "trip_co2_kgs": DOUBLE,
    "avg_mph": DOUBLE,
    "hour_of_day": INTEGER,
    "day_of_week": INTEGER,
    "week_of_year": INTEGER,
    "month_of_year": INTEGER,
}
_FACTOR_TYPES = {
    "vehicle_type": STRING,
    "fuel_type": STRING,
    "mpg_city": INTEGER,
    "mpg_highway": INTEGER,
    "co2_grams_per_mile": INTEGER,
    "vehicle_year_avg": INTEGER,
}


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a mapping of names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(types)])


def merge_schemas(*schemas: Iterable[StructField]) -> StructType:
    """Merge schemas by column name, keeping the first type seen for each column."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for field in schema:
            types.setdefault(field.name, field.dataType)
    return build_schema(types)


TRIP_COLUMNS = tuple(_TRIP_TYPES)
ROUTE_KEYS = ("pu_location_id", "do_location_id")

TRIP_SCHEMA = build_schema(_TRIP_TYPES)
RAW_SCHEMA = build_schema({"source_file": STRING, **_TRIP_TYPES})
TRANSFORMED_SCHEMA = extend_schema(TRIP_SCHEMA, **_FEATURE_TYPES)
FACTOR_SCHEMA = build_schema(_FACTOR_TYPES)
EDITION_SCHEMA = build_schema({"valid_from": DATE, **_FACTOR_TYPES})
FEED_SCHEMA = build_schema(
    {
        "message_id": INTEGER,
        "received_at": TIMESTAMP,
        "fleet": STRING,
        "payload": STRING,
    }
)
ZONE_SCHEMA = build_schema(
    {
        "location_id": INTEGER,
        "borough": STRING,
        "zone_name": STRING,
        "service_zone": STRING,
    }
)


@dataclass(frozen=True)
class Fleet:
    """A fleet and the schema of its monthly files.

    ``columns`` lists the file's columns in file order, using their common schema names. Only the
    two timestamp columns are named differently in the file, where they start with ``time_prefix``.
    ``extras`` holds the fields that are not in the common schema.
    """

    name: str
    time_prefix: str
    columns: tuple[str, ...]
    extras: tuple[StructField, ...] = ()

    def with_columns(self, columns: Sequence[str], schema: StructType) -> Fleet:
        """Return a copy with the given columns. ``schema`` defines any not in the common schema."""
        extras = tuple(schema[name] for name in columns if name not in _TRIP_TYPES)
        return replace(self, columns=tuple(columns), extras=extras)

    @property
    def time_columns(self) -> dict[str, str]:
        """A mapping from the two common timestamp column names to their names in the file."""
        return {
            "pickup_ts": f"{self.time_prefix}_pickup_datetime",
            "dropoff_ts": f"{self.time_prefix}_dropoff_datetime",
        }

    @property
    def file_schema(self) -> StructType:
        """The schema of a single monthly file."""
        source_names = self.time_columns
        schema = merge_schemas(TRIP_SCHEMA, self.extras)
        return build_schema(
            {
                source_names.get(name, name): schema[name].dataType
                for name in self.columns
            }
        )

    @property
    def table_schema(self) -> StructType:
        """The schema of combined monthly files: ``source_file`` followed by ``file_schema``."""
        return StructType([StructField("source_file", STRING), *self.file_schema])


YELLOW = Fleet(
    name="yellow",
    time_prefix="tpep",
    columns=(
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "passenger_count",
        "trip_distance",
        "rate_code",
        "store_and_fwd_flag",
        "pu_location_id",
        "do_location_id",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        "airport_fee",
    ),
)
GREEN = Fleet(
    name="green",
    time_prefix="lpep",
    columns=(
        "vendor_id",
        "pickup_ts",
        "dropoff_ts",
        "store_and_fwd_flag",
        "rate_code",
        "pu_location_id",
        "do_location_id",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)
FLEETS = (YELLOW, GREEN)
FLEET_NAMES = tuple(fleet.name for fleet in FLEETS)
