"""Read the input tables in a data directory and the trips at each pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabcarbon.operators.cleaning import clean_trips
from cabcarbon.operators.emissions import transform_trips
from cabcarbon.operators.layout import normalize_fleet, union_trips
from cabcarbon.schema import (
    EDITION_SCHEMA,
    FACTOR_SCHEMA,
    FEED_SCHEMA,
    FLEETS,
    ZONE_SCHEMA,
    Fleet,
)
from cabcarbon.session import tune_partitions_by_size
from cabcarbon.sources.files import Folder
from cabcarbon.sources.monthly_files import TripFile, scan_files
from cabcarbon.sources.raw_table import RawTable
from cabcarbon.sources.warehouse import (
    CLEAN_TRIPS,
    FACTORS,
    TRANSFORMED_TRIPS,
    Lineage,
    Warehouse,
)


class TripData:
    """A directory of input tables, each named ``<table>.parquet``.

    The directory may also be a warehouse root. Stages materialized there are read instead of
    recomputed, so deduplication runs once rather than once per analysis. A materialized stage is
    ignored if it is stale or was built from only a subset of the fleets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._stored = Warehouse(spark, folder)

    def raw(self) -> DataFrame:
        """Return the raw trips of all fleets in the common schema, including ``source_file``."""
        raw_table = RawTable(self._stored)
        ingested_dfs = [raw_table.read()] if raw_table.exists() else []
        return union_trips(
            *ingested_dfs, *map(self.fleet_trips, self._fleets_not_loaded(raw_table))
        )

    def clean(self) -> DataFrame:
        return (
            self._stored.read(CLEAN_TRIPS)
            if self.stores_clean()
            else clean_trips(self.raw())
        )

    def transformed(self) -> DataFrame:
        if self.stores_transformed():
            return self._stored.read(TRANSFORMED_TRIPS)
        return transform_trips(self.clean(), self.factors())

    def factors(self) -> DataFrame:
        """Return the current emission factor lookup table."""
        if self._stored.is_current(FACTORS):
            return self._stored.read(FACTORS)
        return self._table("vehicle_emissions", FACTOR_SCHEMA)

    def stores_clean(self) -> bool:
        warehouse, table = self._stored, CLEAN_TRIPS
        return warehouse.has(table) and warehouse.is_current(table, self.trips_origin())

    def stores_transformed(self) -> bool:
        warehouse, table = self._stored, TRANSFORMED_TRIPS
        return warehouse.has(table) and warehouse.is_current(
            table, self.transformed_origin()
        )

    def trips_origin(self) -> Lineage:
        """Return the lineage of the raw and clean trips."""
        raw_table = RawTable(self._stored)
        lineage = self.fleets_origin(*self._fleets_not_loaded(raw_table))
        if not raw_table.exists():
            return lineage
        fleets = sorted([*raw_table.fleets(), *lineage.settings["fleets"]])
        return raw_table.origin() | Lineage(lineage.inputs, {"fleets": fleets})

    def fleets_origin(self, *fleets: Fleet) -> Lineage:
        """Return the lineage of data derived from the given fleets' input tables."""
        names = sorted(fleet.name for fleet in fleets)
        return Lineage(
            [self.path(f"{name}_trips") for name in names], {"fleets": names}
        )

    def factors_origin(self) -> Lineage:
        if self._stored.is_current(FACTORS):
            return self._stored.origin(FACTORS)
        return Lineage([self.path("vehicle_emissions")])

    def transformed_origin(self) -> Lineage:
        clean_lineage = (
            self._stored.origin(CLEAN_TRIPS) if self.stores_clean() else Lineage()
        )
        return self.trips_origin() | clean_lineage | self.factors_origin()

    def fleet_table(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's combined monthly files in its source schema."""
        return self._table(f"{fleet.name}_trips", fleet.table_schema)

    def fleet_trips(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's input table, normalized to the raw trip schema."""
        return normalize_fleet(self.fleet_table(fleet), fleet)

    def reissues(self, fleet: Fleet) -> DataFrame:
        """Read a fleet's reissued files as raw trips, tolerating schema drift."""
        reissue_file = TripFile(fleet, f"{fleet.name}_reissues.parquet")
        return scan_files(self._spark, self._folder, [reissue_file])

    def editions(self) -> DataFrame:
        """Read the dated versions of the emission factor lookup table."""
        return self._table("factor_editions", EDITION_SCHEMA)

    def zones(self) -> DataFrame:
        return self._table("taxi_zones", ZONE_SCHEMA)

    def feed(self) -> DataFrame:
        """Read the trip completion messages sent by taxi meters."""
        return self._table("trip_feed", FEED_SCHEMA)

    def path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"

    def _fleets_not_loaded(self, raw_table: RawTable) -> list[Fleet]:
        """Return the fleets to read from the input tables because the raw table lacks them."""
        if not raw_table.exists():
            return list(FLEETS)
        folder = Folder(self._spark, self._folder)
        loaded_fleets = raw_table.fleets()
        missing_fleets = (fleet for fleet in FLEETS if fleet.name not in loaded_fleets)
        return [
            fleet
            for fleet in missing_fleets
            if folder.has(f"{fleet.name}_trips.parquet")
        ]

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return tune_partitions_by_size(
            self._spark.read.schema(schema).parquet(self.path(name))
        )
