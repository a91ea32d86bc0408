"""Read monthly trip files from a landing folder.

All fleets share one landing folder unless its path contains ``{fleet}``, in which case each fleet
has its own. A monthly "file" may also be a folder of Parquet part files with the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.functions.calendar import month_of_year, year_of
from cabcarbon.functions.file_names import file_month, monthly_file_name
from cabcarbon.operators.layout import (
    SchemaMismatchError,
    conform_to_schema,
    normalize_fleet,
    union_trips,
)
from cabcarbon.period import REPORTING_PERIOD, Period
from cabcarbon.schema import FLEETS, RAW_SCHEMA, TRIP_COLUMNS, Fleet
from cabcarbon.session import create_small_dataframe
from cabcarbon.sources.files import Folder
from cabcarbon.sources.raw_table import FileKey

_FLEET_PLACEHOLDER = "{fleet}"


class TripFile(NamedTuple):
    """An input file's path relative to its landing folder, and the fleet whose schema it uses."""

    fleet: Fleet
    name: str

    @property
    def key(self) -> FileKey:
        return FileKey(self.fleet.name, self.name)


def monthly_files(
    fleets: Sequence[Fleet] = FLEETS, period: Period = REPORTING_PERIOD
) -> list[TripFile]:
    """Return the expected file for each fleet and month in the period, oldest first."""
    return [
        TripFile(fleet, monthly_file_name(fleet.name, month))
        for month in period.months()
        for fleet in fleets
    ]


def fleet_folder(spark: SparkSession, landing_path: str, fleet: Fleet) -> Folder:
    return Folder(spark, landing_path.replace(_FLEET_PLACEHOLDER, fleet.name))


def fleet_glob(landing_path: str, fleet: Fleet) -> str:
    """Return a glob pattern matching all of a fleet's files, including future arrivals."""
    file_pattern = "*" if _FLEET_PLACEHOLDER in landing_path else f"{fleet.name}_*"
    return f"{landing_path.replace(_FLEET_PLACEHOLDER, fleet.name).rstrip('/')}/{file_pattern}"


def require_files(
    spark: SparkSession, landing_path: str, files: Sequence[TripFile]
) -> None:
    """Raise ``FileNotFoundError`` listing any files that are missing from the landing folder."""
    fleets = {file.fleet for file in files}
    existing_by_fleet = {
        fleet: set(fleet_folder(spark, landing_path, fleet).names()) for fleet in fleets
    }
    missing = [
        file.name for file in files if file.name not in existing_by_fleet[file.fleet]
    ]
    if missing:
        raise FileNotFoundError(f"missing from {landing_path}: {', '.join(missing)}")


def scan_trip_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files that share a schema, leaving all source columns unchanged."""
    return spark.read.parquet(*paths)


def list_physical_files(
    spark: SparkSession, landing_path: str, files: Sequence[TripFile]
) -> list[TripFile]:
    """List the physical files, expanding each folder into its part files."""
    physical_files = []
    for fleet, names in group_file_names_by_fleet(files).items():
        parts = fleet_folder(spark, landing_path, fleet).inside(names)
        if empty_folders := set(names) - {part.partition("/")[0] for part in parts}:
            raise FileNotFoundError(
                f"no Parquet data in {landing_path}: {', '.join(sorted(empty_folders))}"
            )
        physical_files += [TripFile(fleet, part) for part in parts]
    return physical_files


def scan_files(
    spark: SparkSession, landing_path: str, files: Sequence[TripFile]
) -> DataFrame:
    """Read the monthly files as raw trips."""
    require_files(spark, landing_path, files)
    return scan_physical_files(
        spark, landing_path, list_physical_files(spark, landing_path, files)
    )


def scan_physical_files(
    spark: SparkSession, landing_path: str, files: Sequence[TripFile]
) -> DataFrame:
    """Read individual Parquet files as raw trips, matching columns by position.

    A single Spark scan cannot read a column that is an integer in one file and a double in another.
    Files are therefore grouped by schema (ten years of data have only a few), and each group is
    scanned once and conformed to its fleet's schema.
    """
    dfs = []
    for fleet, names in group_file_names_by_fleet(files).items():
        folder = fleet_folder(spark, landing_path, fleet)
        for schema, file_group in folder.parquet_layouts(names).items():
            dfs.append(_scan_files_with_schema(folder, fleet, schema, file_group))
    return union_trips(*dfs) if dfs else create_small_dataframe(spark, [], RAW_SCHEMA)


def scan_month_range(
    spark: SparkSession, landing_path: str, fleets: Sequence[Fleet], period: Period
) -> DataFrame:
    """Read the period's monthly files, adding the year and month parsed from each file name."""
    return scan_files(spark, landing_path, monthly_files(fleets, period)).select(
        year_of(file_month()).alias("source_year"),
        month_of_year(file_month()).alias("source_month"),
        *TRIP_COLUMNS,
    )


def scanned_file_name(folder: Folder) -> Column:
    """Return the name of each row's source in ``folder``: a file or a folder of part files."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    decoded = F.url_decode(F.replace(path_suffix, F.lit("+"), F.lit("%2B")))
    path_suffix = F.when(path_suffix.contains("%"), decoded).otherwise(path_suffix)
    parent = F.substring_index(path_suffix, "/", 1)
    file_name = F.substring_index(path_suffix, "/", -1)
    return F.when(parent == folder.name, file_name).otherwise(parent)


def group_file_names_by_fleet(files: Sequence[TripFile]) -> dict[Fleet, list[str]]:
    names_by_fleet: dict[Fleet, list[str]] = {}
    for file in dict.fromkeys(files):
        names_by_fleet.setdefault(file.fleet, []).append(file.name)
    return names_by_fleet


def _scan_files_with_schema(
    folder: Folder, fleet: Fleet, schema: StructType, names: list[str]
) -> DataFrame:
    df = folder.read_parquet(names, schema)
    if "source_file" not in df.columns:
        df = df.select(scanned_file_name(folder).alias("source_file"), "*")
    if len(df.columns) != len(fleet.table_schema):
        actual = len(df.columns) - 1
        expected = len(fleet.columns)
        raise SchemaMismatchError(
            f"{', '.join(names)}: {actual} trip columns instead of {expected}"
        )
    return normalize_fleet(conform_to_schema(df, fleet.table_schema), fleet)
