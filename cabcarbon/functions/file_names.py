"""Build and parse monthly trip file names: ``<fleet>_tripdata_<YYYY>-<MM>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.columns import ColumnOrName, as_column

_INFIX = "_tripdata_"
_SUFFIX = ".parquet"
_MONTH_LENGTH = len("YYYY-MM")


def monthly_file_name(fleet: str, month: date) -> str:
    return f"{fleet}{_INFIX}{month.year:04d}-{month.month:02d}{_SUFFIX}"


def file_month(
    fleet: ColumnOrName = "fleet", file_name: ColumnOrName = "source_file"
) -> Column:
    """Parse a file name into the first day of its month, or null if it does not fit the pattern."""
    month = F.substring(file_name, -(_MONTH_LENGTH + len(_SUFFIX)), _MONTH_LENGTH)
    name_matches = as_column(file_name) == F.concat(
        fleet, F.lit(_INFIX), month, F.lit(_SUFFIX)
    )
    return F.when(name_matches & month.rlike(r"\d{4}-\d\d"), month.try_cast("date"))


def file_matches_month(
    month: ColumnOrName, file_name: ColumnOrName = "source_file"
) -> Column:
    """Check whether a file name ends with the given month.

    Never returns null, and evaluates ``file_name`` only once.
    """
    expected_suffix = F.date_format(month, f"yyyy-MM'{_SUFFIX}'")
    return as_column(file_name).endswith(expected_suffix).eqNullSafe(True)
