"""Date and time helpers for ``TIMESTAMP_NTZ`` columns, plus English weekday and month names.

Built-ins such as ``date_trunc`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.columns import ColumnOrName, as_column

# Labels used in reports, in the order of day_of_week and month_of_year.
WEEKDAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(timestamp).cast("bigint")


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(timestamp) - 1).cast("bigint")


def week_of_year(timestamp: ColumnOrName) -> Column:
    """Return the ISO week (1 to 53). Days around New Year may fall in an adjacent year's week."""
    return F.weekofyear(timestamp).cast("bigint")


def month_of_year(timestamp: ColumnOrName) -> Column:
    """Return the month number, from 1 to 12."""
    return F.month(timestamp).cast("bigint")


def year_of(timestamp: ColumnOrName) -> Column:
    return F.year(timestamp).cast("bigint")


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(date_of(timestamp), "month")


def day_start(timestamp: ColumnOrName) -> Column:
    """Return midnight at the start of the day for a timestamp or date."""
    return date_of(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def second_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return day_start(timestamp) + F.make_dt_interval(
        hours=F.hour(timestamp), mins=F.minute(timestamp), secs=F.second(timestamp)
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = as_column(timestamp) - F.expr(_EPOCH)
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("bigint")


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to ``TIMESTAMP_NTZ``, for files that label wall-clock times as UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )


def seconds_interval(seconds: float) -> Column:
    """Return an interval to add to a timestamp or compare with a timestamp difference."""
    return F.make_dt_interval(secs=F.lit(seconds))


def weekday_name(day: ColumnOrName) -> Column:
    """Return the weekday name, from 'Sunday' (0) to 'Saturday' (6)."""
    return F.get(F.lit(WEEKDAY_NAMES), as_column(day).cast("int"))


def month_name(month: ColumnOrName) -> Column:
    """Return the month name, from 'January' (1) to 'December' (12)."""
    return F.get(F.lit(MONTH_NAMES), as_column(month).cast("int") - 1)


def month_abbrev(month: ColumnOrName) -> Column:
    """Return the abbreviated month name, from 'Jan' (1) to 'Dec' (12)."""
    return F.substring(month_name(month), 1, 3)
