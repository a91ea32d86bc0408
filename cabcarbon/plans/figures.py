"""Queries for the individual metrics of the load report and the emissions report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions import calendar, measures
from cabcarbon.operators import reports
from cabcarbon.plans.reports import EMISSIONS_REPORT_SQL
from cabcarbon.plans.shared_sql import WITH_BUCKETS, WITH_TRIPS
from cabcarbon.quality import profiles
from cabcarbon.sources.trip_data import TripData


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each fleet's raw trips and in the emission factor lookup table."""
    data = TripData(spark, data_dir)
    return profiles.row_counts(data.raw(), data.factors())


ROW_COUNTS_SQL = f"""{WITH_TRIPS}
SELECT fleet || '_trips' AS table_name, count(*) AS row_count FROM raw GROUP BY ALL
UNION ALL
SELECT 'emission_factors', count(*) FROM vehicle_emissions
"""


def distance_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean raw trip distance per fleet."""
    return _distance_statistic(spark, data_dir, "avg_distance")


def distance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median raw trip distance per fleet."""
    return _distance_statistic(spark, data_dir, "median_distance")


def distance_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of raw trip distance per fleet."""
    return _distance_statistic(spark, data_dir, "stddev_distance")


def _distance_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return profiles.distance_statistics(TripData(spark, data_dir).raw()).select(
        "fleet", name
    )


_PER_FLEET = f"{WITH_TRIPS} FROM raw SELECT fleet"
DISTANCE_MEAN_SQL = f"{_PER_FLEET}, avg(trip_distance) AS avg_distance GROUP BY ALL"
DISTANCE_MEDIAN_SQL = (
    f"{_PER_FLEET}, median(trip_distance) AS median_distance GROUP BY ALL"
)
DISTANCE_STDDEV_SQL = (
    f"{_PER_FLEET}, stddev_samp(trip_distance) AS stddev_distance GROUP BY ALL"
)


def avg_co2_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip by fleet and pickup hour."""
    return reports.avg_co2_by(TripData(spark, data_dir).transformed(), "hour")


def avg_co2_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip by fleet and day of week."""
    return reports.avg_co2_by(TripData(spark, data_dir).transformed(), "weekday")


def avg_co2_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip by fleet and week of year."""
    return reports.avg_co2_by(TripData(spark, data_dir).transformed(), "week")


def avg_co2_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2 per trip by fleet and month of year."""
    return reports.avg_co2_by(TripData(spark, data_dir).transformed(), "month")


def sort_buckets_by_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each fleet's hours, weekdays, weeks and months by descending mean CO2 per trip."""
    return reports.sort_buckets_by_co2(TripData(spark, data_dir).transformed())


_MEAN = "avg(trip_co2_kgs) AS avg_co2 FROM transformed GROUP BY ALL"
AVG_CO2_BY_HOUR_SQL = f"{WITH_TRIPS} SELECT fleet, hour_of_day, {_MEAN}"
AVG_CO2_BY_WEEKDAY_SQL = f"{WITH_TRIPS} SELECT fleet, day_of_week, {_MEAN}"
AVG_CO2_BY_WEEK_SQL = f"{WITH_TRIPS} SELECT fleet, week_of_year, {_MEAN}"
AVG_CO2_BY_MONTH_SQL = f"{WITH_TRIPS} SELECT fleet, month_of_year, {_MEAN}"
SORT_BUCKETS_BY_CO2_SQL = f"""{WITH_BUCKETS}
SELECT * EXCLUDE (trips)
FROM bucket_means
ORDER BY fleet, dimension, round(avg_co2, 9) DESC, bucket_value
"""


def extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's pickup hours with the highest and lowest mean CO2 per trip."""
    return reports.emissions_report(TripData(spark, data_dir).transformed(), ["hour"])


def extreme_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's days of the week with the highest and lowest mean CO2 per trip."""
    return reports.emissions_report(
        TripData(spark, data_dir).transformed(), ["weekday"]
    )


def extreme_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's weeks of the year with the highest and lowest mean CO2 per trip."""
    return reports.emissions_report(TripData(spark, data_dir).transformed(), ["week"])


def extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fleet's months of the year with the highest and lowest mean CO2 per trip."""
    return reports.emissions_report(TripData(spark, data_dir).transformed(), ["month"])


EXTREME_HOURS_SQL = f"{EMISSIONS_REPORT_SQL} WHERE dimension = 'hour'"
EXTREME_WEEKDAYS_SQL = f"{EMISSIONS_REPORT_SQL} WHERE dimension = 'weekday'"
EXTREME_WEEKS_SQL = f"{EMISSIONS_REPORT_SQL} WHERE dimension = 'week'"
EXTREME_MONTHS_SQL = f"{EMISSIONS_REPORT_SQL} WHERE dimension = 'month'"


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, miles and CO2 by fleet and weekday name."""
    trips = TripData(spark, data_dir).transformed()
    name = calendar.weekday_name("day_of_week")
    return trips.groupBy("fleet", name.alias("weekday_name")).agg(
        *measures.trip_totals()
    )


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, miles and CO2 by fleet and month name."""
    trips = TripData(spark, data_dir).transformed()
    name = calendar.month_name("month_of_year")
    return trips.groupBy("fleet", name.alias("month_name")).agg(*measures.trip_totals())


def month_abbrev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, miles and CO2 across fleets by the chart's abbreviated month label."""
    trips = TripData(spark, data_dir).transformed()
    label = calendar.month_abbrev("month_of_year")
    return trips.groupBy(label.alias("month_abbrev")).agg(*measures.trip_totals())


def co2_million_kgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each fleet's CO2 over all years, in millions of kg."""
    total = measures.co2_million_kgs(F.sum("trip_co2_kgs")).alias("co2_million_kgs")
    return TripData(spark, data_dir).transformed().groupBy("fleet").agg(total)


_TOTALS = """count(*) AS trips, sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2
FROM transformed GROUP BY ALL"""
WEEKDAY_NAME_SQL = (
    f"{WITH_TRIPS} SELECT fleet, dayname(pickup_ts) AS weekday_name, {_TOTALS}"
)
MONTH_NAME_SQL = (
    f"{WITH_TRIPS} SELECT fleet, monthname(pickup_ts) AS month_name, {_TOTALS}"
)
MONTH_ABBREV_SQL = (
    f"{WITH_TRIPS} SELECT strftime(pickup_ts, '%b') AS month_abbrev, {_TOTALS}"
)
CO2_MILLION_KGS_SQL = f"""{WITH_TRIPS}
SELECT fleet, sum(trip_co2_kgs) / 1e6 AS co2_million_kgs FROM transformed GROUP BY ALL
"""
