"""Track revisions to published monthly CO2 totals caused by late-arriving trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import month_start
from cabcarbon.functions.columns import sum_or_zero
from cabcarbon.functions.file_names import file_month
from cabcarbon.functions.measures import trip_co2_kgs
from cabcarbon.functions.rules import DEFAULT_RULES, CleaningRules
from cabcarbon.operators.cleaning import drop_implausible, get_trip_key_columns
from cabcarbon.operators.emissions import join_emission_factor


def monthly_total_revisions(
    raw_df: DataFrame, factors: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return trip and CO2 totals per fleet and ``pickup_month`` as of each ``as_of_month``.

    Trips are deduplicated and attributed to the earliest monthly file containing them.
    ``added_co2`` is the delta from the previous row, and ``revision_ratio`` is the total divided
    by the first published total. Trips are pre-aggregated by pickup month and file month, so later
    steps scale with the number of months rather than the number of trips.
    """
    dated_df = raw_df.filter(F.isnotnull(file_month()))
    deduplicated_df = (
        drop_implausible(dated_df.filter("pickup_ts IS NOT NULL"), rules)
        .groupBy(*get_trip_key_columns(raw_df))
        .agg(F.min(file_month()).alias("filed"))
    )
    co2 = trip_co2_kgs("trip_distance", "co2_grams_per_mile")
    monthly_deltas = (
        join_emission_factor(deduplicated_df, factors)
        .groupBy("fleet", month_start("pickup_ts").alias("pickup_month"), "filed")
        .agg(F.count("*").alias("trips"), F.sum(co2).alias("co2"))
    )
    as_of_months = dated_df.select(
        "fleet", file_month().alias("as_of_month")
    ).distinct()

    has_arrived = F.col("filed") <= F.col("as_of_month")
    total = F.col("total_co2")
    revision_window = Window.partitionBy("fleet", "pickup_month").orderBy("as_of_month")
    added_co2 = F.when(F.row_number().over(revision_window) == 1, total).otherwise(
        F.col("added_co2")
    )
    revision_ratio = F.try_divide(total, F.first(total).over(revision_window))
    return (
        monthly_deltas.join(as_of_months, "fleet")
        .filter("as_of_month >= pickup_month")
        .groupBy("fleet", "pickup_month", "as_of_month")
        .agg(
            sum_or_zero("trips", has_arrived).alias("trips"),
            sum_or_zero("co2", has_arrived).alias("total_co2"),
            sum_or_zero("co2", F.col("filed") == F.col("as_of_month")).alias(
                "added_co2"
            ),
        )
        .withColumns({"added_co2": added_co2, "revision_ratio": revision_ratio})
    )
