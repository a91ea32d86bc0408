"""Emission factor analytics: restatements by lookup edition, audits and vehicle scenarios.

CO2 is proportional to miles, so trips are aggregated before they are joined to the factors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcarbon.functions.calendar import date_of, month_start, year_of
from cabcarbon.functions.columns import explode_values, sum_or_zero
from cabcarbon.functions.measures import trip_co2_kgs
from cabcarbon.operators.emissions import fleet_factors, join_total_factor
from cabcarbon.period import REPORTING_PERIOD, Period
from cabcarbon.schema import FLEET_NAMES


def latest_edition(editions: DataFrame) -> DataFrame:
    """Return the edition with the latest ``valid_from`` as a factor lookup."""
    return editions.join(
        editions.agg(F.max("valid_from").alias("valid_from")), "valid_from", "semi"
    ).drop("valid_from")


def restate_co2_by_edition(clean_df: DataFrame, editions: DataFrame) -> DataFrame:
    """Recompute each fleet's yearly CO2 under each edition of the factor lookup.

    ``factor_rows`` is 0 if an edition has no row for the fleet, and above 1 if multiple matches
    cause its trips to be counted more than once.
    """
    factor_totals = (
        fleet_factors(editions)
        .groupBy("valid_from", "fleet")
        .agg(
            F.count("*").alias("factor_rows"),
            F.sum(F.col("co2_grams_per_mile").cast("double")).alias("grams"),
        )
    )
    edition_factors = (
        editions.select("valid_from")
        .distinct()
        .withColumn("fleet", explode_values(FLEET_NAMES))
        .join(factor_totals, ["valid_from", "fleet"], "left")
        .fillna(0, subset=["factor_rows"])
    )
    return (
        _aggregate_miles(clean_df, year_of("pickup_ts").alias("pickup_year"))
        .join(edition_factors, "fleet")
        .select(
            "valid_from",
            "fleet",
            "pickup_year",
            "factor_rows",
            F.col("trips").alias("clean_trips"),
            (F.col("trips") * F.greatest("factor_rows", F.lit(1))).alias(
                "transformed_rows"
            ),
            trip_co2_kgs("total_miles", "grams").alias("total_co2"),
        )
    )


def co2_at_factor_in_force(clean_df: DataFrame, editions: DataFrame) -> DataFrame:
    """Compute monthly CO2 using the factor in effect on each pickup date (point-in-time join).

    A factor is valid until a later edition supersedes it for that fleet. If an edition has several,
    the highest is used. A month in which the factor changes has one row per factor.
    """
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("owner").orderBy("valid_from")
    )
    validity_ranges = (
        fleet_factors(editions)
        .filter("co2_grams_per_mile IS NOT NULL")
        .groupBy(F.col("fleet").alias("owner"), "valid_from")
        .agg(F.max("co2_grams_per_mile").alias("co2_grams_per_mile"))
        .withColumn("valid_until", next_valid_from)
    )
    join_condition = F.expr(
        "fleet = owner AND day >= valid_from AND (valid_until IS NULL OR day < valid_until)"
    )
    pickup_month = month_start("day").alias("pickup_month")
    return (
        _aggregate_miles(clean_df, date_of("pickup_ts").alias("day"))
        .join(validity_ranges, join_condition, "left")
        .groupBy("fleet", pickup_month, "valid_from", "co2_grams_per_mile")
        .agg(F.sum("trips").alias("trips"), F.sum("total_miles").alias("total_miles"))
        .withColumn("total_co2", trip_co2_kgs("total_miles", "co2_grams_per_mile"))
    )


def decompose_co2_change(
    clean_df: DataFrame, editions: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Decompose each fleet's year-over-year CO2 change for every year after the period's first.

    The components are trip count, trip length, the share of miles covered by a factor, and the
    factor itself. Uses the logarithmic mean Divisia index (Ang, 2005), which leaves no residual.
    Requires positive miles and CO2 in both years; otherwise the whole change is ``unexplained``.
    """
    has_factor = F.isnotnull("valid_from")
    year = F.col("pickup_year")
    in_year = year_of("pickup_month") == year
    period_years = explode_values(
        range(period.first_month.year, period.last_month.year + 1)
    )
    yearly_totals = (
        co2_at_factor_in_force(clean_df, editions)
        .withColumn("pickup_year", period_years)
        .groupBy("fleet", "pickup_year")
        .agg(
            sum_or_zero("trips", in_year).alias("trips"),
            sum_or_zero("total_miles", in_year).alias("miles"),
            sum_or_zero("total_miles", in_year & has_factor).alias("priced_miles"),
            sum_or_zero("total_co2", in_year).alias("total_co2"),
            sum_or_zero("trips", in_year & ~has_factor).alias("unpriced_trips"),
        )
    )
    fleet_window = Window.partitionBy("fleet").orderBy(year)
    metric_cols = ("trips", "miles", "priced_miles", "total_co2")
    dlog_trips, dlog_miles, dlog_covered_miles, dlog_co2 = (
        F.log(name) - F.log(F.lag(name).over(fleet_window)) for name in metric_cols
    )
    prior_co2 = F.lag("total_co2").over(fleet_window)
    log_mean = prior_co2 * F.coalesce(
        F.try_divide(F.expm1(dlog_co2), dlog_co2), F.lit(1.0)
    )
    is_defined = F.isnotnull(dlog_trips + dlog_miles + dlog_covered_miles + dlog_co2)
    components = {
        "from_trip_count": dlog_trips,
        "from_trip_length": dlog_miles - dlog_trips,
        "from_priced_share": dlog_covered_miles - dlog_miles,
        "from_factor": dlog_co2 - dlog_covered_miles,
    }
    return yearly_totals.select(
        "fleet",
        year.cast("bigint"),
        prior_co2.alias("prior_year_co2"),
        "total_co2",
        *(
            F.when(is_defined, log_mean * dlog).otherwise(0).alias(name)
            for name, dlog in components.items()
        ),
        F.when(is_defined, 0)
        .otherwise(F.col("total_co2") - prior_co2)
        .alias("unexplained"),
        "unpriced_trips",
    ).filter("prior_year_co2 IS NOT NULL")


def audit_factor_lookup(clean_df: DataFrame, factors: DataFrame) -> DataFrame:
    """Check that each fleet matches exactly one factor, and report the CO2 impact if not.

    ``near_misses`` counts keys that match only after trimming and lowercasing. ``lowest_co2`` and
    ``highest_co2`` bound the result of using any single exact or near match.
    """
    is_exact = F.col("key") == F.col("vehicle_type")
    grams = F.col("co2_grams_per_mile").cast("double")
    key_exprs = {
        "key": F.col("vehicle_type"),
        "vehicle_type": F.lower(F.trim("vehicle_type")),
    }
    match_stats = (
        fleet_factors(factors.withColumns(key_exprs))
        .groupBy("fleet")
        .agg(
            F.count_if(is_exact).alias("factor_rows"),
            F.count_if(~is_exact).alias("near_misses"),
            F.sum(F.when(is_exact, grams)).alias("reported"),
            F.min(grams).alias("lowest"),
            F.max(grams).alias("highest"),
        )
    )
    status = F.when(F.col("factor_rows") > 1, "repeated").when(
        F.isnull("reported"), "missing"
    )
    factor_cols = ("reported", "lowest", "highest")
    return (
        _aggregate_miles(clean_df)
        .join(match_stats, "fleet", "left")
        .fillna(0, subset=["factor_rows", "near_misses"])
        .select(
            "fleet",
            status.otherwise("ok").alias("verdict"),
            "factor_rows",
            "near_misses",
            "total_miles",
            *(
                trip_co2_kgs("total_miles", name).alias(f"{name}_co2")
                for name in factor_cols
            ),
        )
    )


def vehicle_swap_scenarios(clean_df: DataFrame, factors: DataFrame) -> DataFrame:
    """Estimate each fleet's yearly CO2 for the same miles with each vehicle type in the lookup."""
    vehicles = factors.select("vehicle_type", "co2_grams_per_mile").dropna().distinct()
    yearly_totals = _aggregate_miles(
        clean_df, year_of("pickup_ts").alias("pickup_year")
    )
    return (
        join_total_factor(yearly_totals, factors)
        .join(vehicles.withColumn("fleet", explode_values(FLEET_NAMES)), "fleet")
        .select(
            "fleet",
            "pickup_year",
            *vehicles.columns,
            "total_miles",
            trip_co2_kgs("total_miles", "co2_grams_per_mile").alias("scenario_co2"),
            trip_co2_kgs("total_miles", "fleet_grams_per_mile").alias("current_co2"),
        )
        .withColumn("co2_ratio", F.try_divide("scenario_co2", "current_co2"))
    )


def _aggregate_miles(clean_df: DataFrame, *time_cols: Column) -> DataFrame:
    return clean_df.groupBy("fleet", *time_cols).agg(
        F.count("*").alias("trips"), F.sum("trip_distance").alias("total_miles")
    )
