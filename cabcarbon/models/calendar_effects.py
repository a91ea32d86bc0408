"""Estimate the additive effects of hour, weekday and month on the CO2 of a trip.

Trips with the same values for all three have identical design matrix rows. Spark therefore
aggregates each fleet into at most 2,016 cells with a count and a mean, and weighted least squares
on those cells gives exactly the same fit as using every trip.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcarbon.operators.emissions import filter_with_pickup_and_co2

_TERMS = ("month_of_year", "day_of_week", "hour_of_day")
CELL_COLUMNS = ("fleet", *_TERMS, "trips", "avg_co2", "fitted_co2")


def fit_calendar_effects(trips: DataFrame) -> DataFrame:
    """Fit the effects and return one row per fleet and cell.

    Each row has ``CELL_COLUMNS`` and the components that sum to ``fitted_co2``: the fleet's
    ``mean_co2`` and a ``<term>_effect`` for each of the three terms.
    """
    cells = (
        filter_with_pickup_and_co2(trips)
        .groupBy("fleet", *_TERMS)
        .agg(F.count("*").alias("trips"), F.avg("trip_co2_kgs").alias("avg_co2"))
    )
    added_columns = ["fitted_co2", "mean_co2", *(f"{term}_effect" for term in _TERMS)]
    schema = cells.withColumns(dict.fromkeys(added_columns, F.lit(0.0))).schema
    return cells.groupBy("fleet").applyInPandas(_fit_fleet, schema)


def build_effects_table(fitted_cells: DataFrame) -> DataFrame:
    """Unpivot the effects, in kg from the fleet mean, to a row per fleet, ``term`` and ``value``."""
    stack_args = ", ".join(f"'{term}', {term}, {term}_effect" for term in _TERMS)
    stack_expr = f"stack({len(_TERMS)}, {stack_args}) AS (term, value, effect)"
    return fitted_cells.selectExpr("fleet", "mean_co2", stack_expr).distinct()


def _fit_fleet(cells: pd.DataFrame) -> pd.DataFrame:
    trip_counts = cells["trips"].to_numpy(float)
    cell_means = cells["avg_co2"].to_numpy()
    fleet_mean = np.average(cell_means, weights=trip_counts)
    weights = np.sqrt(trip_counts)
    indicators = [pd.get_dummies(cells[term]).to_numpy(float) for term in _TERMS]
    design_matrix = np.hstack(indicators) * weights[:, None]
    solution = np.linalg.lstsq(
        design_matrix, (cell_means - fleet_mean) * weights, rcond=1e-11
    )[0]
    coefficients_by_term = np.split(
        solution, np.cumsum([block.shape[1] for block in indicators])[:-1]
    )

    effects = {}
    for term, block, coefficients in zip(_TERMS, indicators, coefficients_by_term):
        effect = block @ coefficients
        effects[f"{term}_effect"] = effect - np.average(effect, weights=trip_counts)
    return cells.assign(
        fitted_co2=fleet_mean + sum(effects.values()), mean_co2=fleet_mean, **effects
    )
