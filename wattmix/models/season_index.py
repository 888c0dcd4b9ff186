"""Seasonal indexes per plant, separated from its yearly level.

A month's power is modelled as the year's level times the calendar month's index, such that fitted
and observed sums agree for every year and every calendar month. The solution maximizes a concave
likelihood and is found with Newton's method. Spark collects each plant's months into an array,
bounded in size by the date range, and all plants in an Arrow batch are fitted in one vectorized call.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    size,
    year,
)

from wattmix.operators.plants import plant_monthly_means
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MONTHS = 12
_TOLERANCE = 1e-7


def fit_seasonal_indexes(power: np.ndarray, years_per_plant: np.ndarray) -> np.ndarray:
    """Fit twelve indexes per plant from one row per plant-year, where 0 marks a missing month."""
    offsets = np.cumsum(years_per_plant) - years_per_plant
    month_totals = np.add.reduceat(power, offsets)
    year_totals = power.sum(axis=1, keepdims=True)
    indexes = month_totals / np.add.reduceat(power > 0, offsets, dtype=float)
    unconverged = np.ones(len(offsets), dtype=bool)
    while unconverged.any():
        weights = np.repeat(indexes, years_per_plant, axis=0) * (power > 0)
        weights /= weights.sum(axis=1, keepdims=True)
        fitted_power = year_totals * weights
        fitted_totals = np.add.reduceat(fitted_power, offsets)
        cross_terms = np.add.reduceat(
            fitted_power[:, :, None] * weights[:, None, :], offsets
        )
        # The constant term fixes the indexes' common scale, which is otherwise unidentifiable.
        scaled_hessian = (
            np.eye(_MONTHS) - cross_terms / fitted_totals[:, :, None] + 1 / _MONTHS
        )
        residual = month_totals / fitted_totals - 1
        step = np.linalg.solve(
            scaled_hessian + 1e-14 * np.eye(_MONTHS), residual[:, :, None]
        )[:, :, 0]
        step_range = np.ptp(step, axis=1, keepdims=True) + np.finfo(float).tiny
        # Damp large steps so that every iteration improves the likelihood.
        step = (
            (step - step.mean(axis=1, keepdims=True))
            * np.log1p(step_range)
            / step_range
        )
        indexes[unconverged] *= np.exp(step[unconverged])
        unconverged &= (step_range[:, 0] > _TOLERANCE) & (
            np.abs(residual).max(axis=1) > 1e-14
        )
    return indexes / indexes.mean(axis=1, keepdims=True)


def _fit_batch(plants: pa.Array) -> pa.Array:
    power = plants.flatten().flatten().to_numpy().reshape(-1, _MONTHS)
    indexes = fit_seasonal_indexes(power, plants.value_lengths().to_numpy())
    offsets = np.arange(0, indexes.size + 1, _MONTHS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, indexes.ravel())


def compute_seasonal_indexes(facts: DataFrame) -> DataFrame:
    """Return twelve indexes, with mean 1, for each plant with a full year of positive months."""
    month_exprs = [
        f"max(if(month(period) = {m}, mean_mw, 0D))" for m in range(1, _MONTHS + 1)
    ]
    plants = (
        plant_monthly_means(facts)
        .filter(col("mean_mw") > 0)
        .repartition("plant_id")
        .groupBy("plant_id", year("period"))
        .agg(
            expr(f"array({', '.join(month_exprs)}) AS power"),
            count("*").alias("months"),
        )
        .groupBy("plant_id")
        .agg(
            collect_list("power").alias("years"), F.max("months").alias("fullest_year")
        )
        .filter(col("fullest_year") == _MONTHS)
    )
    indexes = arrow_udf(_fit_batch, "array<double>")("years")
    month_pos = col("place")
    return plants.select(
        "*", posexplode(indexes).alias("place", "season_index")
    ).select(
        "plant_id",
        (month_pos + 1).alias("month"),
        "season_index",
        size(F.filter("years", lambda power: power[month_pos] > 0)).alias(
            "observations"
        ),
    )
