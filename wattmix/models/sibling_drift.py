"""Meter drift detection relative to the other units of the same plant.

Units of one plant share weather and dispatch hour by hour, so comparing them reveals drift within
days, whereas a regional comparison needs weeks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    lead,
    log,
    max_by,
    percentile_approx,
    row_number,
    signum,
    when,
)

from wattmix.functions.dates import day_of
from wattmix.operators.readings import INSTANT
from wattmix.sources.scratch import materialize

# With fewer units there is no majority to identify which one has drifted.
_MIN_UNITS = 3
_MIN_HOURS = 4


def _approx_median(value: Column | str) -> Column:
    """Estimate the median with a quantile sketch, which allows partial aggregation of large plants."""
    quantiles = percentile_approx(value, [0.499, 0.501], 1000)
    return (quantiles[0] + quantiles[1]) / 2


def _daily_log_ratios(readings: DataFrame) -> DataFrame:
    """Compute the daily median log ratio of each unit's output to its plant's median unit."""
    producing = readings.filter("mw > 0").withColumn("own", log("mw"))
    log_output = materialize(
        producing.select("plant_id", "unit_id", INSTANT, "own"), "levels"
    )
    plant_medians = log_output.groupBy("plant_id", INSTANT).agg(
        _approx_median("own").alias("middle"), count("*").alias("units")
    )
    return (
        log_output.join(
            plant_medians.filter(col("units") >= _MIN_UNITS), ["plant_id", INSTANT]
        )
        .groupBy("plant_id", "unit_id", day_of(INSTANT).alias("day"))
        .agg(
            _approx_median(col("own") - col("middle")).alias("offset"),
            count("*").alias("hours"),
        )
        .filter(col("hours") >= _MIN_HOURS)
    )


def detect_drift_periods(
    readings: DataFrame,
    tolerance: float = 0.25,
    min_days: int = 3,
    baseline_days: int = 5,
) -> DataFrame:
    """Return one row per period in which a meter reads high or low by more than ``tolerance``.

    A unit's baseline offset within its plant comes from its first ``baseline_days``. ``gain`` is the
    period's median ratio of observed to expected output, and ``recovered_on`` is the first day after
    it, or null if it is ongoing. Days on which a unit can't be compared neither count nor end a period.
    """
    day_window = Window.partitionBy("plant_id", "unit_id").orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baseline = avg(when(col("day_no") <= baseline_days, col("offset"))).over(
        full_window
    )
    direction = when(F.abs("error") > math.log1p(tolerance), signum("error")).otherwise(
        0
    )
    return (
        _daily_log_ratios(readings)
        .withColumns(
            {
                "day_no": row_number().over(day_window),
                "next": lead("day").over(day_window),
            }
        )
        .withColumn("error", col("offset") - baseline)
        .withColumn("turns", direction != lag(direction).over(day_window))
        .withColumn("spell", count_if("turns").over(day_window))
        .filter(direction != 0)
        .groupBy("plant_id", "unit_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            max_by("next", "day").alias("recovered_on"),
            count("*").alias("days"),
            exp(_approx_median("error")).alias("gain"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )
