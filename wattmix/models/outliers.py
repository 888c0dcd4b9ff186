"""Iterative three-sigma clipping of each plant's monthly power.

The retained values always lie in an interval, so each iteration is one aggregation that computes
every plant's next bounds. A plant's values are never collected in a single task, and converged
plants are excluded from later iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log2,
    stddev_samp,
    struct,
    when,
)

from wattmix.operators.cleaning import filter_with_period
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import ScratchWorkspace, materialize

# Three standard deviations, plus a tolerance so that rounding error doesn't clip boundary values.
_SIGMA_THRESHOLD = 3 * (1 + 1e-10)
# Squares neither overflow nor underflow while the largest value is within this factor of the scale.
_MAX_SCALE_RATIO = 1e100


def _run_clipping_iteration(values: DataFrame) -> DataFrame:
    """Compute each plant's statistics and next bounds, scaling by ``unit``, a power of two.

    If that scale is far from the largest retained value, the iteration only updates the scale.
    """
    scale = col("unit")
    min_mw = F.min("avg_mw")
    max_mw = F.max("avg_mw")
    row_count = count("*")
    is_safe_scale = (max_mw == 0) | (max_mw / scale).between(
        1 / _MAX_SCALE_RATIO, _MAX_SCALE_RATIO
    )
    mean = avg(col("avg_mw") / scale)
    margin = when(
        is_safe_scale & (min_mw < max_mw),
        stddev_samp(col("avg_mw") / scale) * _SIGMA_THRESHOLD,
    )
    lower = greatest(min_mw, (mean - margin) * scale)
    upper = least(max_mw, (mean + margin) * scale)
    has_outliers = (min_mw < lower) | (max_mw > upper)
    return values.groupBy("plant_id", "size", "rounds", "unit").agg(
        row_count.alias("kept_rows"),
        (coalesce("size", row_count) - row_count).alias("removed_rows"),
        (mean * scale).alias("mean_mw"),
        min_mw.alias("min_mw"),
        max_mw.alias("max_mw"),
        (is_safe_scale & ~has_outliers).alias("settled"),
        struct(
            lower.alias("low"),
            upper.alias("high"),
            coalesce("size", row_count).alias("size"),
            (col("rounds") + has_outliers.cast("int")).alias("rounds"),
            F.pow(2, least(floor(log2(max_mw)), lit(1023))).alias("unit"),
        ).alias("next"),
    )


def clip_outliers(facts: DataFrame) -> DataFrame:
    """Per plant, remove values over three sample standard deviations from the mean until convergence.

    Returns each plant's ``kept_rows`` and ``removed_rows``, the number of ``rounds`` that removed
    rows, and the mean and range of the retained values.
    """
    values = filter_with_period(facts).selectExpr(
        "plant_id", "avg_mw", "bigint(NULL) AS size", "0 AS rounds", "1D AS unit"
    )
    converged = []
    with ScratchWorkspace(facts.sparkSession, "clipping") as workspace:
        while True:
            plant_stats = workspace.store(_run_clipping_iteration(values))
            converged.append(plant_stats.filter("settled"))
            bounds = plant_stats.filter("NOT settled").select("plant_id", "next.*")
            if bounds.isEmpty():
                break
            with_bounds = values["plant_id", "avg_mw"].join(
                broadcast_if_small(bounds), "plant_id"
            )
            values = workspace.store(
                with_bounds.filter("avg_mw BETWEEN low AND high").drop("low", "high")
            )
        stat_cols = [
            "kept_rows",
            "removed_rows",
            "rounds",
            "mean_mw",
            "min_mw",
            "max_mw",
        ]
        return materialize(
            reduce(DataFrame.union, converged).select("plant_id", *stat_cols), "clipped"
        )


def get_outlier_facts(facts: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the facts removed by clipping, each with its plant's retained range."""
    ranges = summary.filter(col("removed_rows") > 0).select(
        "plant_id", "min_mw", "max_mw"
    )
    joined = filter_with_period(facts).join(broadcast_if_small(ranges), "plant_id")
    return joined.filter("avg_mw NOT BETWEEN min_mw AND max_mw")
