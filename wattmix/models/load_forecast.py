"""Day-ahead demand forecasts for each load area.

An area's expected load is its mean load times a weekly profile shared by all areas. A regression
then corrects this using the area's recent deviations from its expected load, based only on
readings that are at least 24 hours old.

Joins and windows are partitioned by area and multi-week block, so no task holds an area's entire
time series.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from wattmix.functions.dates import (
    day_of,
    hour_from_number,
    hour_number,
    seconds_between,
)
from wattmix.models.fitting import clip_symmetric, fit_ridge
from wattmix.operators.readings import INSTANT
from wattmix.sources.scratch import materialize

_LEAD_HOURS = 24
_WEEK_HOURS = 7 * 24
_BLOCK_HOURS = 4 * _WEEK_HOURS
_AREA_BLOCK_KEYS = ["area_id", "block"]
# Outliers are clipped to these bounds before fitting.
_MAX_RELATIVE_LOAD = 3.0
_MAX_DEVIATION = 0.5


def _fit_weekly_profile(train_df: DataFrame) -> Column:
    """Fit the load for each hour of the week relative to the area mean; unseen hours get 1."""
    hour_of_week = weekday(day_of(INSTANT)) * 24 + F.hour(INSTANT)
    mean_relative_load = avg(
        clip_symmetric(try_divide("mw", "baseline_mw"), _MAX_RELATIVE_LOAD)
    )
    factor_by_hour = dict(
        train_df.groupBy(hour_of_week).agg(mean_relative_load).collect()
    )
    factors_sql = ", ".join(
        f"{factor_by_hour.get(hour) or 1.0}D" for hour in range(_WEEK_HOURS)
    )
    return expr(f"array({factors_sql})")[hour_of_week]


def _mean_deviation(window: WindowSpec, lookback_hours: int) -> Column:
    """Return the mean deviation over the ``lookback_hours`` ending 24 hours ago, or 0 if empty.

    Uses a difference of cumulative sums, because Spark recomputes a sliding frame for every row.
    """

    def rolling_total(agg: Column) -> Column:
        total_at_end, total_at_start = (
            zeroifnull(
                agg.over(
                    window.rangeBetween(Window.unboundedPreceding, -lag_hours * 3600)
                )
            )
            for lag_hours in (_LEAD_HOURS, _LEAD_HOURS + lookback_hours)
        )
        return total_at_end - total_at_start

    return zeroifnull(
        try_divide(rolling_total(F.sum("deviation")), rolling_total(count("deviation")))
    )


def _build_features() -> dict[str, Column]:
    block_window = Window.partitionBy(_AREA_BLOCK_KEYS).orderBy("second")
    same_hour_window = Window.partitionBy(*_AREA_BLOCK_KEYS, "hour_of_day").orderBy(
        "second"
    )
    return {
        "last_hour": _mean_deviation(block_window, 1),
        "last_day": _mean_deviation(block_window, 24),
        "last_week": _mean_deviation(block_window, _WEEK_HOURS),
        "same_hour_last_week": _mean_deviation(same_hour_window, _WEEK_HOURS),
    }


def _block(offset_hours: int = 0) -> Column:
    return floor((hour_number(INSTANT) + offset_hours) / _BLOCK_HOURS)


def _compute_baselines(loads: DataFrame) -> DataFrame:
    """Return the mean training load of each area with training data, repeated for each block."""
    area_window = Window.partitionBy("area_id")
    train_mw = when(col("in_training"), col("mw"))
    baseline = try_divide(
        F.sum("total").over(area_window), F.sum("count").over(area_window)
    )
    return (
        loads.groupBy(_AREA_BLOCK_KEYS)
        .agg(F.sum(train_mw).alias("total"), count(train_mw).alias("count"))
        .select(*_AREA_BLOCK_KEYS, baseline.alias("baseline_mw"))
        .dropna()
    )


def forecast_load(loads: DataFrame, test_start: date) -> DataFrame:
    """Fit on loads before ``test_start`` and forecast the rest for areas seen in training."""
    in_training = (day_of(INSTANT) < test_start).alias("in_training")
    loads = loads.select("area_id", INSTANT, "mw", in_training, _block().alias("block"))
    loads = materialize(loads, "loads")
    baselines = materialize(_compute_baselines(loads), "baselines")
    weekly_profile = _fit_weekly_profile(
        loads.filter("in_training").join(baselines, _AREA_BLOCK_KEYS)
    )

    # Replicate trailing rows into the next block so that it has its full lookback window.
    blocks = sequence("block", _block(_LEAD_HOURS + _WEEK_HOURS))
    features = _build_features()
    examples = materialize(
        loads.withColumn("block", explode(blocks))
        .join(baselines, _AREA_BLOCK_KEYS)
        .withColumn("expected", col("baseline_mw") * weekly_profile)
        .withColumn(
            "deviation",
            clip_symmetric(try_divide("mw", "expected") - 1, _MAX_DEVIATION),
        )
        .withColumn("block_start", hour_from_number(f"block * {_BLOCK_HOURS}"))
        .withColumn("second", seconds_between("block_start", INSTANT).cast("double"))
        .withColumn("hour_of_day", F.hour(INSTANT))
        .withColumns(features)
        .filter("second >= 0"),
        "load-features",
    )
    correction = fit_ridge(
        examples.filter("in_training"), list(features), "deviation", penalty=0.01
    )
    return examples.filter("NOT in_training").select(
        "area_id",
        INSTANT,
        col("mw").alias("actual_mw"),
        "baseline_mw",
        greatest(col("expected") * (1 + correction), lit(0.0)).alias("forecast_mw"),
    )
