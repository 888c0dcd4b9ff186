"""Predict each hydro plant's monthly power output from rainfall in its subsystem.

A pooled regression over all plants combines lagged rainfall anomalies into a wetness index.
Each plant's sensitivity to that index is then estimated separately, with shrinkage towards the
pooled value when its history is short.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    median,
    mode,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from wattmix.functions.arithmetic import exact_mean
from wattmix.functions.dates import month_from_number, month_number
from wattmix.models.fitting import clip_symmetric, fit_ridge
from wattmix.operators.cleaning import filter_with_period
from wattmix.operators.hydrology import subsystem_rainfall
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize
from wattmix.vocabulary import HYDRO

_RAIN_LAG_COLUMNS = [f"rain_{lag}" for lag in range(7)]
_MAX_RAIN_ANOMALY = 2.0
_MAX_POWER_ANOMALY = 0.75
# Prior weight of the pooled sensitivity, roughly equivalent to one year of a plant's own data.
_PRIOR_WEIGHT = 0.25


def _compute_rain_anomalies(rainfall: DataFrame, first_test_month: int) -> DataFrame:
    """Return lagged rainfall anomalies per subsystem and month, relative to training means."""
    month = col("month_no")
    train_rain = when(month < first_test_month, col("rain_mm"))
    mean_rain = avg(train_rain).over(Window.partitionBy("subsystem", month % 12))
    return (
        subsystem_rainfall(rainfall)
        .withColumn(
            "anomaly",
            clip_symmetric(try_divide("rain_mm", mean_rain) - 1, _MAX_RAIN_ANOMALY),
        )
        .select("*", posexplode(lit(_RAIN_LAG_COLUMNS)).alias("lag", "feature"))
        .groupBy("subsystem", (month + col("lag")).alias("month_no"))
        .agg(
            *[
                F.max(when(col("feature") == name, col("anomaly"))).alias(name)
                for name in _RAIN_LAG_COLUMNS
            ]
        )
    )


def _build_monthly_hydro_features(facts: DataFrame, first_test_month: int) -> DataFrame:
    """Return one row per hydro plant and month, with training statistics for its calendar month."""
    month = col("month_no")
    train_mw = when(month < first_test_month, col("actual_mw"))
    train_subsystem = when(month < first_test_month, col("subsystem"))
    calendar_month_window = Window.partitionBy("plant_id", month % 12)
    return (
        filter_with_period(facts)
        .filter(col("source") == HYDRO)
        .groupBy("plant_id", month_number("period").alias("month_no"))
        .agg(
            exact_mean("avg_mw").alias("actual_mw"),
            F.max("subsystem").alias("subsystem"),
        )
        .withColumn(
            "subsystem",
            mode(train_subsystem, deterministic=True).over(
                Window.partitionBy("plant_id")
            ),
        )
        .withColumns(
            {
                "baseline_mw": avg(train_mw).over(calendar_month_window),
                "typical": median(train_mw).over(calendar_month_window),
            }
        )
        .withColumn(
            "anomaly",
            clip_symmetric(try_divide(train_mw, "typical") - 1, _MAX_POWER_ANOMALY),
        )
    )


def predict_hydro(
    facts: DataFrame, rainfall: DataFrame, first_test_year: int
) -> DataFrame:
    """Fit on the years before ``first_test_year`` and predict later months from rainfall alone.

    Missing rainfall is imputed as a zero anomaly. Calendar months for which a plant has no training
    data are excluded.
    """
    first_test_month = first_test_year * 12
    rain_anomalies = broadcast_if_small(
        materialize(_compute_rain_anomalies(rainfall, first_test_month), "rain")
    )
    features = _build_monthly_hydro_features(facts, first_test_month).join(
        rain_anomalies, ["subsystem", "month_no"], "left"
    )
    features = materialize(features.fillna(0.0, _RAIN_LAG_COLUMNS), "hydro-months")

    plant_window = Window.partitionBy("plant_id")
    anomaly = col("anomaly")
    wetness = col("wetness")
    sum_xy = F.sum(anomaly * wetness).over(plant_window)
    sum_xx = F.sum(when(anomaly.isNotNull(), wetness * wetness)).over(plant_window)
    sensitivity = zeroifnull((sum_xy + _PRIOR_WEIGHT) / (sum_xx + _PRIOR_WEIGHT))
    predicted = greatest(col("typical") * (1 + sensitivity * wetness), lit(0.0))
    return (
        features.withColumn(
            "wetness", fit_ridge(features, _RAIN_LAG_COLUMNS, "anomaly", penalty=1.0)
        )
        .withColumn("predicted_mw", predicted)
        .filter((col("month_no") >= first_test_month) & col("baseline_mw").isNotNull())
        .withColumn("period", month_from_number("month_no"))
        .select("plant_id", "period", "actual_mw", "baseline_mw", "predicted_mw")
    )
