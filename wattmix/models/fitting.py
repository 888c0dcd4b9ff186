"""Fitting and evaluation helpers shared by the forecasting models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when


def clip_symmetric(value: Column, bound: float) -> Column:
    """Clip ``value`` to [-``bound``, ``bound``] to limit the influence of outliers on a fit."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def fit_ridge(
    train_df: DataFrame, feature_cols: list[str], label_col: str, penalty: float
) -> Column:
    """Fit a ridge regression without an intercept and return its prediction as a column expression.

    The normal equations are built in a single aggregation. With no training rows it predicts 0.
    """
    sum_exprs = ", ".join(
        f"sum({a} * {b})" for a in feature_cols for b in [*feature_cols, label_col]
    )
    sums = (
        train_df.dropna(subset=label_col).selectExpr(f"array({sum_exprs})").first()[0]
    )
    moments = np.nan_to_num(np.array(sums, dtype=float)).reshape(len(feature_cols), -1)
    weights = np.linalg.solve(
        moments[:, :-1] + penalty * np.eye(len(feature_cols)), moments[:, -1]
    )
    return sum(
        (col(name) * float(weight) for name, weight in zip(feature_cols, weights)),
        lit(0.0),
    )


def forecast_errors(predictions: DataFrame, model_column: str) -> DataFrame:
    """Return one row with the mean absolute error of a model and ``baseline_mw`` on held-out rows.

    Scaled errors are divided by the baseline, so small and large series are weighted equally.
    """
    metrics = []
    for name, column in {"model": model_column, "baseline": "baseline_mw"}.items():
        abs_error = F.abs(col(column) - col("actual_mw"))
        metrics.append(avg(abs_error).alias(f"{name}_error_mw"))
        metrics.append(
            avg(try_divide(abs_error, "baseline_mw")).alias(f"{name}_scaled_error")
        )
    return predictions.agg(count("*").alias("held_out_rows"), *metrics)
