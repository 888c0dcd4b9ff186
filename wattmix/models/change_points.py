"""Detect persistent level shifts in a source's share of a subsystem's generation mix.

Each monthly series is modelled as seasonality, a quadratic trend and any statistically significant
steps. Errors are modelled as AR(1), so a temporary drought isn't mistaken for a change point.
Spark first aggregates the facts into one short series per subsystem and source.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    first,
    map_from_entries,
    struct,
)

from wattmix.functions.arithmetic import add_share
from wattmix.functions.dates import month_from_number, month_number
from wattmix.operators.cleaning import filter_with_subsystem
from wattmix.operators.marts import energy_totals
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_SEGMENT_MONTHS = 12
_MIN_SCORE = 4.5
_CHANGE_POINT_SCHEMA = """
    subsystem string, source string, month_no int, share_before_pct double,
    share_after_pct double, score double"""


def _fit_ar1_regression(
    design: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear regression with AR(1) errors and return its coefficients and t-statistics."""
    residuals = values - design @ np.linalg.lstsq(design, values)[0]
    rho = np.clip(
        residuals[1:] @ residuals[:-1] / (residuals @ residuals + 1e-18), 0.0, 0.9
    )
    design = design[1:] - rho * design[:-1]
    values = values[1:] - rho * values[:-1]
    gram_inverse = np.linalg.pinv(design.T @ design, hermitian=True)
    coefficients = gram_inverse @ design.T @ values
    residuals = values - design @ coefficients
    variance = residuals @ residuals / max(len(values) - design.shape[1], 1) + 1e-12
    return coefficients, coefficients / np.sqrt(variance * np.diag(gram_inverse))


def _find_best_change_point(
    design: np.ndarray, values: np.ndarray, candidates: np.ndarray
) -> int:
    """Return the candidate index at which a step explains the most residual variance."""
    steps = (np.arange(len(values))[:, None] >= candidates).astype(float)
    steps -= design @ np.linalg.lstsq(design, steps)[0]
    return candidates[
        np.argmax((values @ steps) ** 2 / ((steps**2).sum(axis=0) + 1e-12))
    ]


def find_change_points(
    months: np.ndarray, shares: np.ndarray
) -> list[tuple[int, float, float, float]]:
    """Return (month, share without the step, share with the step, score) for each change point."""
    # The arcsine square root transform stabilizes variance across shares and is defined at zero.
    values = np.arcsin(np.sqrt(np.clip(shares / 100, 0, 1)))
    time = (months - months.mean()) / (np.ptp(months) + 1)
    month_dummies = months[:, None] % 12 == np.unique(months % 12)
    design = np.column_stack([month_dummies, time, time**2])
    indices = []
    candidates = np.arange(_MIN_SEGMENT_MONTHS, len(months) - _MIN_SEGMENT_MONTHS + 1)
    while len(candidates):
        best_idx = _find_best_change_point(design, values, candidates)
        extended_design = np.column_stack([design, months >= months[best_idx]])
        if abs(_fit_ar1_regression(extended_design, values)[1][-1]) < _MIN_SCORE:
            break
        design = extended_design
        indices = [*indices, best_idx]
        candidates = candidates[np.abs(candidates - best_idx) >= _MIN_SEGMENT_MONTHS]
    if not indices:
        return []

    coefficients, t_stats = _fit_ar1_regression(design, values)
    num_dummies = month_dummies.shape[1]
    level_after = (
        coefficients[:num_dummies].mean()
        + design[indices, num_dummies:] @ coefficients[num_dummies:]
    )
    levels = np.stack([level_after - coefficients[-len(indices) :], level_after])
    before_pct, after_pct = np.sin(np.clip(levels, 0, np.pi / 2)) ** 2 * 100
    return list(
        zip(months[indices], before_pct, after_pct, np.abs(t_stats[-len(indices) :]))
    )


def _find_group_change_points(
    key: tuple[str, str], series: pd.DataFrame
) -> pd.DataFrame:
    series = series.sort_values("month_no")
    change_points = find_change_points(
        series["month_no"].to_numpy(), series["share_pct"].to_numpy()
    )
    return pd.DataFrame([(*key, *change_point) for change_point in change_points])


def mix_change_points(facts: DataFrame, min_shift_pct: float = 1.0) -> DataFrame:
    """Return one row per shift of at least ``min_shift_pct`` points that lasts a year or more.

    ``period`` is the first month at the new level, and ``score`` is the shift's absolute
    t-statistic. A source's share is 0 in months when only other sources generated.
    """
    monthly_shares = (
        energy_totals(
            filter_with_subsystem(facts),
            "subsystem",
            "source",
            month_number("period").alias("month_no"),
        )
        .withColumn(
            "sources", collect_set("source").over(Window.partitionBy("subsystem"))
        )
        .transform(add_share, "gwh", ["subsystem", "month_no"])
        .dropna(subset="share_pct")
        .groupBy("subsystem", "month_no")
        .agg(
            first("sources").alias("sources"),
            map_from_entries(collect_list(struct("source", "share_pct"))).alias(
                "shares"
            ),
        )
        .withColumn("source", explode("sources"))
        .selectExpr(
            "subsystem", "source", "month_no", "zeroifnull(shares[source]) AS share_pct"
        )
    )
    shift = col("share_after_pct") - col("share_before_pct")
    return (
        monthly_shares.groupBy("subsystem", "source")
        .applyInPandas(_find_group_change_points, _CHANGE_POINT_SCHEMA)
        .where(F.abs(shift) >= min_shift_pct)
        .select(
            "subsystem",
            "source",
            month_from_number("month_no").alias("period"),
            "share_before_pct",
            "share_after_pct",
            shift.alias("shift_pct"),
            "score",
        )
    )
