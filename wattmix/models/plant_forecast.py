"""Year-ahead forecasts of each plant's monthly power."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    median,
    month,
    try_divide,
    when,
)

from wattmix.operators.plants import plant_monthly_means

_RECENT_MONTHS = 12


def forecast_plants(
    facts: DataFrame, test_year: int, min_history: int = 24
) -> DataFrame:
    """Forecast the observed months of ``test_year`` using only earlier years.

    A forecast is the plant's typical power for the calendar month, scaled by the ratio of actual to
    typical power over its last twelve months. Both are medians, for robustness to data entry errors.
    Plants with fewer than ``min_history`` earlier months are excluded.
    """
    year = F.year("period")
    training_mw = when(year < test_year, col("mean_mw"))
    plant_window = Window.partitionBy("plant_id")
    month_window = Window.partitionBy("plant_id", month("period"))
    recent_ratio = when(
        col("age") <= _RECENT_MONTHS, try_divide(training_mw, "typical")
    )
    return (
        plant_monthly_means(facts)
        .withColumns(
            {
                "baseline_mw": avg(training_mw).over(plant_window),
                "history": count(training_mw).over(plant_window),
                "age": count(training_mw).over(plant_window.orderBy(desc("period"))),
            }
        )
        .filter(col("history") >= min_history)
        .withColumn("typical", median(training_mw).over(month_window))
        .withColumn(
            "level", coalesce(median(recent_ratio).over(plant_window), lit(1.0))
        )
        .filter(year == test_year)
        .select(
            "plant_id",
            "period",
            col("mean_mw").alias("actual_mw"),
            "baseline_mw",
            (coalesce("typical", "baseline_mw") * col("level")).alias("forecast_mw"),
        )
    )
