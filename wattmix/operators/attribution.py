"""Attribution of year-over-year growth to like-for-like output and changes in the reporting fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wattmix.functions.arithmetic import exact_sum, percent, sum_where
from wattmix.operators.cleaning import filter_with_period


def growth_attribution(facts: DataFrame) -> DataFrame:
    """Decompose each source's yearly change by comparing every plant-month with the previous year.

    Months present only in the current year count as ``entered``, only in the previous year as ``left``,
    and the change in those present in both as ``continuing``. A month of zero output counts as present.
    """
    # Emit each fact twice: for its own year and as the baseline for the next.
    stack_expr = "stack(2, year, gwh, NULL, year + 1, NULL, gwh) AS (year, now, before)"
    stacked = filter_with_period(facts).selectExpr(
        "source", "plant_id", "month", stack_expr
    )
    monthly = stacked.groupBy("source", "plant_id", "month", "year").agg(
        exact_sum("now").alias("now"), exact_sum("before").alias("before")
    )
    in_both_years = "now IS NOT NULL AND before IS NOT NULL"
    yearly = monthly.groupBy("year", "source").agg(
        exact_sum("zeroifnull(now) - zeroifnull(before)").alias("change_gwh"),
        sum_where("before IS NULL", "now").alias("entered_gwh"),
        sum_where("now IS NULL", "before").alias("left_gwh"),
        sum_where(in_both_years, "now - before").alias("continuing_gwh"),
        sum_where(in_both_years, "before").alias("base_gwh"),
    )
    year = col("year")
    global_window = Window.partitionBy()
    is_comparable = (year > F.min(year).over(global_window)) & (
        year < F.max(year).over(global_window)
    )
    return (
        yearly.withColumn("compared", is_comparable)
        .filter("compared")
        .withColumn("continuing_pct", percent("continuing_gwh", "base_gwh"))
        .drop("compared", "base_gwh")
    )
