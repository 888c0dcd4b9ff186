"""Plant-level analyses.

Facts are pre-aggregated to one row per plant and month or year, so per-plant windows and sets are
bounded by the number of periods, even if one plant accounts for a third of the declarations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    desc,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    try_divide,
    when,
    year,
)

from wattmix.functions.arithmetic import exact_mean, exact_sum, percent
from wattmix.functions.dates import month_from_number, month_number, month_start
from wattmix.operators.cleaning import filter_with_period
from wattmix.operators.marts import energy_totals
from wattmix.vocabulary import FIRST_YEAR, LAST_YEAR


def plant_monthly_means(facts: DataFrame) -> DataFrame:
    """Return ``mean_mw`` per plant and month; ``period`` is the first day of the month."""
    by_plant_month = filter_with_period(facts).groupBy(
        "plant_id", month_start("period").alias("period")
    )
    return by_plant_month.agg(exact_mean("avg_mw").alias("mean_mw"))


def plant_yoy_growth(facts: DataFrame) -> DataFrame:
    """Return each plant's monthly energy, year-to-date total and year-over-year change."""
    monthly = energy_totals(facts, "plant_id", month_start("period").alias("period"))
    yoy_window = (
        Window.partitionBy("plant_id")
        .orderBy(month_number("period"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy("plant_id", year("period")).orderBy("period")
    return monthly.withColumn("prev_gwh", F.max("gwh").over(yoy_window)).select(
        "plant_id",
        "period",
        "gwh",
        exact_sum("gwh", ytd_window).alias("ytd_gwh"),
        "prev_gwh",
        ((try_divide("gwh", "prev_gwh") - 1) * 100).alias("yoy_pct"),
    )


def top_plants(facts: DataFrame, register: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top plants by energy per source and year, with individual and cumulative shares.

    The rank is computed in its own window step, so each task keeps only its top N before the shuffle.
    Totals use an aggregation, because a window would move all of a source's rows to one task.
    """
    group_keys = ["year", "source"]
    yearly = energy_totals(facts, *group_keys, "plant_id")
    totals = yearly.groupBy(group_keys).agg(exact_sum("gwh").alias("source_gwh"))
    rank_window = Window.partitionBy(group_keys).orderBy(desc("gwh"), "plant_id")
    top_ranked = (
        yearly.withColumn("ranking", row_number().over(rank_window))
        .filter(col("ranking") <= top_n)
        .withColumn("cumulative_gwh", exact_sum("gwh", rank_window))
    )
    return (
        top_ranked.join(totals, group_keys)
        .join(register.select("plant_id", "plant_name"), "plant_id", "left")
        .select(
            *group_keys,
            "ranking",
            "plant_id",
            "plant_name",
            "gwh",
            percent("gwh", "source_gwh").alias("share_pct"),
            percent("cumulative_gwh", "source_gwh").alias("cumulative_pct"),
        )
    )


def register_coverage(
    facts: DataFrame,
    register: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare each plant's reported months with its operating months in the register.

    A plant is expected to report from its commissioning month through the month before retirement.
    """
    reported = (
        filter_with_period(facts)
        .groupBy("plant_id")
        .agg(collect_set(month_number("period")).alias("months"))
    )
    operating_periods = register.select(
        "plant_id", "commissioned_on", "retired_on", lit(True).alias("registered")
    )
    first_month = greatest(month_number("commissioned_on"), lit(first_year * 12))
    last_month = least(month_number("retired_on") - 1, lit(last_year * 12 + 11))
    was_operating = col("commissioned_on").isNotNull() & (first_month <= last_month)
    plants = reported.join(operating_periods, "plant_id", "full").withColumns(
        {
            "expected": when(
                was_operating, sequence(first_month, last_month)
            ).otherwise(array()),
            "months": coalesce("months", array()),
        }
    )
    return plants.withColumn("missing", array_except("expected", "months")).select(
        "plant_id",
        col("registered").isNotNull().alias("registered"),
        size("expected").alias("expected_months"),
        size("months").alias("reported_months"),
        size("missing").alias("missing_months"),
        month_from_number("array_min(missing)").alias("first_missing"),
        size(array_except("months", "expected")).alias("unexpected_months"),
    )
