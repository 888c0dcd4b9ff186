"""Seasonality, drought and rainfall analyses of hydro generation per subsystem."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    month,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from wattmix.functions.arithmetic import (
    exact_difference,
    exact_mean,
    exact_sum,
    is_finite_non_negative,
    sum_where,
)
from wattmix.functions.dates import month_number, month_start
from wattmix.operators.cleaning import filter_with_period, filter_with_subsystem
from wattmix.operators.marts import energy_totals
from wattmix.vocabulary import HYDRO, THERMAL

# May through November.
DRY_MONTHS = (5, 6, 7, 8, 9, 10, 11)


def _hydro_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    return energy_totals(
        filter_with_subsystem(facts).filter(col("source") == HYDRO), "subsystem", *keys
    )


def hydro_dry_wet_season(
    facts: DataFrame, dry_months: tuple[int, ...] = DRY_MONTHS
) -> DataFrame:
    """Compare mean monthly hydro energy in the dry season with the rest of the calendar year."""
    dry_gwh = "if(is_dry, gwh, NULL)"
    wet_gwh = "if(is_dry, NULL, gwh)"
    return (
        _hydro_totals(facts, "year", "month")
        .withColumn("is_dry", col("month").isin(*dry_months))
        .groupBy("subsystem", "year")
        .agg(
            expr(f"int(count({dry_gwh})) AS dry_months"),
            expr(f"int(count({wet_gwh})) AS wet_months"),
            exact_mean(dry_gwh).alias("dry_avg_gwh"),
            exact_mean(wet_gwh).alias("wet_avg_gwh"),
        )
        .withColumn(
            "dry_change_pct", (try_divide("dry_avg_gwh", "wet_avg_gwh") - 1) * 100
        )
    )


def drought_thermal_response(
    facts: DataFrame, threshold_pct: int = 90, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months with hydro below baseline, and their excess thermal energy.

    The baseline is the mean over all years for that subsystem and calendar month. Only months
    with hydro facts count; a month without them ends the run.
    """
    monthly = (
        filter_with_subsystem(filter_with_period(facts))
        .filter(col("source").isin(HYDRO, THERMAL))
        .groupBy("subsystem", month_start("period").alias("period"))
        .agg(
            exact_sum(f"if(source = '{HYDRO}', gwh, NULL)").alias("hydro"),
            sum_where(f"source = '{THERMAL}'", "gwh").alias("thermal"),
        )
        .filter("hydro IS NOT NULL")
    )
    baseline_window = Window.partitionBy("subsystem", month("period"))
    with_baselines = monthly.withColumns(
        {
            "years": count("*").over(baseline_window),
            "all_hydro": exact_sum("hydro", baseline_window),
            "all_thermal": exact_sum("thermal", baseline_window),
        }
    )
    is_below_threshold = (
        exact_difference("hydro * years * 100", f"all_hydro * {threshold_pct:d}") < 0
    )
    row_num = row_number().over(Window.partitionBy("subsystem").orderBy("period"))
    return (
        with_baselines.filter(is_below_threshold)
        .withColumn("spell", month_number("period") - row_num)
        .groupBy("subsystem", "spell")
        .agg(
            F.min("period").alias("first_month"),
            F.max("period").alias("last_month"),
            count("*").cast("int").alias("months"),
            expr("sum(all_hydro / years - hydro) AS hydro_shortfall_gwh"),
            expr("sum(thermal - all_thermal / years) AS thermal_excess_gwh"),
        )
        .filter(col("months") >= min_months)
        .drop("spell")
    )


def subsystem_rainfall(rainfall: DataFrame) -> DataFrame:
    """Return mean ``rain_mm`` per subsystem and ``month_no``, weighting stations equally."""
    return (
        filter_with_subsystem(rainfall)
        .filter(is_finite_non_negative("rain_mm"))
        .groupBy("subsystem", month_number("period").alias("month_no"), "station_id")
        .agg(avg("rain_mm").alias("rain_mm"))
        .groupBy("subsystem", "month_no")
        .agg(avg("rain_mm").alias("rain_mm"))
    )


def _has_variance(value: Column) -> Column:
    """Check whether a group's values differ by more than floating-point noise."""
    return F.max(value) - F.min(value) > F.max(value) * 1e-13


def rainfall_hydro_correlation(
    facts: DataFrame, rainfall: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Correlate monthly hydro energy with rainfall lagged by 0 to ``max_lag`` months.

    The Pearson correlation is null with fewer than three pairs or if either series is constant.
    """
    lagged = (
        _hydro_totals(facts, month_number("period").alias("hydro_month"))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("month_no", col("hydro_month") - col("lag_months"))
        .join(subsystem_rainfall(rainfall), ["subsystem", "month_no"], "left")
    )
    rain = col("rain_mm")
    hydro = when(rain.isNotNull(), col("gwh"))
    pearson = try_divide(covar_pop(hydro, rain), stddev_pop(hydro) * stddev_pop(rain))
    return lagged.groupBy("subsystem", "lag_months").agg(
        count(rain).cast("int").alias("pairs"),
        when(
            (count(rain) >= 3) & _has_variance(hydro) & _has_variance(rain), pearson
        ).alias("correlation"),
    )
