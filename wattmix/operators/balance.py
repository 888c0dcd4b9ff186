"""Generation and load balance. Each feed is aggregated per timestamp before the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, stack, struct, zeroifnull

from wattmix.functions.arithmetic import add_share, exact_sum
from wattmix.functions.dates import day_of, hours_interval
from wattmix.operators.cleaning import filter_with_subsystem
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.readings import INSTANT, add_source, current_readings
from wattmix.sources.scratch import materialize
from wattmix.vocabulary import SOLAR, WIND

_BALANCE_KEYS = ["subsystem", INSTANT]


def _subsystem_totals(readings: DataFrame, total_col: str, count_col: str) -> DataFrame:
    grouped = filter_with_subsystem(readings).groupBy(_BALANCE_KEYS)
    return grouped.agg(exact_sum("mw").alias(total_col), count("*").alias(count_col))


def generation_load_balance(readings: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute the surplus per subsystem and timestamp. Missing generation or load is null, not zero."""
    generation = _subsystem_totals(readings, "generation_mw", "units")
    load = _subsystem_totals(loads, "load_mw", "areas")
    return generation.join(load, _BALANCE_KEYS, "full").select(
        *_BALANCE_KEYS,
        "generation_mw",
        "load_mw",
        (col("generation_mw") - col("load_mw")).alias("surplus_mw"),
        zeroifnull("units").alias("units"),
        zeroifnull("areas").alias("areas"),
    )


def net_load_ramps(
    readings: DataFrame, loads: DataFrame, labels: DataFrame, ramp_hours: int = 3
) -> DataFrame:
    """Compute the min, max and steepest ramp-up of load minus solar and wind, per subsystem and day."""
    solar_and_wind = add_source(readings, labels).filter(
        col("source").isin(SOLAR, WIND)
    )
    ts = col(INSTANT)
    net_load = (
        generation_load_balance(solar_and_wind, loads)
        .filter("load_mw IS NOT NULL")
        .select(
            *_BALANCE_KEYS, (col("load_mw") - zeroifnull("generation_mw")).alias("mw")
        )
    )
    # Emit each value twice: at its own timestamp and as the ramp's baseline ramp_hours later.
    mw = col("mw")
    null_mw = lit(None).cast("double")
    stack_expr = stack(
        lit(2), ts, mw, null_mw, ts + hours_interval(ramp_hours), null_mw, mw
    )
    return (
        net_load.select("subsystem", stack_expr.alias(INSTANT, "now", "earlier"))
        .groupBy(_BALANCE_KEYS)
        .agg(F.max("now").alias("now"), F.max("earlier").alias("earlier"))
        .filter("now IS NOT NULL")
        .groupBy("subsystem", day_of(INSTANT).alias("day"))
        .agg(
            F.min("now").alias("min_net_mw"),
            F.max("now").alias("max_net_mw"),
            F.max(col("now") - col("earlier")).alias("max_ramp_mw"),
        )
    )


def daily_peaks(loads: DataFrame) -> DataFrame:
    """Return each day's peak national load and its timestamp, taking the earliest on ties."""
    national_load = loads.groupBy(INSTANT).agg(exact_sum("mw").alias("mw"))
    return national_load.groupBy(day_of(INSTANT).alias("day")).agg(
        min_by(INSTANT, struct(-F.round("mw", 9), INSTANT)).alias("peak_at"),
        F.max("mw").alias("peak_load_mw"),
    )


def peak_load_mix(
    messages: DataFrame, loads: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute generation by source at each day's national load peak.

    This takes meter messages rather than readings: it finds the peaks first, so that only the
    messages for one timestamp per day are shuffled to apply corrections.
    """
    peaks = broadcast_if_small(materialize(daily_peaks(loads), "peaks"))
    at_peak = col(INSTANT) == col("peak_at")
    readings = current_readings(messages.join(peaks, at_peak, "left_semi"))
    return (
        add_source(readings, labels)
        .groupBy(INSTANT, "source")
        .agg(exact_sum("mw").alias("generation_mw"))
        .join(peaks, at_peak)
        .select("day", "source", "peak_at", "peak_load_mw", "generation_mw")
        .transform(add_share, "generation_mw", ["day"])
    )
