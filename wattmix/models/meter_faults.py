"""Meter fault detection against baselines built from each unit's own history.

- A spike is a reading far above both its neighbours and the unit's usual range for that hour.
- A frozen meter repeats one value for longer than chance would explain. Zero indicates an outage
  and full output indicates saturation, so neither counts.
- A drifting meter diverges steadily from the other units of its source and subsystem, which
  share its weather and seasonality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    nullif,
    percentile_approx,
    regr_r2,
    regr_slope,
    sequence,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from wattmix.functions.dates import day_of, week_start
from wattmix.operators.readings import INSTANT, add_source
from wattmix.operators.series import find_runs
from wattmix.sources.scratch import materialize
from wattmix.vocabulary import OTHER

_QUANTILE_ACCURACY = 500
_MIN_READINGS_PER_HOUR = 5

# A spike exceeds its neighbours by the factor and its hourly high by the margin, or the unit's peak
# by the factor. A small share of the peak is tolerated to avoid false positives at dawn and dusk.
_SPIKE_FACTOR = 3.0
_SPIKE_MARGIN = 1.25
_SPIKE_MIN_SHARE_OF_PEAK = 0.02

_FROZEN_MIN_READINGS = 6
_FROZEN_MAX_CHANCE = 1e-7
# Above this repeat rate the meter has been frozen throughout, so the probability test is bypassed.
_FULLY_FROZEN_MIN_SHARE = 0.98

# A drift is a run of weeks whose offset from the peers closely fits a steep enough linear trend.
_DRIFT_WEEKS = 10
_DRIFT_MIN_WEEKS = 6
_DRIFT_MIN_PEERS = 3
_DRIFT_MIN_WEEKLY_RATE = 0.025
_DRIFT_MIN_R_SQUARED = 0.95


def _fault_columns(
    kind: str, start: str, end: str, count: Column, actual: str, expected: str
) -> list[Column]:
    return [
        col("unit_id"),
        lit(kind).alias("fault"),
        col(start).alias("started_at"),
        col(end).alias("ended_at"),
        count.cast("bigint").alias("readings"),
        col(actual).alias("observed_mw"),
        col(expected).alias("expected_mw"),
    ]


def _with_adjacent_readings(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare each reading with the previous and next readings of the same unit and week.

    ``held`` is the value of readings that may be part of a frozen run, 0 for the reading that
    ends one, and null for all others (the vast majority), which run detection can skip.
    """
    week_window = Window.partitionBy("unit_id", "monday").orderBy(INSTANT)
    mw = col("mw")
    prev_mw = lag("mw").over(week_window)
    next_mw = lead("mw").over(week_window)
    differs_from_neighbours = ((mw != prev_mw) & (mw != next_mw)).eqNullSafe(True)
    prev_changed = prev_mw != lag("mw", 2).over(week_window)
    return (
        add_source(readings, labels, unlisted=None)
        .withColumn("monday", week_start(INSTANT))
        .select(
            "unit_id",
            INSTANT,
            "monday",
            "mw",
            "source",
            "subsystem",
            greatest(prev_mw, next_mw).alias("neighbour"),
            (mw == prev_mw).alias("repeats"),
            when(~differs_from_neighbours, mw)
            .when(prev_changed, None)
            .otherwise(0.0)
            .alias("held"),
        )
    )


def _hourly_baselines(producing: DataFrame) -> DataFrame:
    """Compute the ``usual`` and ``high`` output while producing, per unit and hour of day.

    Both are computed in log space, which is robust to rare spikes. Each row also has the unit's
    ``peak`` (its maximum ``high``) and its probability of repeating a value.
    """
    unit_window = Window.partitionBy("unit_id")
    log_mw = log("mw")
    peak = F.max("high").over(unit_window)
    high = exp(avg(log_mw) + stddev_pop(log_mw))
    return (
        producing.groupBy("unit_id", hour(INSTANT).alias("hour"))
        .agg(
            exp(avg(log_mw)).alias("usual"),
            when(F.count("*") >= _MIN_READINGS_PER_HOUR, high).alias("high"),
            F.count("*").alias("count"),
            count_if("repeats").alias("repeats"),
        )
        .select(
            "unit_id",
            "hour",
            least("usual", peak).alias("usual"),
            coalesce("high", peak).alias("high"),
            peak.alias("peak"),
            (
                F.sum("repeats").over(unit_window) / F.sum("count").over(unit_window)
            ).alias("repeat_chance"),
        )
    )


def _is_spike() -> Column:
    excess = col("mw") - col("peak") * _SPIKE_MIN_SHARE_OF_PEAK
    neighbour = coalesce(nullif("neighbour", lit(0.0)), "high")
    above_hourly_high = excess > col("high") * _SPIKE_MARGIN
    above_neighbours = col("mw") > neighbour * _SPIKE_FACTOR
    above_peak = excess > col("peak") * _SPIKE_FACTOR
    return ((above_hourly_high & above_neighbours) | above_peak).eqNullSafe(True)


def _weekly_unit_levels(scored: DataFrame) -> DataFrame:
    """Aggregate non-spike readings per unit and week; ``level`` is log(output / usual output)."""
    aggregations = {
        "first_at": (F.min, INSTANT),
        "last_at": (F.max, INSTANT),
        "count": (F.sum, lit(1)),
        "mwh": (F.sum, "mw"),
        "usual_mwh": (F.sum, "usual"),
        "max_mw": (F.max, "mw"),
        "repeat_chance": (F.max, "repeat_chance"),
    }
    label_cols = ["source", "subsystem"]
    most_frequent = F.max(struct("count", *label_cols))
    return (
        scored.filter(~_is_spike())
        .groupBy("unit_id", "monday", *label_cols)
        .agg(
            *[
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in aggregations.items()
            ]
        )
        .groupBy("unit_id", floor(unix_date("monday") / 7).alias("week"))
        .agg(
            *[most_frequent[name].alias(name) for name in label_cols],
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()],
        )
        .withColumn("level", log(col("mwh") / col("usual_mwh")))
    )


def _detect_frozen_meters(readings: DataFrame, unit_stats: DataFrame) -> DataFrame:
    run_probability = F.pow("repeat_chance", col("length") - 1)
    is_fully_frozen = col("repeat_chance") > _FULLY_FROZEN_MIN_SHARE
    is_improbable = (col("state") < col("full_output")) & (
        run_probability < _FROZEN_MAX_CHANCE
    )
    return (
        find_runs(readings.dropna(subset="held"), col("held"), _FROZEN_MIN_READINGS)
        .join(unit_stats, "unit_id")
        .filter((col("state") > 0) & (is_improbable | is_fully_frozen))
        .select(
            _fault_columns(
                "frozen", "started_at", "ended_at", col("length"), "state", "usual"
            )
        )
    )


def _detect_drift(weekly_levels: DataFrame) -> DataFrame:
    """Find windows of weeks in which a unit diverges linearly from its peers, merging overlaps."""
    peer_keys = ["source", "subsystem", "week"]
    peer_levels = (
        weekly_levels.groupBy(peer_keys)
        .agg(
            percentile_approx("level", 0.5, _QUANTILE_ACCURACY).alias("peer_level"),
            F.count("*").alias("peers"),
        )
        .filter(col("peers") >= _DRIFT_MIN_PEERS)
    )
    offset = col("level") - col("peer_level")
    unit_window = Window.partitionBy("unit_id").orderBy("week")
    trailing_window = unit_window.rangeBetween(1 - _DRIFT_WEEKS, 0)
    has_trailing_drift = (
        (F.count("*").over(trailing_window) >= _DRIFT_MIN_WEEKS)
        & (
            F.abs(regr_slope(offset, "week").over(trailing_window))
            >= _DRIFT_MIN_WEEKLY_RATE
        )
        & (regr_r2(offset, "week").over(trailing_window) >= _DRIFT_MIN_R_SQUARED)
    )
    leading_window = unit_window.rangeBetween(0, _DRIFT_WEEKS - 1)
    return (
        weekly_levels.join(peer_levels, peer_keys)
        .withColumn("ends_a_drift", has_trailing_drift.eqNullSafe(True))
        .withColumn("drifting", bool_or("ends_a_drift").over(leading_window))
        .withColumn("stretch", count_if(~col("drifting")).over(unit_window))
        .filter("drifting")
        .groupBy("unit_id", "stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("count").alias("count"),
            max_by(col("mwh") / col("count"), "week").alias("last_mw"),
            exp(max_by(offset, "week") - min_by(offset, "week")).alias("gain"),
        )
        .withColumn("undrifted_mw", col("last_mw") / col("gain"))
        .select(
            _fault_columns(
                "drift", "first_at", "last_at", col("count"), "last_mw", "undrifted_mw"
            )
        )
    )


def detect_faults(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per fault, with its time range and the observed and expected power.

    For a drift, both values are means over its last week.
    """
    readings = materialize(_with_adjacent_readings(readings, labels), "readings")
    producing = readings.filter(col("mw") > 0)
    baselines = materialize(_hourly_baselines(producing), "norms")
    scored = producing.withColumn("hour", hour(INSTANT)).join(
        baselines, ["unit_id", "hour"]
    )
    weekly_levels = materialize(_weekly_unit_levels(scored), "unit-weeks")
    units = weekly_levels.groupBy("unit_id").agg(
        max_by("source", struct("count", "week")).alias("source"),
        F.max("max_mw").alias("full_output"),
        (F.sum("usual_mwh") / F.sum("count")).alias("usual"),
        F.max("repeat_chance").alias("repeat_chance"),
    )
    units = materialize(units, "units")
    spikes = scored.filter(_is_spike()).select(
        _fault_columns("spike", INSTANT, INSTANT, lit(1), "mw", "usual")
    )
    faults = spikes.unionByName(_detect_frozen_meters(readings, units)).unionByName(
        _detect_drift(weekly_levels)
    )
    unit_sources = units.select("unit_id", "source")
    return faults.join(unit_sources, "unit_id", "left").fillna({"source": OTHER})


def exclude_faulty_readings(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Drop readings that fall within a fault of their unit.

    Faults are exploded to one row per day, so the range join runs as an equi-join on unit and day.
    """
    days = explode(sequence(day_of("started_at"), day_of("ended_at")))
    fault_days = faults.select(
        col("unit_id").alias("faulty_unit"),
        days.alias("faulty_day"),
        "started_at",
        "ended_at",
    )
    same_unit_and_day = f"unit_id = faulty_unit AND date({INSTANT}) = faulty_day"
    join_condition = expr(
        f"{same_unit_and_day} AND {INSTANT} BETWEEN started_at AND ended_at"
    )
    return readings.join(
        materialize(fault_days, "fault-days"), join_condition, "left_anti"
    )
