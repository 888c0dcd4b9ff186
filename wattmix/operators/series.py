"""Gap filling and run detection (gaps and islands) on each unit's time series of readings.

No window partition holds a unit's full history. Each series is partitioned by week and processed
in parallel, and only the two boundaries of each week are merged in a per-unit window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from wattmix.functions.dates import hour_from_number, hour_number, week_start
from wattmix.operators.readings import INSTANT
from wattmix.operators.spreading import estimate_input_rows, repartition_if_large

_HOURS_PER_WEEK = 7 * 24


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return null for week-boundary rows, so they share a partition, and the week otherwise."""
    return when(~is_boundary, col("week"))


def find_runs(readings: DataFrame, state: Column, min_length: int) -> DataFrame:
    """Find each unit's maximal runs of at least ``min_length`` readings with the same ``state``.

    Returns ``unit_id``, ``state``, ``started_at``, ``ended_at``, ``length`` and ``next_at``, the
    timestamp of the first reading after the run. The state must not be null.
    """
    ts, state_col = col(INSTANT), col("state")
    week_window = Window.partitionBy("unit_id", "week").orderBy(ts)
    run_boundaries = (
        readings.select(
            "unit_id", ts, state.alias("state"), week_start(INSTANT).alias("week")
        )
        .withColumns(
            {
                "place": row_number().over(week_window),
                "starts": ~state_col.eqNullSafe(lag(state_col).over(week_window)),
                "ends": ~state_col.eqNullSafe(lead(state_col).over(week_window)),
                "next_at": lead(ts).over(week_window),
            }
        )
        .filter("starts OR ends")
    )

    def at_start(column: str) -> Column:
        return when(col("starts"), col(column)).otherwise(lag(column).over(week_window))

    is_first_in_week = col("first_place") == 1
    is_week_boundary = is_first_in_week | col("next_at").isNull()
    length = col("place") - col("first_place") + 1
    segments = (
        run_boundaries.withColumns(
            {"started_at": at_start(INSTANT), "first_place": at_start("place")}
        )
        .filter(col("ends") & (is_week_boundary | (length >= min_length)))
        .withColumn("lane", _boundary_partition_key(is_week_boundary))
    )
    merge_window = Window.partitionBy("unit_id", "lane").orderBy(ts)
    return (
        segments.withColumns(
            {
                "continues": is_first_in_week
                & state_col.eqNullSafe(lag(state_col).over(merge_window)),
                "next_at": coalesce("next_at", lead("started_at").over(merge_window)),
            }
        )
        .withColumn("run", count_if(~col("continues")).over(merge_window))
        .groupBy("unit_id", "lane", "run", "state")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max(ts).alias("ended_at"),
            F.sum(length).alias("length"),
            max_by("next_at", ts).alias("next_at"),
        )
        .filter(col("length") >= min_length)
        .drop("lane", "run")
    )


def unit_outages(readings: DataFrame, min_readings: int = 24) -> DataFrame:
    """Find each unit's runs of zero readings. Missing hours neither end a run nor count in it."""
    runs = find_runs(readings, col("mw") == 0, min_readings)
    return runs.filter("state").select(
        "unit_id",
        "started_at",
        "ended_at",
        col("length").alias("zero_readings"),
        col("next_at").alias("resumed_at"),
    )


def _find_gaps(hourly: DataFrame) -> DataFrame:
    """Return the last measured hour before each gap, with the ``next`` measured hour and value."""
    point = struct("hour", "mw")
    precedes_gap = col("next.hour") > col("hour") + 1
    is_boundary = (col("place") == 1) | col("next").isNull()
    week_window = Window.partitionBy("unit_id", "week").orderBy("hour")
    merge_window = Window.partitionBy(
        "unit_id", _boundary_partition_key(is_boundary)
    ).orderBy("hour")
    return (
        hourly.withColumns(
            {
                "place": row_number().over(week_window),
                "next": lead(point).over(week_window),
            }
        )
        .filter(precedes_gap | is_boundary)
        .withColumn("next", coalesce("next", lead(point).over(merge_window)))
        .filter(precedes_gap)
    )


def fill_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each unit to a complete hourly series between its first and last reading.

    Each hour is marked 'measured', 'filled' (linearly interpolated over a short gap) or 'missing'.
    """
    hour = col("hour")
    by_week = (
        readings.select("unit_id", hour_number(INSTANT).alias("hour"), "mw").withColumn(
            "week", floor(hour / _HOURS_PER_WEEK)
        )
        # The hourly average and the per-week gap detection reuse this one shuffle.
        .repartition("unit_id", "week")
    )
    hourly = (
        repartition_if_large(
            by_week, ["unit_id", "week"], estimate_input_rows(readings)
        )
        .groupBy("unit_id", "week", "hour")
        .agg(avg("mw").alias("mw"))
    )

    # Explode gaps in one-week chunks, so a date that is off by centuries can't build a huge array.
    gap_end = col("next.hour") - 1
    chunk_start = col("step")
    chunk_starts = sequence(hour + 1, gap_end, lit(_HOURS_PER_WEEK))
    chunk_hours = sequence(
        chunk_start, least(chunk_start + (_HOURS_PER_WEEK - 1), gap_end)
    )
    is_short_gap = gap_end - hour <= max_gap_hours
    interpolated_mw = expr("mw + (next.mw - mw) * (absent - hour) / (next.hour - hour)")
    gap_rows = (
        _find_gaps(hourly)
        .withColumn("step", explode(chunk_starts))
        .withColumn("absent", explode(chunk_hours))
        .select(
            "unit_id",
            col("absent").alias("hour"),
            when(is_short_gap, interpolated_mw).alias("mw"),
            when(is_short_gap, "filled").otherwise("missing").alias("quality"),
        )
    )
    measured_rows = hourly.select(
        "unit_id", "hour", "mw", lit("measured").alias("quality")
    )
    return measured_rows.unionByName(gap_rows).select(
        "unit_id", hour_from_number("hour").alias("hour_start"), "mw", "quality"
    )
