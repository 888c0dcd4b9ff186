"""Incremental aggregates over the streaming meter feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import exact_sum, percent
from wattmix.functions.dates import day_of, hour_start, hours_interval
from wattmix.operators.cleaning import classify_source, filter_with_subsystem
from wattmix.operators.readings import (
    GENERATION_FEED,
    INSTANT,
    LOAD_FEED,
    FeedColumns,
    add_source,
    get_provisional_readings,
    is_late,
    get_latest_readings,
)
from wattmix.sources.storage import read_or_empty, table_path
from wattmix.streaming.restatement import (
    SIGN_COLUMN,
    IncrementalAggregate,
    signed_count,
    signed_sum,
)

DAILY_GENERATION_TABLE = "daily_generation"
RENEWABLE_SHARE_TABLE = "renewable_share"
LOAD_COVERAGE_TABLE = "load_coverage"

_SCHEMAS = {
    DAILY_GENERATION_TABLE: "plant_id bigint, day date, mwh double, readings bigint, peak_unit_mw double",
    RENEWABLE_SHARE_TABLE: """
        window_start timestamp_ntz, total_mwh double, renewable_mwh double, renewable_pct double""",
    LOAD_COVERAGE_TABLE: """
        subsystem string, hour_start timestamp_ntz, generation_mw double, load_mw double,
        coverage_pct double""",
}
# Include the sign in the meter key so the pre- and post-batch states are deduplicated separately.
_SIGNED_GENERATION_FEED = GENERATION_FEED._replace(meter=(SIGN_COLUMN, "unit_id"))
_SIGNED_COMBINED_FEED = FeedColumns(
    "message_id", (SIGN_COLUMN, "is_load", "meter_id"), "value"
)


def read_totals(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one of the aggregate tables maintained by this module."""
    return read_or_empty(spark, table_path(out_dir, name), _SCHEMAS[name])


def _aggregate_deltas(
    deltas: DataFrame,
    keys: list[str],
    sum_cols: list[str],
    count_cols: list[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum deltas by key, keeping only keys with a positive total in any of ``count_cols``."""
    return (
        deltas.groupBy(keys)
        .agg(
            *[exact_sum(name).alias(name) for name in sum_cols],
            *[F.sum(name).alias(name) for name in count_cols],
            *extra_aggs,
        )
        .filter(" OR ".join(f"{name} > 0" for name in count_cols))
    )


def maintain_daily_generation(
    messages: DataFrame, out_dir: str
) -> list[DataStreamWriter]:
    """Maintain daily energy per plant, applying corrections no matter how late they arrive.

    A maximum can't be retracted, so when a batch overlaps a unit's logged data, that unit's whole
    day is recomputed and replaces the stored aggregate. New hours are added incrementally.
    """
    unit_day_keys = ["plant_id", "unit_id", "day"]
    peak_agg = F.max("peak_unit_mw").alias("peak_unit_mw")

    def compute_deltas(signed_messages: DataFrame) -> DataFrame:
        readings = get_latest_readings(signed_messages, _SIGNED_GENERATION_FEED)
        current_readings = readings.withColumn(
            "mw", when(col(SIGN_COLUMN) > 0, col("mw"))
        )
        return current_readings.groupBy(unit_day_keys).agg(
            exact_sum("mw").alias("mwh"),
            count("mw").alias("readings"),
            F.max("mw").alias("peak_unit_mw"),
            (F.min(SIGN_COLUMN) < 0).alias("restated"),
        )

    def merge_deltas(deltas: DataFrame) -> DataFrame:
        is_restated = col("restated").eqNullSafe(True)
        is_current = is_restated == F.max(is_restated).over(
            Window.partitionBy(unit_day_keys)
        )
        current_deltas = deltas.withColumn("stands", is_current).filter("stands")
        return _aggregate_deltas(
            current_deltas, unit_day_keys, ["mwh"], ["readings"], peak_agg
        )

    def compute_totals(unit_days: DataFrame) -> DataFrame:
        return _aggregate_deltas(
            unit_days, ["plant_id", "day"], ["mwh"], ["readings"], peak_agg
        )

    projected = messages.select(
        "reading_id", "plant_id", "unit_id", INSTANT, "val_geracao"
    )
    aggregate = IncrementalAggregate(
        out_dir,
        DAILY_GENERATION_TABLE,
        scope=["unit_id", "day"],
        changes=compute_deltas,
        fold=merge_deltas,
        totals=compute_totals,
        moment="day",
    )
    return [aggregate.maintain(projected.withColumn("day", day_of(INSTANT)))]


def maintain_renewable_share(
    messages: DataFrame,
    labels: DataFrame,
    taxonomy: DataFrame,
    out_dir: str,
    window_hours: int = 24,
    slide_hours: int = 6,
) -> list[DataStreamWriter]:
    """Maintain the renewable share of provisional readings over sliding windows.

    Readings are pre-aggregated per slide, so only those sums are exploded into overlapping windows.
    """
    if window_hours % slide_hours or 24 % slide_hours:
        raise ValueError("Both the window and the day must be a whole number of slides")

    def compute_deltas(signed_messages: DataFrame) -> DataFrame:
        starts = [
            col("slide") - hours_interval(offset)
            for offset in range(0, window_hours, slide_hours)
        ]
        return (
            get_provisional_readings(signed_messages, _SIGNED_GENERATION_FEED)
            .groupBy(hour_start(INSTANT, every=slide_hours).alias("slide"))
            .agg(
                signed_sum("mw").alias("total_mwh"),
                signed_sum("mw", "is_renewable").alias("renewable_mwh"),
                signed_count().alias("readings"),
            )
            .withColumn("window_start", explode(array(starts)))
            .drop("slide")
        )

    def merge_deltas(deltas: DataFrame) -> DataFrame:
        return _aggregate_deltas(
            deltas, ["window_start"], ["total_mwh", "renewable_mwh"], ["readings"]
        )

    def compute_totals(windows: DataFrame) -> DataFrame:
        return windows.withColumn(
            "renewable_pct", percent("renewable_mwh", "total_mwh")
        )

    projected = classify_source(add_source(messages, labels), taxonomy).select(
        "reading_id", "unit_id", INSTANT, "val_geracao", is_late(), "is_renewable"
    )
    aggregate = IncrementalAggregate(
        out_dir,
        RENEWABLE_SHARE_TABLE,
        scope=["unit_id", INSTANT],
        changes=compute_deltas,
        fold=merge_deltas,
        totals=compute_totals,
        moment="window_start",
    )
    return [aggregate.maintain(projected)]


def _to_common_schema(messages: DataFrame, feed: FeedColumns) -> DataFrame:
    return messages.select(
        lit(feed is LOAD_FEED).alias("is_load"),
        col(feed.message_id).alias("message_id"),
        col(*feed.meter).alias("meter_id"),
        col(feed.value).alias("value"),
        INSTANT,
        "nom_subsistema",
        is_late(),
    )


def maintain_load_coverage(
    generation: DataFrame, load: DataFrame, out_dir: str
) -> list[DataStreamWriter]:
    """Maintain hourly generation as a percentage of load per subsystem, from provisional readings.

    Both feeds write deltas to one table, so an hour appears once it has both generation and load
    data, no matter how far either feed lags behind the other.
    """
    subsystem_hour_keys = ["subsystem", "hour_start"]

    def compute_deltas(signed_messages: DataFrame) -> DataFrame:
        return (
            filter_with_subsystem(
                get_provisional_readings(signed_messages, _SIGNED_COMBINED_FEED)
            )
            .withColumn("hour_start", hour_start(INSTANT))
            .groupBy(subsystem_hour_keys)
            .agg(
                signed_sum("mw", "NOT is_load").alias("generation_mw"),
                signed_sum("mw", "is_load").alias("load_mw"),
                signed_count("NOT is_load").alias("readings"),
                signed_count("is_load").alias("loads"),
            )
        )

    def merge_deltas(deltas: DataFrame) -> DataFrame:
        return _aggregate_deltas(
            deltas,
            subsystem_hour_keys,
            ["generation_mw", "load_mw"],
            ["readings", "loads"],
        )

    def compute_totals(hourly: DataFrame) -> DataFrame:
        matched_hours = hourly.filter("readings > 0 AND loads > 0")
        return matched_hours.withColumn(
            "coverage_pct", percent("generation_mw", "load_mw")
        )

    aggregate = IncrementalAggregate(
        out_dir,
        LOAD_COVERAGE_TABLE,
        scope=["is_load", "meter_id", INSTANT],
        changes=compute_deltas,
        fold=merge_deltas,
        totals=compute_totals,
        moment="hour_start",
    )
    messages = _to_common_schema(generation, GENERATION_FEED)
    return [aggregate.maintain(messages.union(_to_common_schema(load, LOAD_FEED)))]
