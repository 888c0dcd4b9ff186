"""Health metrics for the streaming meter feed, by arrival day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import is_finite_non_negative
from wattmix.functions.dates import day_of, seconds_between
from wattmix.operators.readings import INSTANT, is_late
from wattmix.sources.storage import read_or_empty, table_path
from wattmix.streaming.alerts import append_deduplicated
from wattmix.streaming.restatement import (
    SIGN_COLUMN,
    IncrementalAggregate,
    signed_count,
)

FEED_HEALTH_TABLE = "feed_health"
LATE_MESSAGES_TABLE = "late_messages"

_SCOPE_COLUMNS = ["unit_id", INSTANT]
_COUNT_COLUMNS = (
    "deliveries",
    "messages",
    "corrections",
    "late_messages",
    "unusable_messages",
)


def _compute_deltas(signed: DataFrame) -> DataFrame:
    """Compute daily metric deltas from signed messages.

    Every message is first counted as a correction, then the original (the lowest ``reading_id``
    for each unit and timestamp) is subtracted.
    """
    message_columns = ["reading_id", "day", "is_late", "is_unusable", "delay_seconds"]
    message_deltas = (
        signed.groupBy(SIGN_COLUMN, *_SCOPE_COLUMNS, *message_columns)
        .count()
        .groupBy("day")
        .agg(
            F.sum(col(SIGN_COLUMN) * col("count")).alias("deliveries"),
            signed_count().alias("messages"),
            signed_count().alias("corrections"),
            signed_count("is_late").alias("late_messages"),
            signed_count("is_unusable").alias("unusable_messages"),
            F.max("delay_seconds").alias("max_delay_seconds"),
        )
    )
    correction_adjustments = (
        signed.groupBy(SIGN_COLUMN, *_SCOPE_COLUMNS)
        .agg(min_by("day", "reading_id").alias("day"))
        .groupBy("day")
        .agg((-signed_count()).alias("corrections"))
    )
    return message_deltas.unionByName(correction_adjustments, allowMissingColumns=True)


def _aggregate_daily_deltas(bookings: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return bookings.groupBy("day").agg(
        *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


def monitor_feed(messages: DataFrame, out_dir: str) -> list[DataStreamWriter]:
    """Count deliveries, corrections, late and invalid messages, and store deduplicated late messages."""
    flagged_df = messages.select(
        "reading_id",
        "unit_id",
        INSTANT,
        day_of("received_at").alias("day"),
        is_late(),
        (~is_finite_non_negative("val_geracao").eqNullSafe(True)).alias("is_unusable"),
        seconds_between(INSTANT, "received_at").cast("bigint").alias("delay_seconds"),
    )
    health_aggregate = IncrementalAggregate(
        out_dir,
        FEED_HEALTH_TABLE,
        scope=_SCOPE_COLUMNS,
        changes=_compute_deltas,
        fold=_aggregate_daily_deltas,
        totals=lambda daily_df: daily_df,
        moment="day",
    )
    return [
        health_aggregate.maintain(flagged_df),
        append_deduplicated(messages.filter(is_late()), out_dir, LATE_MESSAGES_TABLE),
    ]


def read_feed_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read feed health metrics, one row per arrival day. Only ``deliveries`` counts duplicates."""
    schema = "day date, " + ", ".join(
        f"{name} bigint" for name in (*_COUNT_COLUMNS, "max_delay_seconds")
    )
    return read_or_empty(spark, table_path(out_dir, FEED_HEALTH_TABLE), schema)
