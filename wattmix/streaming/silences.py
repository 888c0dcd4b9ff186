"""Alerts on meters that stop reporting on time.

A unit is on time for a timestamp if any message for it arrives within six hours. On-time messages
are grouped into sessions, and a silence is the gap after a session. Messages arrive in
``received_at`` order, so anything more than six hours before the newest one is final. The state
holds each unit's non-finalized sessions: a row or two per unit, however long the feed has run. It
alternates between two directories so that a retried batch can still read its input state.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lead, when
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.dates import hour_number, hours_interval
from wattmix.operators.readings import INSTANT, received_within
from wattmix.operators.spreading import estimate_input_rows, repartition_if_large
from wattmix.session import run_concurrently
from wattmix.sources.storage import read_or_empty, table_path, write_table
from wattmix.streaming.running import create_checkpointed_writer

SILENCES_TABLE = "silences"
ON_TIME_HOURS = 6
# Session gap: consecutive on-time readings this far apart have at least three missing hours between them.
GAP_HOURS = 4

_HOURS_PER_WEEK = 7 * 24
_ALERT_COLUMNS = ["unit_id", "last_heard", "heard_again"]
_ALERT_SCHEMA = "unit_id bigint, last_heard timestamp_ntz, heard_again timestamp_ntz"
_SESSION_SCHEMA = (
    f"{_ALERT_SCHEMA}, heard_since timestamp_ntz, received_at timestamp_ntz"
)


def _is_finalized(sessions: DataFrame) -> Column:
    """Return whether the gap after a session ended too long ago for any new message to shorten it."""
    max_received_at = sessions.agg(F.max("received_at")).scalar()
    return (
        col("heard_again") + hours_interval(ON_TIME_HOURS) <= max_received_at
    ).eqNullSafe(True)


def _merge_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's sessions that overlap or are less than ``GAP_HOURS`` apart."""
    window = Window.partitionBy(*keys).orderBy("heard_since")
    previous_end = F.max("last_heard").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("heard_since") >= previous_end + hours_interval(GAP_HOURS)
    return (
        sessions.withColumn("after_silence", is_new_session)
        .withColumn("stretch", count_if("after_silence").over(window))
        .groupBy(*keys, "stretch")
        .agg(
            F.min("heard_since").alias("heard_since"),
            F.max("last_heard").alias("last_heard"),
            F.max("received_at").alias("received_at"),
        )
        .drop("stretch")
    )


def _build_weekly_sessions(batch: DataFrame, bucket_count: int) -> DataFrame:
    """Sessionize a batch per unit and week, so that no task processes a unit's whole history."""
    keys = ["unit_id", "week"]
    hour = hour_number(INSTANT)
    messages = repartition_if_large(
        batch.withColumn("week", floor(hour / _HOURS_PER_WEEK)), keys, bucket_count
    )
    # A session gap can't fit inside a GAP_HOURS bucket, so its min and max timestamps are sufficient.
    buckets = messages.groupBy(*keys, floor(hour / GAP_HOURS)).agg(
        F.min(INSTANT).alias("heard_since"),
        F.max(INSTANT).alias("last_heard"),
        F.max("received_at").alias("received_at"),
    )
    return _merge_sessions(buckets, keys).drop("week")


def _update_sessions(previous_state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the session state, closing finalized gaps since they are already written."""
    session_end = when(_is_finalized(previous_state), col("heard_again")).otherwise(
        col("last_heard")
    )
    previous_sessions = previous_state.withColumn("last_heard", session_end).drop(
        "heard_again"
    )
    # Size partitions by time buckets, not messages. This estimate assumes an hourly feed, but no
    # feed has more than one bucket per message, so task size is bounded either way.
    bucket_count = batch.count() // GAP_HOURS
    sessions = previous_sessions.unionByName(
        _build_weekly_sessions(batch, bucket_count)
    )
    by_unit = repartition_if_large(
        sessions, ["unit_id"], estimate_input_rows(previous_state) + bucket_count
    )
    next_start = lead("heard_since").over(
        Window.partitionBy("unit_id").orderBy("heard_since")
    )
    return _merge_sessions(by_unit, ["unit_id"]).withColumn("heard_again", next_start)


def alert_on_silence(messages: DataFrame, out_dir: str) -> list[DataStreamWriter]:
    """Maintain a table with one row per silence; ``heard_again`` is null while it is ongoing.

    Each batch adds a partition with the silences it finalizes and overwrites the 'open' partition,
    which holds those that are ongoing or may still be shortened.
    """

    def get_state_path(batch_id: int) -> str:
        return table_path(out_dir, f"{SILENCES_TABLE}_state_{batch_id % 2}")

    def write_alerts(silences: DataFrame, partition: int | str) -> None:
        path = posixpath.join(
            table_path(out_dir, SILENCES_TABLE), f"settled_in={partition}"
        )
        write_table(silences.select(_ALERT_COLUMNS), path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_state = read_or_empty(
            spark, get_state_path(batch_id - 1), _SESSION_SCHEMA
        )
        sessions = write_table(
            _update_sessions(previous_state, batch), get_state_path(batch_id)
        ).read()
        is_finalized = _is_finalized(sessions)
        max_event_time = sessions.agg(F.max("last_heard")).scalar()
        is_overdue = col("last_heard") + hours_interval(GAP_HOURS) <= max_event_time
        run_concurrently(
            spark,
            lambda: write_alerts(sessions.filter(is_finalized), batch_id),
            lambda: write_alerts(sessions.filter(is_overdue & ~is_finalized), "open"),
        )

    on_time = messages.filter(received_within(ON_TIME_HOURS)).select(
        "unit_id", INSTANT, "received_at"
    )
    return [
        create_checkpointed_writer(on_time, out_dir, SILENCES_TABLE).foreachBatch(
            process_batch
        )
    ]


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all silences detected so far, both finalized and open."""
    schema = f"{_ALERT_SCHEMA}, settled_in string"
    return read_or_empty(spark, table_path(out_dir, SILENCES_TABLE), schema).select(
        _ALERT_COLUMNS
    )
