"""Alerts on individual meter messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import is_finite, positive_or_null
from wattmix.functions.dates import month_start
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.readings import INSTANT
from wattmix.sources.storage import append_if_absent, read_or_empty, table_path
from wattmix.streaming.running import create_checkpointed_writer

CAPACITY_ALERTS_TABLE = "capacity_alerts"

_ALERT_SCHEMA = f"""
    reading_id bigint, plant_id bigint, unit_id bigint, {INSTANT} timestamp_ntz,
    val_geracao double, capacity_mw double"""


def append_deduplicated(
    messages: DataFrame, out_dir: str, table_name: str
) -> DataStreamWriter:
    """Append messages to a table, deduplicating by ``reading_id`` however late duplicates arrive.

    The target table acts as the state: each batch is checked against its event-time month partitions.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with_month_df = batch_df.withColumn("month", month_start(INSTANT))
        append_if_absent(
            with_month_df, table_path(out_dir, table_name), "reading_id", "month"
        )

    return create_checkpointed_writer(messages, out_dir, table_name).foreachBatch(
        append_batch
    )


def alert_over_capacity(
    messages: DataFrame, register: DataFrame, out_dir: str
) -> list[DataStreamWriter]:
    """Flag messages above their plant's registered capacity. Corrections do not retract alerts."""
    capacities = register.select(
        "plant_id", (positive_or_null("capacity_kw") / 1000).alias("capacity_mw")
    )
    alerts = (
        messages.filter(is_finite("val_geracao"))
        .join(broadcast_if_small(capacities), "plant_id")
        .filter("val_geracao > capacity_mw")
        .select(
            "reading_id", "plant_id", "unit_id", INSTANT, "val_geracao", "capacity_mw"
        )
    )
    return [append_deduplicated(alerts, out_dir, CAPACITY_ALERTS_TABLE)]


def read_capacity_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all capacity alerts written so far."""
    return read_or_empty(
        spark, table_path(out_dir, CAPACITY_ALERTS_TABLE), _ALERT_SCHEMA
    )
