"""Streaming ingestion of grid operator responses into the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import exact_sum
from wattmix.sources import responses
from wattmix.sources.responses import FEED_MEASURES, RECORD_SCHEMA
from wattmix.sources.scratch import ScratchWorkspace
from wattmix.sources.storage import overwrite_partitions, read_or_empty, table_path
from wattmix.streaming.running import create_checkpointed_writer

RECORDS_TABLE = "streamed_records"
FAILURES_TABLE = "streamed_failures"


def land_responses(extracts: DataFrame, raw_dir: str) -> list[DataStreamWriter]:
    """Write records from successful responses to the raw zone and quarantine failed responses.

    Each batch overwrites its own partitions in both tables, so retries are idempotent.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchWorkspace(batch.sparkSession, "responses") as workspace:
            parsed = workspace.store(responses.parse_responses(batch))
            records = responses.extract_records(parsed)
            failures = responses.select_failures(parsed)
            for table_name, df in (
                (RECORDS_TABLE, records),
                (FAILURES_TABLE, failures),
            ):
                output_df = df.withColumn("batch_id", lit(batch_id))
                overwrite_partitions(
                    output_df, table_path(raw_dir, table_name), "feed", "batch_id"
                )

    return [
        create_checkpointed_writer(extracts, raw_dir, RECORDS_TABLE).foreachBatch(
            write_batch
        )
    ]


def read_streamed_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all records ingested by the stream."""
    return read_or_empty(spark, table_path(raw_dir, RECORDS_TABLE), RECORD_SCHEMA)


def summarize_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return response and record counts, time range and total MW per feed and year."""
    feed = col("feed")
    mw = coalesce(
        *[when(feed == name, col(field)) for name, field in FEED_MEASURES.items()]
    )
    return (
        read_streamed_records(spark, raw_dir)
        .withColumn("mw", mw)
        .groupBy("feed", "year")
        .agg(
            count_distinct("extract_id").alias("extracts"),
            count("*").alias("records"),
            F.min("din_instante").alias("first_instant"),
            F.max("din_instante").alias("last_instant"),
            exact_sum("mw").alias("total_mw"),
        )
    )
