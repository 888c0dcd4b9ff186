"""Incrementally update the fact table and the annual mart as declarations arrive.

Both tables use the same layout as the batch jobs, so revisions, backfills and reports can run
against the same directory between micro-batches.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import exact_sum
from wattmix.operators.cleaning import clean_and_enrich, filter_with_period
from wattmix.operators.marts import ANNUAL_SCHEMA, annual_shares
from wattmix.operators.revisions import get_unrevised_facts
from wattmix.plans.fact_store import FactStore
from wattmix.plans.transformation import ANNUAL_MART, FACTS
from wattmix.sources import storage
from wattmix.streaming.running import create_checkpointed_writer

_ANNUAL_WITH_COUNT_SCHEMA = f"{ANNUAL_SCHEMA}, row_count bigint"


def read_annual_mart(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the annual mart. ``row_count`` is only set for years last written by the stream."""
    return storage.read_or_empty(
        spark, storage.table_path(out_dir, ANNUAL_MART), _ANNUAL_WITH_COUNT_SCHEMA
    )


def _merge_annual_totals(
    new_facts: DataFrame, store: FactStore, existing_mart: DataFrame
) -> DataFrame:
    """Merge ``new_facts`` with the ``existing_mart`` rows into totals by year and source."""
    if years_to_recompute := storage.collect_partition_values(
        existing_mart.filter("row_count IS NULL"), "year"
    ):
        # A batch job rewrote these years without row counts, so recompute them once from the facts.
        new_facts = new_facts.unionByName(
            store.facts().filter(col("year").isin(years_to_recompute))[
                new_facts.columns
            ]
        )
    deltas = filter_with_period(new_facts).selectExpr(
        "year", "source", "1L AS row_count", "gwh AS total_gwh"
    )
    partial_totals = deltas.union(
        existing_mart.dropna(subset="row_count")[deltas.columns]
    )
    return partial_totals.groupBy("year", "source").agg(
        F.sum("row_count").alias("row_count"), exact_sum("total_gwh").alias("total_gwh")
    )


def maintain_annual_mart(
    raw: DataFrame, taxonomy: DataFrame, out_dir: str
) -> list[DataStreamWriter]:
    """Append cleaned declarations to the fact table and update the affected years of the mart.

    Late declarations are always accepted, but an existing revision for the month takes precedence.
    Each micro-batch stages its facts and mart rows before publishing them, so a retried batch
    completes the publish without creating duplicates.
    """
    store = FactStore(out_dir, taxonomy)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        staging_dir = posixpath.join(
            out_dir, "checkpoints", ANNUAL_MART, "prepared", str(batch_id)
        )
        staged_facts_path, staged_mart_path = (
            storage.table_path(staging_dir, name) for name in (FACTS, ANNUAL_MART)
        )
        if not storage.is_write_complete(spark, staged_mart_path):
            cleaned_df = get_unrevised_facts(
                clean_and_enrich(batch_df, taxonomy), store.applied()
            )
            new_facts = storage.write_table(
                cleaned_df, staged_facts_path, "year"
            ).read()
            year_filter = expr("string(year)").isin(
                storage.list_partitions(spark, staged_facts_path, "year")
            )
            totals = _merge_annual_totals(
                new_facts, store, read_annual_mart(spark, out_dir).filter(year_filter)
            )
            storage.write_table(annual_shares(totals, taxonomy), staged_mart_path)
        storage.move_partitions(
            spark, staged_facts_path, storage.table_path(out_dir, FACTS)
        )
        staged_mart = spark.read.schema(_ANNUAL_WITH_COUNT_SCHEMA).parquet(
            staged_mart_path
        )
        storage.overwrite_partitions(
            staged_mart, storage.table_path(out_dir, ANNUAL_MART), "year"
        )

    return [
        create_checkpointed_writer(raw, out_dir, ANNUAL_MART).foreachBatch(
            process_batch
        )
    ]
