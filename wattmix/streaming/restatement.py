"""Incremental aggregation of meter messages, with retractions for late and out-of-order data.

Corrections arrive weeks late, and messages for the same timestamp can arrive out of order. A
watermark would drop them, and a state store without one would have to hold the whole feed. Instead,
messages are logged to Parquet and each batch looks up only the few that share its keys. It retracts
their previous contribution (sign -1) and adds their new one, including the batch itself (sign +1).

The log, deltas and totals are partitioned by day, and a batch reads only the affected partitions.
Stored rows carry their ``batch_id``, so a retried batch overwrites its own output.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.arithmetic import sum_where
from wattmix.functions.dates import day_of
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.readings import INSTANT
from wattmix.operators.spreading import repartition_if_large, estimate_partition_count
from wattmix.session import run_concurrently
from wattmix.sources import storage
from wattmix.sources.scratch import ScratchWorkspace
from wattmix.streaming.running import create_checkpointed_writer

SIGN_COLUMN = "sign"
# Batches are assigned to slots round-robin, which caps the number of log partitions per day.
LOG_SLOTS = 24


def signed_sum(value_col: str, condition: str = "true") -> Column:
    """Return the net change in the sum of ``value_col`` over rows matching ``condition``."""
    return sum_where(condition, f"{value_col} * {SIGN_COLUMN}")


def signed_count(condition: str = "true") -> Column:
    """Return the net change in the number of rows matching ``condition``."""
    return expr(f"sum(if({condition}, {SIGN_COLUMN}, 0))")


@dataclass(frozen=True)
class IncrementalAggregate:
    """An incrementally maintained aggregate, stored as the table ``name`` in ``out_dir``.

    Messages affect one another only if they share the ``scope`` key columns, which must determine
    the event date. ``changes`` converts messages with a ``sign`` column into deltas, ``fold`` merges
    deltas into one row per key, and ``totals`` computes the output rows from those. All three results
    must include the time column named by ``moment``. Large batches are repartitioned by ``scope``
    before ``changes`` runs, so task size stays bounded for groupings that include those columns.
    """

    out_dir: str
    name: str
    scope: list[str]
    changes: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]
    totals: Callable[[DataFrame], DataFrame]
    moment: str

    def maintain(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the table from ``messages``."""
        return create_checkpointed_writer(
            messages, self.out_dir, self.name
        ).foreachBatch(self._process)

    def _path(self, suffix: str) -> str:
        return storage.table_path(self.out_dir, f"{self.name}_{suffix}")

    def _high_water_path(self, batch_id: int) -> str:
        """Return the high-water mark path. Two paths alternate so a retry can read the previous mark."""
        return posixpath.join(self._path("high_water"), f"turn={batch_id % 2}")

    def _log(self, kept: DataFrame, batch: DataFrame, batch_row_count: int) -> None:
        """Rewrite the batch's log slot. Large slots are range-partitioned, which also splits skewed days."""
        slot_rows = kept.unionByName(batch)
        num_partitions = estimate_partition_count(
            batch.sparkSession, kept.count() + batch_row_count
        )
        if num_partitions > 1:
            slot_rows = storage.PrepartitionedRows(
                slot_rows.repartitionByRange(num_partitions, "log_day", *self.scope)
            )
        storage.overwrite_partitions(slot_rows, self._path("log"), "log_day", "slot")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        slot = lit(batch_id % LOG_SLOTS)
        batch_id_col = lit(batch_id).cast("bigint")
        batch = batch.withColumns(
            {"log_day": day_of(INSTANT), "slot": slot, "batch_id": batch_id_col}
        )
        distinct_days = collect_set("log_day").cast("array<string>")
        days, batch_row_count = batch.agg(distinct_days, count("*")).first()
        logged = storage.read_partitions(
            spark, self._path("log"), batch.schema, "log_day", days
        )
        history = logged.filter(col("batch_id") < batch_id)
        high_water_path = self._high_water_path(batch_id - 1)
        event_times = batch.select(INSTANT)
        high_water = storage.read_or_empty(spark, high_water_path, event_times.schema)

        with ScratchWorkspace(spark, "restatement") as workspace:
            signed, row_count = batch.withColumn(SIGN_COLUMN, lit(1)), batch_row_count
            if batch_id > 0:
                # Most messages are newer than the high-water mark and need no log lookup.
                late_messages = batch.filter(
                    col(INSTANT) <= high_water.agg(F.max(INSTANT)).scalar()
                )
                keys = broadcast_if_small(
                    workspace.store(late_messages.select(self.scope).distinct())
                )
                affected = workspace.store(history.join(keys, self.scope, "left_semi"))
                signed = signed.unionByName(
                    affected.withColumn(SIGN_COLUMN, explode(lit([1, -1])))
                )
                row_count += 2 * affected.count()
            signed = repartition_if_large(signed, self.scope, row_count)
            slot_history = history.filter(col("slot") == slot)
            new_high_water = event_times.union(high_water).select(
                F.max(INSTANT).alias(INSTANT)
            )
            run_concurrently(
                spark,
                lambda: self._book(
                    workspace.store(self.changes(signed)), batch_id, workspace
                ),
                lambda: self._log(slot_history, batch, batch_row_count),
                lambda: storage.write_table(
                    new_high_water, self._high_water_path(batch_id)
                ),
            )

    def _book(
        self, changes: DataFrame, batch_id: int, workspace: ScratchWorkspace
    ) -> None:
        """Compact the affected days' stored deltas, add the new ones and recompute those days' totals."""
        spark = changes.sparkSession
        day = day_of(self.moment)
        deltas_path = self._path("bookings")

        def add_day_and_batch_id(df: DataFrame, source_batch_id: int) -> DataFrame:
            return df.withColumns(
                {"day": day, "batch_id": lit(source_batch_id).cast("bigint")}
            )

        new_deltas = add_day_and_batch_id(changes, batch_id)
        days = storage.collect_partition_values(new_deltas, "day")
        stored = storage.read_partitions(
            spark, deltas_path, new_deltas.schema, "day", days
        )
        compacted = add_day_and_batch_id(
            self.fold(stored.filter(col("batch_id") < batch_id)), batch_id - 1
        )
        deltas = workspace.store(
            new_deltas.unionByName(compacted, allowMissingColumns=True)
        )
        totals = self.totals(self.fold(deltas)).withColumn("day", day)
        totals_path = storage.table_path(self.out_dir, self.name)
        run_concurrently(
            spark,
            lambda: storage.overwrite_partitions(deltas, deltas_path, "day"),
            lambda: storage.replace_partitions(totals, totals_path, "day", days),
        )
