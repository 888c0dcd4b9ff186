"""Helpers for running streaming jobs on incoming files or replayed historical data."""

import posixpath
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from wattmix.functions.dates import hour_number
from wattmix.session import run_concurrently
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.storage import WriteResult, move_path, write_table


def create_checkpointed_writer(
    stream: DataFrame, out_dir: str, name: str
) -> DataStreamWriter:
    """Create a stream writer that stores its checkpoints alongside its output tables."""
    checkpoint_path = posixpath.join(out_dir, "checkpoints", name)
    return stream.writeStream.option("checkpointLocation", checkpoint_path)


def catch_up(writers: Sequence[DataStreamWriter]) -> None:
    """Resume a job from its checkpoints, process all available input, and stop."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _assign_batch_number(
    tables: Sequence[DataFrame], arrival_col: str, num_batches: int
) -> Column:
    """Bucket rows by arrival time into ``num_batches`` batches of roughly equal row count."""
    hour = hour_number(f"cast({arrival_col} AS TIMESTAMP_NTZ)")
    arrivals = reduce(
        DataFrame.union, [table.select(hour.alias("hour")) for table in tables]
    )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        arrivals.groupBy("hour")
        .count()
        .agg(percentile("hour", quantiles, col("count")))
    )
    return sum(
        (
            zeroifnull((hour > bound).cast("int"))
            for bound in upper_bounds.first()[0] or []
        ),
        lit(0),
    )


def replay_as_stream(
    job: Callable[..., Sequence[DataStreamWriter]],
    tables: Sequence[DataFrame],
    arrival_col: str,
    num_batches: int = 3,
) -> None:
    """Replay stored tables through a streaming job in ``arrival_col`` order, nulls first.

    Each table becomes a file stream that is passed to ``job``. The job processes each batch and then
    stops, so every subsequent batch has to resume from the checkpoints.
    """
    spark = tables[0].sparkSession
    batch_number = _assign_batch_number(tables, arrival_col, num_batches)

    def stage_batches(table: DataFrame) -> list[WriteResult]:
        """Write each batch separately, since a partitioned write would sort each task's entire input."""
        staging_dir = create_scratch_dir(spark, "deliveries")

        def write_batch(index: int) -> WriteResult:
            path = posixpath.join(staging_dir, str(index))
            return write_table(table.filter(batch_number == index), path)

        return run_concurrently(
            spark, *[partial(write_batch, index) for index in range(num_batches)]
        )

    staged = run_concurrently(
        spark, *[partial(stage_batches, table) for table in tables]
    )
    input_dirs = [create_scratch_dir(spark, "inbox") for _ in tables]
    streams = [
        spark.readStream.schema(table.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        for table, input_dir in zip(tables, input_dirs)
    ]
    writers = job(*streams)
    for index in range(num_batches):
        for batches, input_dir in zip(staged, input_dirs):
            if batches[index].rows:
                move_path(
                    spark, batches[index].path, posixpath.join(input_dir, str(index))
                )
        catch_up(writers)
