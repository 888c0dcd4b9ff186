"""Distributed prefix sums over a whole table or large group, without a single-partition window.

The sort order is split into ranges. Per-range totals are accumulated into starting offsets, and a
window within each range adds the local running sum. A row's range depends only on its values, so
the assignment is deterministic across task retries.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from wattmix.llm.skew import get_shuffle_partitions
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize

# Use several ranges per partition, because hash partitioning distributes them unevenly.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 16


def get_range_count(spark: SparkSession) -> int:
    """Return the number of ranges needed to balance load across the shuffle partitions."""
    return get_shuffle_partitions(spark) * _RANGES_PER_PARTITION


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal as a single expression; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def range_id_by_sampling(df: DataFrame, key: str) -> Column:
    """Return a range ID that splits ``key`` into ranges of similar row count, with nulls first.

    Boundaries come from a sample that scales with the shuffle partition count, not the table size.
    """
    sample_size = get_range_count(df.sparkSession) * _SAMPLES_PER_RANGE
    keys = df.select(key).dropna()
    sample = keys.sample(
        min(1.0, sample_size / max(keys.count(), 1)), seed=0
    ).toArrow()[key]
    boundaries = sorted(sample.to_pylist())[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    boundary_array = literal_array(boundaries, keys.schema[0].dataType)
    step_sizes = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def binary_search_step(index: Column, step: Column) -> Column:
        can_advance = get(boundary_array, index + step - 1) <= col(key)
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(step_sizes), lit(0), binary_search_step)


def range_id_by_hash(spark: SparkSession, key: str) -> Column:
    """Return a range ID that splits a 64-bit hash into equal-width ranges, without sampling."""
    return shiftright(key, 64 - (get_shuffle_partitions(spark) * 2).bit_length())


class PrefixSums:
    """Exclusive prefix sums of integer expressions within each group.

    ``amounts`` maps output column names to the expressions to sum. Rows are ordered by ``ranges``
    and then by ``order``. ``within`` lists the grouping columns; null is a regular group key.
    """

    def __init__(
        self,
        df: DataFrame,
        amounts: Mapping[str, Column],
        ranges: Column,
        order: Sequence[Column | str],
        within: Sequence[str] = (),
    ) -> None:
        self._amounts, self._order = amounts, order
        self._block = struct(*within, ranges.alias("range"))
        totals = df.groupBy(self._block.alias("block")).agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        window = Window.partitionBy(*[f"block.{name}" for name in within]).orderBy(
            "block.range"
        )
        offsets = [
            (F.sum(name).over(window) - col(name)).alias(name) for name in amounts
        ]
        self._starts = materialize(totals.select("block", *offsets), "range-starts")

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the prefix sums. ``df`` must have the constructor's rows but may have more columns."""
        window = Window.partitionBy("block").orderBy(*self._order)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {
            name: col(name) + F.sum(amount).over(window) - amount
            for name, amount in self._amounts.items()
        }
        with_blocks = df.withColumn("block", self._block)
        with_offsets = with_blocks.join(broadcast_if_small(self._starts), "block")
        return with_offsets.withColumns(sums).drop("block")
