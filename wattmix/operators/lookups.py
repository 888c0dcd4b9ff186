"""Broadcast helpers for joining large tables to lookups on skewed, low-cardinality keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 8 * 2**20


def is_small(lookup: DataFrame) -> bool:
    """Check whether a materialized table is small enough to broadcast."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized lookup; a larger one is shuffled as usual.

    Shuffling facts by source would send a third of them to one task, so these joins shouldn't
    depend on the cluster's auto-broadcast settings.
    """
    return broadcast(lookup) if is_small(lookup) else lookup
