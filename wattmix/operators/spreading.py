"""Scale the number of shuffle partitions with input size to keep the rows per task constant.

Adaptive query execution coalesces small partitions, but doesn't split large ones that feed an
aggregate or window.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 400_000
# Size of a well-compressed meter message. Larger rows just get more tasks than they need.
_STORED_ROW_BYTES = 8
# The size that Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a sort or aggregation: 1, or at least one per core."""
    required = math.ceil(row_count / ROWS_PER_TASK)
    return max(required, spark.sparkContext.defaultParallelism) if required > 1 else 1


def estimate_input_rows(df: DataFrame) -> int:
    """Estimate a DataFrame's input row count from its file sizes, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = [leaves.apply(index) for index in range(leaves.size())]
    relations = [node for node in leaf_nodes if node.nodeName() == "LogicalRelation"]
    sizes = [int(str(relation.stats().sizeInBytes())) for relation in relations]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES) // _STORED_ROW_BYTES


def repartition_if_large(df: DataFrame, key: list[str], row_count: int) -> DataFrame:
    """Hash-partition by ``key``, unless the estimated ``row_count`` fits in a single task.

    Downstream aggregates and windows whose keys include ``key`` then need no further shuffle.
    """
    num_partitions = estimate_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *key) if num_partitions > 1 else df
