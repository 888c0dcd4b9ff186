"""Splitting a corpus into contiguous shards balanced by byte size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, octet_length, xxhash64

from wattmix.llm.corpus import pack_row_struct, text_or_empty
from wattmix.llm.prefix_sums import PrefixSums, range_id_by_sampling
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive zero-based ``slot`` in it.

    Documents are ordered by ``doc_id``, and each takes its UTF-8 length plus one separator byte.
    The total byte range is split evenly, and each document goes to the shard containing its
    midpoint. Shard sizes therefore deviate from the mean by at most the largest document's size. A
    document larger than the mean shard size can leave an adjacent shard empty. Duplicate texts are
    not co-located.

    Null and empty texts have size 1. Null IDs sort first, and rows with the same ID get adjacent
    slots, ordered deterministically by text. Other columns pass through unless an output column
    overwrites them, and empty input gives empty output. Texts are read twice and shuffled once.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sized_docs = docs.select(
        pack_row_struct(docs, "size", "shard", "slot"),
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        xxhash64("text").alias("text_hash"),
    )
    sizes = materialize(sized_docs.drop("row"), "document-sizes")
    prefix_sums = PrefixSums(
        sizes,
        {"bytes_before": col("size"), "rows_before": lit(1)},
        ranges=range_id_by_sampling(sizes, "doc_id"),
        order=["doc_id", "size", "text_hash"],
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    twice_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20,0)")
    shard = call_function("div", twice_midpoint * shards, lit(2 * total_bytes)).cast(
        "int"
    )

    by_shard = prefix_sums.add_to(sizes).groupBy(shard.alias("shard"))
    shard_offsets = materialize(
        by_shard.agg(F.min("rows_before").alias("first")), "shard-starts"
    )
    sharded = prefix_sums.add_to(sized_docs).withColumn("shard", shard)
    return sharded.join(broadcast_if_small(shard_offsets), "shard").select(
        "row.*", "size", "shard", (col("rows_before") - col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``.

    The prefix sum partitioning is reused, so multiple tasks write a large shard in parallel.
    """
    sharded = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded.write.parquet(path, partitionBy="shard")
