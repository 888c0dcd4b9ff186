"""Candidate pair generation across connected components, without an all-pairs comparison.

Shingles are ordered globally, rarest first. The overlap of two texts is bounded by the number of
shingles each has remaining from their first shared one. The later that shingle comes in a text, the
smaller the other text must be to match; ``reach`` is that maximum size. Shingles from boilerplate
or the core of a large cluster sort last, so they only pair texts with little other content. These
are the prefix and positional filters of exact set similarity joins, with no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    least,
    log2,
    row_number,
    xxhash64,
)

from wattmix.llm.batches import to_list_array, map_texts
from wattmix.llm.shingles import ShingleSets
from wattmix.llm.skew import salted_join
from wattmix.sources.scratch import ScratchWorkspace, cleanup_shuffle_files

# Sizes within a bucket differ by about 2%, so one short text loosens the bounds for few others.
_SIZE_BUCKETS_PER_DOUBLING = 32
# Prevents floating-point rounding from pruning a pair that is exactly at the threshold.
_TOLERANCE = 0.001
# The other_* columns describe the smaller text of the pair.
_SIZE_FILTER_SQL = "other_size <= least(size, reach) AND size <= other_reach"


def _shingle_hashes(width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of_texts(texts, width)
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.offsets)

    return map_texts(hash_shingles, col("text"), "array<bigint>")


def _build_prefix_index(
    docs: DataFrame, width: int, threshold: float, scratch: ScratchWorkspace
) -> DataFrame:
    """Return one row per prefix ``shingle`` of each text, with its ``size`` and ``reach``."""
    id_cols = ["doc_id", "version", "component"]
    versioned = docs.withColumn("version", xxhash64("text"))
    shingled = scratch.store(
        versioned.select(*id_cols, _shingle_hashes(width).alias("shingles"))
    )
    exploded = shingled.selectExpr(
        *id_cols, "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    doc_freqs = scratch.store(
        exploded.groupBy("shingle").count().filter(col("count") > 1)
    )
    with_freqs = salted_join(
        exploded, doc_freqs, "shingle", spread_by="doc_id", tallies=doc_freqs
    )

    remaining = row_number().over(
        Window.partitionBy(id_cols).orderBy(desc("count"), "shingle")
    )
    reach = remaining * ((1 + threshold) / threshold) - col("size") + _TOLERANCE
    postings = with_freqs.select(
        "shingle", "doc_id", "component", "size", reach.alias("reach")
    )
    return postings.filter(col("reach") >= col("size") * threshold)


def find_cross_component_pairs(
    docs: DataFrame, width: int, threshold: float, scratch: ScratchWorkspace
) -> DataFrame:
    """Return candidate pairs, ``other_id`` < ``doc_id``, covering all matches across components.

    ``docs`` must have ``doc_id``, ``component`` and ``text``. Texts are grouped into blocks by
    component, shingle and size bucket. Each text is checked against a block's size bounds before
    being joined to its members, so a large component is never joined with itself or with texts that
    fail those bounds.
    """
    postings = scratch.store(_build_prefix_index(docs, width, threshold, scratch))
    cleanup_shuffle_files(docs.sparkSession)
    size_bucket = floor(log2("size") * _SIZE_BUCKETS_PER_DOUBLING)
    members = postings.filter(col("reach") >= col("size")).select(
        "shingle",
        xxhash64("shingle", "component", size_bucket).alias("block"),
        col("doc_id").alias("other_id"),
        *[col(name).alias(f"other_{name}") for name in ("component", "size", "reach")],
    )
    blocks = members.groupBy("shingle", "block", "other_component").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    probes = salted_join(postings, blocks, "shingle", spread_by="doc_id").filter(
        _SIZE_FILTER_SQL
    )
    probes = probes.filter("component != other_component").select(
        "block", "doc_id", "size", "reach"
    )
    candidates = salted_join(members, probes, "block", spread_by="other_id").filter(
        _SIZE_FILTER_SQL
    )
    pair_cols = ["doc_id", "other_id"]
    return (
        candidates.select(greatest(*pair_cols), least(*pair_cols))
        .toDF(*pair_cols)
        .distinct()
    )
