"""Pack document pieces into training sequences with minimal padding."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType

from wattmix.llm.corpus import pack_row_struct
from wattmix.llm.packing_plan import PackingPattern, plan_sequences
from wattmix.llm.prefix_sums import PrefixSums, literal_array, get_range_count
from wattmix.llm.tokens import tokenize_and_split
from wattmix.sources.scratch import materialize

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def _build_rank_assignments(patterns: list[PackingPattern]) -> pa.Table:
    """Map each length's rank ranges to patterns, with ``each`` pieces per sequence."""
    assigned_counts: Counter[int] = Counter()
    runs, sequence_id = [], 0
    for piece_counts, num_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(piece_counts.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            runs.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    schema = pa.schema([(name, pa.int64()) for name in _RUN_COLUMNS])
    return pa.Table.from_pylist([dict(zip(_RUN_COLUMNS, run)) for run in runs], schema)


def _assign_range_ids(
    histogram: dict[int, int], capacity: int, num_ranges: int
) -> Column:
    """Hash-partition each length's pieces into a number of ranges proportional to its frequency."""
    total = max(sum(histogram.values()), 1)
    ranges_per_length = [
        histogram.get(length, 0) * num_ranges // total + 1
        for length in range(capacity + 1)
    ]
    return pmod("turn", literal_array(ranges_per_length, LongType())[col("length")])


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    The input must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. One global
    plan is built from the length histogram, so partitioning adds no padding. The plan's size is
    bounded by the capacity. Each piece is placed by its rank among pieces of the same length,
    ordered by a hash of its ID. Ranking is spread across many tasks even when lengths are skewed.

    Duplicate pieces are placed separately. Other columns are preserved unless an output column
    overwrites them, and empty input produces empty output.
    """
    rows = pieces.select(
        pack_row_struct(pieces, "sequence_id", "offset"),
        col("length").cast("long"),
        xxhash64("doc_id", "piece").alias("turn"),
    )
    rows = materialize(rows, "pieces")
    spark = pieces.sparkSession
    histogram = dict(rows.groupBy("length").count().take(capacity + 1))
    assignments = spark.createDataFrame(
        _build_rank_assignments(plan_sequences(histogram, capacity))
    )

    range_id = _assign_range_ids(histogram, capacity, get_range_count(spark))
    ranks = PrefixSums(
        rows, {"rank": lit(1)}, range_id, order=["turn"], within=["length"]
    )
    joined = ranks.add_to(rows).join(broadcast(assignments), "length")
    assigned = joined.filter("first_rank <= rank AND rank < end_rank")
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int = 0
) -> DataFrame:
    """Split documents into pieces with ``tokenize_and_split`` and pack them into sequences."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )
