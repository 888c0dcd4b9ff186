"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in pseudorandom order, repeated if the source is too small. A
sample's virtual finish time is ``cumulative source words / source target``. Samples are sorted by
finish time and truncated at the budget, so any contiguous range has the target proportions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattmix.llm.corpus import WHITESPACE_CHARS, pack_row_struct, text_or_empty
from wattmix.llm.prefix_sums import PrefixSums, range_id_by_hash, range_id_by_sampling
from wattmix.llm.skew import join_lookup
from wattmix.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(value) for value in weights]), source_idx % len(weights))
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class MixConfig:
    """Source weights, the budget as a fraction of the corpus, and the epoch limit per document."""

    weigh: WeightFunction
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError("A mix needs a budget of 0 or more and at least one epoch")


def _document_key() -> Column:
    """Build the document join key as a struct, so that its fields are compared null-safely.

    The cast matches the schema the key is read back with, avoiding a cast and reshuffle in the join.
    """
    key = struct("doc_id", "source", xxhash64("text"))
    return key.cast("struct<doc_id:bigint,source:string,text_hash:bigint>").alias(
        "document"
    )


def _allocate_targets(
    sources: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources (water-filling).

    Sources saturate in order of cap / weight. Assuming the first k are saturated gives a candidate
    level (words per unit of weight) for the rest, and the true level is the maximum candidate. The
    unpartitioned windows process only one row per source.
    """
    weighted = config.weigh(sources).withColumn("weight", greatest("weight", lit(0.0)))
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
    sort_key = struct(try_divide(cap, weight), "queue")
    saturated_words = F.sum(cap).over(Window.orderBy(sort_key)) - cap
    remaining_weight = F.sum(weight).over(Window.orderBy(sort_key.desc()))
    levels = weighted.withColumn(
        "level", try_divide(budget - saturated_words, remaining_weight)
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels.select(
        "queue", "source_size", least(cap, level * weight).alias("target")
    )


def _compute_sizes_and_budget(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return per-row word counts with their source's size and target, and the budget in words."""
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    sizes = materialize(
        docs.select(_document_key(), word_count.alias("size")), "word-counts"
    )
    # Derive a non-null join key so that rows with a null source are not dropped by the join.
    sizes = sizes.withColumn("queue", concat_ws(":", lit(""), "document.source"))
    sources = sizes.groupBy("queue", "document.source").agg(
        F.sum("size").alias("source_size")
    )
    budget = (sizes.agg(F.sum("size")).first()[0] or 0) * float(config.budget_share)
    targets = materialize(_allocate_targets(sources, budget, config), "targets")
    return join_lookup(sizes, targets, "queue", spread_by="document"), budget


def _schedule_samples(sizes: DataFrame, budget: float, seed: int) -> DataFrame:
    """Return ``document``, ``size``, ``epoch`` and ``position`` for samples within the budget."""
    eligible = sizes.filter((col("size") > 0) & (col("target") > 0))
    eligible = eligible.withColumn("turn", xxhash64("document", lit(seed)))
    queued = PrefixSums(
        eligible,
        {"ahead": col("size")},
        ranges=range_id_by_hash(sizes.sparkSession, "turn"),
        order=["turn", "document"],
        within=["queue"],
    ).add_to(eligible)

    # Sample each source up to and including the document that reaches its target.
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    preceding_words = col("epoch") * col("source_size") + col("ahead")
    finish_time = (preceding_words + col("size")) / col("target")
    samples = queued.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    samples = samples.filter(preceding_words < col("target"))
    samples = materialize(
        samples.select("document", "size", "epoch", finish_time.alias("finish")),
        "draws",
    )

    interleaved = PrefixSums(
        samples,
        {"position": col("size")},
        ranges=range_id_by_sampling(samples, "finish"),
        order=["finish", "document", "epoch"],
    ).add_to(samples)
    return interleaved.filter(col("position") + col("size") <= budget).drop("finish")


def _sample_documents(
    docs: DataFrame, row_struct: Column, config: MixConfig
) -> DataFrame:
    samples = _schedule_samples(*_compute_sizes_and_budget(docs, config), config.seed)
    return (
        docs.select(_document_key(), row_struct)
        .dropDuplicates(["document"])
        .join(samples, "document")
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: one row per sample, with its ``epoch`` and ``position`` in words.

    Each source's word count is within one document of its target, and the total never exceeds the
    budget. Documents are never truncated. The result depends on the seed but not on partitioning;
    ties in finish time are broken by ID.

    A null source is treated as a regular source. Documents without words and sources without a
    positive weight are never sampled. Duplicate rows are queued separately; among rows with the
    same ID, source and text, an arbitrary one supplies the other columns. Those columns are
    preserved unless an output column overwrites them. Empty input produces empty output. Only word
    counts are queued and sorted; the text is shuffled once.
    """
    added_cols = ["epoch", "position"]
    return _sample_documents(docs, pack_row_struct(docs, *added_cols), config).select(
        "row.*", *added_cols
    )


def resample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``mix_sources`` with only the input columns."""
    return _sample_documents(docs, pack_row_struct(docs), config).select("row.*")


def account(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how many words ``mix_sources`` samples from each row, by ``doc_id`` and ``source``.

    ``size``, ``source_size``, ``target`` and ``taken`` are word counts, and ``taken`` includes
    repeated samples. Samples are distributed evenly across duplicate rows.
    """
    sizes, budget = _compute_sizes_and_budget(docs, config)
    samples_by_doc = _schedule_samples(sizes, budget, config.seed).groupBy("document")
    rows_by_doc = sizes.groupBy("document", "size", "source_size", "target")
    counts = rows_by_doc.agg(count("*").alias("rows")).join(
        samples_by_doc.agg(count("*").alias("draws")), "document", "left"
    )
    exploded = counts.withColumn("copy", explode(sequence(lit(0), col("rows") - 1)))
    sampled_words = expr("(coalesce(draws, 0) + copy) div rows") * col("size")
    return exploded.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "document.source",
    )
