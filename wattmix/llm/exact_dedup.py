"""Exact deduplication with a two-pass Bloom filter prefilter.

The first pass counts the hits on each bit of a blocked Bloom filter and keeps the bits hit at least
twice. The second pass probes the filter: a text with any bit hit only once is guaranteed unique and
skips the shuffle. Only the remaining candidates are shuffled and compared by SHA-256.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    lower,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from wattmix.llm.corpus import WHITESPACE_CHARS, pack_row_struct, text_or_empty
from wattmix.llm.skew import get_shuffle_partitions
from wattmix.sources.scratch import materialize

MAX_FILTER_WORDS = 2**22

# Each digest maps to one bit per lane of a single 64-bit word. The false positive rate is about 1%.
_LANES, _LANE_BITS, _DIGESTS_PER_WORD = 3, 21, 4
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` after collapsing each whitespace run to a single space."""
    # Single spaces are already normalized, and skipping them saves one replacement per word.
    whitespace_pattern = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
    return unhex(sha2(regexp_replace(text_or_empty(), whitespace_pattern, " "), 256))


def _bloom_word_index(num_words: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_words))


def _bloom_bit_masks() -> list[Column]:
    bit_positions = [
        lane * _LANE_BITS + pmod(F.hash("digest", lit(lane)), lit(_LANE_BITS))
        for lane in range(_LANES)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]


def _matches_all_masks(masks: list[Column] | list[int]) -> Column:
    return reduce(operator.and_, [col("cells").bitwiseAND(mask) != 0 for mask in masks])


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Bloom filter of the bits hit at least twice.

    ``table`` has at most ``words`` rows, each with a ``word`` index and a ``cells`` bitmask.
    """

    table: DataFrame
    words: int

    @classmethod
    def build(cls, digests: DataFrame, max_words: int = MAX_FILTER_WORDS) -> Self:
        """Build the filter from the ``digest`` column of a materialized DataFrame.

        Hits are counted in a filter sized for the input, which is then folded to fit ``max_words``.
        Folding can add false positives but never false negatives.
        """
        required_words = digests.count() // _DIGESTS_PER_WORD + 1
        num_words = min(required_words, max_words)
        fold_factor = -(-required_words // num_words)
        hits = digests.select(
            _bloom_word_index(num_words * fold_factor).alias("word"),
            explode(array(*_bloom_bit_masks())).alias("cell"),
        )
        repeated_bits = hits.groupBy("word", "cell").count().filter(col("count") > 1)
        lane_masks = [
            (2**_LANE_BITS - 1) << (lane * _LANE_BITS) for lane in range(_LANES)
        ]
        candidate_words = (
            repeated_bits.groupBy("word")
            .agg(bit_or("cell").alias("cells"))
            .filter(_matches_all_masks(lane_masks))
        )
        folded = candidate_words.groupBy((col("word") % num_words).alias("word"))
        return cls(
            materialize(folded.agg(bit_or("cells").alias("cells")), "repeats"),
            num_words,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``digest`` into guaranteed unique rows and duplicate candidates."""
        probed = df.join(
            broadcast(self.table), _bloom_word_index(self.words) == col("word"), "left"
        )
        is_candidate = _matches_all_masks(_bloom_bit_masks()).eqNullSafe(True)
        return (
            probed.filter(~is_candidate)[df.columns],
            probed.filter(is_candidate)[df.columns],
        )


def _flag_duplicates(
    df: DataFrame, digests: DataFrame, max_filter_words: int
) -> DataFrame:
    """Add the deduplication result columns to ``df``.

    ``digests`` is a materialized copy of its ``doc_id`` and ``digest`` columns.
    """
    bloom_filter = DuplicateBloomFilter.build(digests, max_filter_words)
    unique_df, candidates_df = bloom_filter.split(df)

    # Salt the aggregation and the join to avoid skew from very large duplicate groups.
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df.sparkSession)))
    _, candidate_digests = bloom_filter.split(digests)
    salted_groups = candidate_digests.groupBy("digest", salt.alias("salt"))
    digest_window = Window.partitionBy("digest")
    group_stats = salted_groups.agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    ).select(
        "digest",
        "salt",
        F.min("first").over(digest_window).alias("keep_id"),
        F.sum("rows").over(digest_window).alias("group_size"),
    )
    salted_window = Window.partitionBy("digest", "salt").orderBy(
        asc_nulls_last("doc_id"), "spelling"
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        row_number().over(salted_window) == 1
    )
    joined_df = candidates_df.withColumn("salt", salt).join(
        group_stats, ["digest", "salt"]
    )

    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    flagged_df = unique_df.withColumns(singleton_cols).unionByName(
        joined_df.withColumn("kept", is_kept).drop("salt")
    )
    return flagged_df.withColumn("text_sha256", lower(F.hex("digest")))


def _digest_columns() -> list[Column]:
    return [
        col("doc_id"),
        text_digest().alias("digest"),
        xxhash64("text").alias("spelling"),
    ]


def find_copies(docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are equal after collapsing whitespace runs, with null treated as
    empty. Exactly one row per group is kept, the one with the smallest ID (nulls last), even if that
    row is itself repeated. Other columns are ignored, and empty input returns no rows. Each text is
    read and hashed once, regardless of length.

    ``max_filter_words`` limits the size of the broadcast filter. If there are far more duplicate
    groups than that, more rows are shuffled, but the result is unchanged.
    """
    digests = materialize(docs.select(_digest_columns()), "digests")
    return _flag_duplicates(digests, digests, max_filter_words).select(
        "doc_id", *_DEDUP_COLUMNS
    )


def drop_copies(docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """Return the rows ``find_copies`` keeps, with all columns. Only candidates are shuffled."""
    hashed_df = docs.select(pack_row_struct(docs), *_digest_columns())
    digests = materialize(hashed_df.select("doc_id", "digest"), "digests")
    return (
        _flag_duplicates(hashed_df, digests, max_filter_words)
        .filter("kept")
        .select("row.*")
    )
