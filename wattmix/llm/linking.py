"""Cluster similar documents from MinHash LSH buckets without enumerating all pairs in a bucket.

1. Deduplicate identical texts, using the smallest ID as the representative.
2. Drop bands that occur in only one text, and build bucket keys from the rest.
3. Compare each bucket member with the member that has the smallest ID. In practice this connects
   almost every cluster, at a cost linear in its size.
4. If a bucket still spans multiple components, pair its members by their rarest shingles. Similar
   texts that share a bucket are therefore always connected, and no size cap is applied.

Candidate pairs are prefiltered with a parity bitmap bound that has no false negatives, then
verified against the full shingle sets.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    unhex,
)

from wattmix.llm.batches import to_list_array, map_texts
from wattmix.llm.components import connected_components
from wattmix.llm.rare_shingles import find_cross_component_pairs
from wattmix.llm.shingles import ShingleSets, exact_jaccard
from wattmix.llm.skew import join_lookup, salted_join
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import ScratchWorkspace, materialize, cleanup_shuffle_files

_PAIR_COLUMNS = ["doc_id", "other_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be 0.5 to 1"
            )


@dataclass(frozen=True)
class LshConfig:
    """The number of LSH ``bands``, the minhashes per band (``rows``) and the bucket key function.

    ``keys`` maps rows of ``doc_id`` and a ``bands`` array to rows of ``doc_id`` and ``key``.
    """

    bands: int
    rows: int
    keys: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        if not 1 <= self.bands <= 64 or self.rows < 1:
            raise ValueError("There must be 1 to 64 bands of at least one row")


def _minhash_sketch(shingle_size: int, num_bands: int, rows_per_band: int) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of_texts(texts, shingle_size)
        band_hashes = to_list_array(
            shingle_sets.bands(num_bands, rows_per_band).ravel(),
            np.arange(len(texts) + 1) * num_bands,
        )
        fields = [
            pa.array(shingle_sets.sizes),
            shingle_sets.parity_bitmaps(),
            band_hashes,
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "parity", "bands"])

    return_type = (
        "struct<n_shingles: bigint, parity: array<bigint>, bands: array<bigint>>"
    )
    return map_texts(compute_sketches, col("text"), return_type)


def _drop_singleton_bands(unique_sketches: DataFrame) -> DataFrame:
    """Drop bands that occur in only one text. Frequent bands are only aggregated, never joined."""
    bands = unique_sketches.select(
        "text_no", posexplode("bands").alias("number", "band")
    )
    band_counts = bands.groupBy("band", "number").agg(
        F.min("text_no").alias("text_no"), count("*").alias("texts")
    )
    singletons = band_counts.filter(col("texts") == 1).groupBy("text_no")
    bitmasks = singletons.agg(expr("bit_or(shiftleft(1L, number))").alias("alone"))
    with_bitmasks = unique_sketches.join(bitmasks, "text_no", "left").fillna(
        {"alone": 0}
    )
    shared_bands = F.filter("bands", lambda _, idx: getbit("alone", idx) == 0)
    return with_bitmasks.select("doc_id", shared_bands.alias("bands"))


def _rename_as_other(df: DataFrame) -> DataFrame:
    """Rename document columns with an ``other_`` prefix for the right side of a pair."""
    renames = {name: f"other_{name}" for name in df.columns}
    return df.withColumnsRenamed(renames | {"doc_id": "other_id"})


def _join_both_sides(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join document attributes to both sides of materialized pairs. Either key may be skewed."""
    with_left = salted_join(pairs, attributes, "doc_id", spread_by="other_id")
    key_counts = pairs.groupBy("other_id").count()
    return salted_join(
        with_left,
        _rename_as_other(attributes),
        "other_id",
        spread_by="doc_id",
        tallies=key_counts,
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Return a predicate that rejects only pairs that cannot reach the Jaccard threshold."""
    num_words = least(F.size("parity"), F.size("other_parity"))

    def fold_word(bitmap_col: str, idx: Column) -> Column:
        upper_half = coalesce(get(bitmap_col, idx + num_words), lit(0))
        return get(bitmap_col, idx).bitwiseXOR(upper_half)

    def add_differing_bits(acc: Column, idx: Column) -> Column:
        return acc + bit_count(
            fold_word("parity", idx).bitwiseXOR(fold_word("other_parity", idx))
        )

    size = col("n_shingles")
    other_size = col("other_n_shingles")
    max_distance = (size + other_size) * ((1 - threshold) / (1 + threshold)) + 0.001
    hamming_distance = aggregate(
        sequence(lit(0), num_words - 1), lit(0), add_differing_bits
    )
    return (F.abs(size - other_size) <= max_distance) & (
        hamming_distance <= max_distance
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized pairs to those whose exact Jaccard similarity meets the threshold."""
    shingle_size = similarity.shingle_words

    @arrow_udf("double")
    def jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return exact_jaccard(left_texts, right_texts, shingle_size)

    is_similar = jaccard("text", "other_text") >= similarity.threshold
    return _join_both_sides(pairs, texts).filter(is_similar).select(_PAIR_COLUMNS)


def _pair_with_min_id(members: DataFrame) -> DataFrame:
    pairs = members.select("doc_id", col("smallest").alias("other_id"))
    return pairs.filter(col("doc_id") != col("other_id")).distinct()


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members of buckets that span multiple components."""
    candidates = members.filter(
        (col("members") > 2) & (col("doc_id") != col("smallest"))
    )
    labelled = join_lookup(
        candidates, components, "doc_id", spread_by="key", how="left"
    )
    component = coalesce("other_id", "doc_id").alias("component")
    labelled = workspace.store(labelled.select("key", "doc_id", component))
    buckets = labelled.groupBy("key").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = salted_join(
        labelled, buckets.filter("mixed"), "key", spread_by="doc_id"
    )
    return unresolved.select("doc_id", "component").distinct()


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one sketch per text, under its smallest ID. Add a surrogate key, as IDs may repeat."""
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "parity", "bands")
    ]
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    return unique_sketches.withColumn("text_no", monotonically_increasing_id())


def _find_bucket_members(
    bucket_keys: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Filter materialized keys to shared buckets, adding each bucket's size and smallest ID."""
    buckets = bucket_keys.groupBy("key").agg(
        count("*").alias("members"), F.min("doc_id").alias("smallest")
    )
    shared_buckets = workspace.store(buckets.filter(col("members") > 1))
    return salted_join(bucket_keys, shared_buckets, "key", spread_by="doc_id")


def _build_edges(
    docs: DataFrame,
    unique_sketches: DataFrame,
    bucket_keys: DataFrame,
    similarity: SimilarityConfig,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Build enough verified edges to connect all similar texts that share a bucket key."""
    members = workspace.store(_find_bucket_members(bucket_keys, workspace))
    candidate_ids = broadcast_if_small(
        workspace.store(members.select("doc_id").distinct())
    )
    texts = workspace.store(
        docs.select("doc_id", "text").join(candidate_ids, "doc_id", "semi").distinct()
    )
    bitmaps = unique_sketches.select("doc_id", "n_shingles", "parity").join(
        candidate_ids, "doc_id", "semi"
    )

    def prefilter_and_verify(pairs: DataFrame) -> DataFrame:
        with_bitmaps = _join_both_sides(workspace.store(pairs), bitmaps)
        prefiltered = (
            with_bitmaps.filter(_may_reach_threshold(similarity.threshold))
            .select(_PAIR_COLUMNS)
            .distinct()
        )
        return workspace.store(
            _verify_pairs(workspace.store(prefiltered), texts, similarity)
        )

    components = connected_components(
        prefilter_and_verify(_pair_with_min_id(members)), workspace
    )
    unresolved = workspace.store(
        _find_unresolved_members(members, components, workspace)
    )
    cleanup_shuffle_files(docs.sparkSession)
    unresolved_texts = texts.join(broadcast_if_small(unresolved), "doc_id")
    pairs = find_cross_component_pairs(
        unresolved_texts, similarity.shingle_words, similarity.threshold, workspace
    )
    return components.union(prefilter_and_verify(pairs))


def group_similar(
    docs: DataFrame, lsh: LshConfig, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Each connected component is identified by its smallest document ID, and that document is kept.
    Null, empty and blank texts have no shingles and no edges. Rows that share an ID are versions of
    one document, so an edge from any version applies to all. Rows with a null ID have no component
    and are kept. Long texts are not truncated, other columns are ignored, and empty input produces
    empty output.
    """
    sketch = _minhash_sketch(similarity.shingle_words, lsh.bands, lsh.rows).alias(
        "sketch"
    )
    with_sketches = docs.select(
        "doc_id", unhex(sha2("text", 256)).alias("digest"), sketch
    )
    with ScratchWorkspace(docs.sparkSession, "linking") as workspace:
        sketches = workspace.store(with_sketches.select("doc_id", "digest", "sketch.*"))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        unique_sketches = workspace.store(_deduplicate_sketches(valid_sketches))
        bucket_keys = workspace.store(lsh.keys(_drop_singleton_bands(unique_sketches)))
        cleanup_shuffle_files(docs.sparkSession)
        edges = _build_edges(docs, unique_sketches, bucket_keys, similarity, workspace)

        representatives = unique_sketches.select(
            "digest", col("doc_id").alias("other_id")
        )
        duplicate_edges = salted_join(
            valid_sketches, representatives, "digest", spread_by="doc_id"
        ).select(_PAIR_COLUMNS)
        components = connected_components(
            workspace.store(edges.union(duplicate_edges)), workspace
        )
        cleanup_shuffle_files(docs.sparkSession)
        grouped = join_lookup(
            sketches, components, "doc_id", spread_by="digest", how="left"
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("other_id", "doc_id").alias("component_id"),
            col("other_id").isNull().alias("kept"),
        )
        return materialize(grouped, "similar-groups")
