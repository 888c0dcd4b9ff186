"""Near-duplicate removal using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each text gets a few small
collections of minhashes, and each pair of collections forms the key of one table. By default, 24
collections of 3 give 276 tables of 6 rows using 72 minhashes instead of 1,656.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    min_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from wattmix.llm.corpus import pack_row_struct
from wattmix.llm.linking import LshConfig, SimilarityConfig, group_similar
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize

COLLECTIONS, HASHES_PER_COLLECTION = 24, 3


def false_negative_probability(
    jaccard: float,
    num_collections: int = COLLECTIONS,
    hashes_per_collection: int = HASHES_PER_COLLECTION,
) -> float:
    """Return the probability that a pair shares no bucket, i.e. fewer than two collections match."""
    p_match = jaccard**hashes_per_collection
    return (1 - p_match) ** (num_collections - 1) * (
        1 - p_match + num_collections * p_match
    )


def _collection_pair_keys(texts: DataFrame) -> DataFrame:
    exploded = texts.select(
        "doc_id", "bands", posexplode("bands").alias("place", "band")
    )
    subsequent_bands = F.slice("bands", col("place") + 2, size("bands"))
    band_pairs = exploded.select(
        "doc_id", "band", explode(subsequent_bands).alias("second")
    )
    return band_pairs.select("doc_id", xxhash64("band", "second").alias("key"))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    num_collections: int = COLLECTIONS,
    hashes_per_collection: int = HASHES_PER_COLLECTION,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Every match is verified against the full shingle sets. With the defaults, the false negative
    rate is one in 28,000 at a similarity of exactly 0.75, and one in a million at 0.8. The smallest
    ID in each component is kept. Texts without words and rows with a null ID never match and are
    kept; rows that share an ID share a component. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return group_similar(
        docs,
        LshConfig(num_collections, hashes_per_collection, _collection_pair_keys),
        similarity,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a kept ID are deduplicated to the one whose text sorts first by code point.
    """
    id_counts = (
        find_near_duplicates(docs, similarity)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(
        id_counts.filter(~col("kept") | (col("count") > 1)), "dropped-ids"
    )
    rows = docs.select(pack_row_struct(docs), "doc_id", "text")
    deduplicated = rows.join(broadcast_if_small(flagged_ids), "doc_id", "anti").select(
        "row"
    )
    duplicate_ids = flagged_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        versions = rows.join(
            broadcast_if_small(duplicate_ids), "doc_id", "semi"
        ).groupBy("doc_id")
        deduplicated = deduplicated.union(
            versions.agg(min_by("row", struct("text"))).drop("doc_id")
        )
    return deduplicated.select("row.*")
