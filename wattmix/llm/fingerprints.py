"""Compute MinHash fingerprints and group documents with matching fingerprints."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    sequence,
    size,
    substring,
)

from wattmix.llm.batches import map_texts
from wattmix.llm.corpus import let
from wattmix.llm.linking import LshConfig, SimilarityConfig, group_similar
from wattmix.llm.shingles import ShingleSets

BANDS, ROWS_PER_BAND = 32, 4
PERMUTATIONS = BANDS * ROWS_PER_BAND

# Each minhash is truncated to 16 bits, so distinct values collide with probability 1/65,536.
_DIGITS_PER_HASH = 4


def fingerprint(
    text: Column, num_permutations: int = PERMUTATIONS, shingle_size: int = 5
) -> Column:
    """Return the MinHash signature of a text's word shingles, as four hex digits per permutation.

    The signature depends only on the full text, so it is stable across jobs. ASCII case and spacing
    are ignored. Null, empty and blank texts all get the same fingerprint, consisting only of ``f``.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        minhashes = ShingleSets.of_texts(texts, shingle_size).minhashes(
            num_permutations
        )
        return pa.array(
            [row.tobytes().hex() for row in minhashes.astype(">u2")], pa.string()
        )

    return map_texts(compute_signatures, text, "string")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching minhashes in two fingerprints."""

    def match_fraction(pair: Column) -> Column:
        def hashes_match(pos: Column) -> Column:
            return substring(pair[0], pos, _DIGITS_PER_HASH) == substring(
                pair[1], pos, _DIGITS_PER_HASH
            )

        positions = sequence(lit(1), length(pair[0]), lit(_DIGITS_PER_HASH))
        return (
            size(F.filter(positions, hashes_match)) * _DIGITS_PER_HASH / length(pair[0])
        )

    # Cast to binary so that substring can index directly instead of scanning preceding characters.
    return let(array(left.cast("binary"), right.cast("binary")), match_fraction)


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column without a shuffle.

    Duplicate rows and other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def _single_band_keys(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", explode("bands").alias("key"))


def match_fingerprints(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Join documents on their LSH bands, verify their Jaccard similarity and group the matches.

    See ``linking.group_similar`` for the output schema and edge cases. At a similarity of exactly
    0.75, one pair in 190,000 shares no band and is missed.
    """
    return group_similar(
        docs, LshConfig(BANDS, ROWS_PER_BAND, _single_band_keys), similarity
    )
