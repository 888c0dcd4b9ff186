"""Predefined ``(spark, data_dir)`` queries that apply each operator to the whole corpus.

Where a result can be expressed in SQL, a constant next to the query holds the DuckDB equivalent.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    size,
)

from wattmix.llm import (
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    quality,
    sharding,
    tokens,
    toxicity,
)
from wattmix.llm.corpus import in_fold, read_documents, read_labels, text_or_empty

log = logging.getLogger(__name__)

SEQUENCE_LENGTH = 2048
NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
# The (fold index, number of folds) held out from each classifier's training labels.
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (1, 3), (0, 5)
PSEUDONYM_KEY_SETTING = "spark.wattmix.pseudonyms.secret"


def default_mix_config() -> mixing.MixConfig:
    """Return the default mix: corpus-sized word budget, round-robin 5/2/1 weights, max 3 epochs."""
    return mixing.MixConfig(
        mixing.round_robin_weights(SOURCE_WEIGHTS), budget_share=1.0, max_epochs=3
    )


def fit_default_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on the documents' labels, excluding the holdout fold."""
    labels = read_labels(docs.sparkSession, data_dir, "quality")
    return quality.fit_quality(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))


def _prediction_columns(holdout: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return ["doc_id", in_fold(*holdout).alias("held_out"), "score", predicted]


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    docs = read_documents(spark, data_dir)
    pieces = tokens.tokenize_and_split(
        docs, tokens.get_tokenizer_path(), SEQUENCE_LENGTH
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums, SEQUENCE_LENGTH)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus the count and kinds of replaced values.

    The key is read from the session's ``spark.wattmix.pseudonyms.secret``. If it is unset, a public
    trial key is used and anyone can reverse the pseudonyms.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning("%s is not set; using the public trial key", PSEUDONYM_KEY_SETTING)
    result = pseudonyms.pseudonymize(
        read_documents(spark, data_dir), key or "public trial key"
    )
    return result.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return exact_dedup.find_copies(read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = keep_id AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
          FROM documents)
    WINDOW same AS (PARTITION BY normal)"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity. ``predicted`` uses a 0.5 threshold and ``flagged`` a per-language one."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic").filter(~in_fold(*TOXICITY_HOLDOUT))
    flagged = toxicity.flag_toxic(docs, labels, toxicity.fit_toxicity(docs, labels))
    return flagged.select(
        *_prediction_columns(TOXICITY_HOLDOUT), "threshold", "flagged"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the default mix, along with its source's target."""
    return mixing.account(read_documents(spark, data_dir), default_mix_config())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 75% similarity of five-word shingles."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, and the positions of the mentions."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


LICENSE_NAMES_SQL = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                      'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
    named AS (
        SELECT doc_id, place, replace(word, 'general', 'gpl') AS label
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY word IN ('mit', 'apache') AND lead(word) OVER onward = 'license'
             OR word = 'general' AND lead(word) OVER onward = 'public'
                AND lead(word, 2) OVER onward = 'license')
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN named USING (doc_id)
    GROUP BY doc_id, n_words"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbours classifier."""
    docs = read_documents(spark, data_dir)
    scored = quality.score_quality(docs, fit_default_quality_model(docs, data_dir))
    return scored.select(_prediction_columns(QUALITY_HOLDOUT))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 contiguous shards of similar byte size."""
    return sharding.assign_shards(read_documents(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


SHARD_ASSIGNMENTS_SQL = f"""
    WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
    placed AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * {NUM_SHARDS}
                   // (2 * sum(size) OVER ()))::INT AS shard
        FROM sized)
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed"""
