"""Test exact deduplication and its Bloom filter."""

import hashlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex, when

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_rows
from wattmix.llm.exact_dedup import DuplicateBloomFilter, drop_copies, find_copies


def test_normalizes_only_whitespace_and_keeps_smallest_id(spark):
    texts = ["a\tb", "a \r\n b", "a b", " a b", "A b", "a\u00a0b", None, "", " "]
    results = (
        find_copies(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in results] == [0, 0, 0, 3, 4, 5, 6, 6, 8]
    assert [row.group_size for row in results] == [3, 3, 3, 1, 1, 1, 2, 2, 1]
    assert results[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_keeps_one_duplicate_row_and_orders_null_ids_last(odd_docs):
    duplicates_df = find_copies(odd_docs).filter("keep_id = 12 AND group_size = 4")
    expected = [(12, True), (12, False), (12, False), (None, False)]
    assert_rows(duplicates_df.select("doc_id", "kept"), expected)

    deduped_rows = collect_rows(drop_copies(odd_docs).select("doc_id", "text"))
    assert len(deduped_rows) == len(EDGE_CASE_ROWS) - 7
    assert {
        (12, generate_text(5)),
        (12, generate_text(6)),
        (None, generate_text(7)),
        (5, None),
    } <= set(deduped_rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    text = when(col("id") < 1000, col("id") % 400).otherwise(col("id")).cast("string")
    digests_df = spark.range(21_000).select(
        "id", unhex(sha2(text, 256)).alias("digest")
    )
    unique_df, candidates_df = DuplicateBloomFilter.build(digests_df).split(digests_df)
    assert unique_df.agg(F.min("id")).first()[0] >= 1000
    assert 1000 <= candidates_df.count() < 1000 + 0.02 * 20_000


def test_saturated_bloom_filter_and_skewed_group_do_not_affect_results(crowded):
    rows = [(n, "same" if n % 3 == 0 else f"text {n % 400}") for n in range(900)]
    ids_by_text = {
        text: [n for n, other_text in rows if other_text == text] for _, text in rows
    }
    expected = [
        (n, ids_by_text[text][0], len(ids_by_text[text]), n == ids_by_text[text][0])
        for n, text in rows
    ]
    result_df = find_copies(documents(crowded, rows), max_filter_words=3)
    assert_rows(result_df.drop("text_sha256"), expected)
