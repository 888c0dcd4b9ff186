"""Test near-duplicate detection and fingerprints against brute-force pairwise comparison."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    brute_force_components,
    jaccard,
    generate_text,
    shingles_of,
)
from tests.support import assert_rows, collect_rows, table
from wattmix.llm import near_dedup, queries
from wattmix.llm.corpus import read_documents
from wattmix.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_jaccard,
    match_fingerprints,
)
from wattmix.llm.linking import LshConfig, SimilarityConfig, group_similar
from wattmix.llm.rare_shingles import find_cross_component_pairs
from wattmix.llm.shingles import ShingleSets
from wattmix.sources.scratch import ScratchWorkspace


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


ADVERSARIAL_TEXTS = [
    # Variants of one text, many just below the similarity threshold with every other variant.
    *[
        replace_random_words(generate_text(50, 150), 1 + n % 7, seed=n)
        for n in range(120)
    ],
    # A transitive chain whose endpoints share no shingles.
    *[
        make_word_sequence("chain", n * 10, n * 10 + 100)
        for n in (7, 2, 9, 0, 4, 11, 5, 1, 10, 3, 8, 6)
    ],
    # Texts that consist mostly of shared boilerplate.
    *[f"{generate_text(51, 60)} {generate_text(n, 30)}" for n in range(200, 230)],
    # Pairs exactly at the threshold, just below it, and across a bitmap size boundary.
    *[
        make_word_sequence("at", 0, 104),
        make_word_sequence("at", 0, 79),
        make_word_sequence("below", 0, 104),
        make_word_sequence("below", 0, 78),
    ],
    *[make_word_sequence("step", 0, 150), make_word_sequence("step", 0, 120)],
    *["a b", "A  B", "a b c", "b " * 9, "b " * 5, "b " * 4, *[generate_text(52)] * 20],
]
ADVERSARIAL_ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(ADVERSARIAL_TEXTS, start=100),
    (99, replace_random_words(generate_text(6), 1, seed=0)),
]


def test_sample_corpus_clusters_match_brute_force(spark, medium_dir):
    expected = brute_force_components(read_documents(spark, medium_dir).collect())
    assert_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_adversarial_rows_match_brute_force_with_salted_joins_and_no_broadcast(crowded):
    result_df = near_dedup.find_near_duplicates(documents(crowded, ADVERSARIAL_ROWS))
    assert_rows(result_df, brute_force_components(ADVERSARIAL_ROWS))


def test_fingerprint_band_clusters_match_brute_force(spark):
    assert_rows(
        match_fingerprints(documents(spark, ADVERSARIAL_ROWS)),
        brute_force_components(ADVERSARIAL_ROWS),
    )


def test_finds_all_edges_when_smallest_id_in_bucket_has_no_match(spark):
    single_bucket_config = LshConfig(
        1, 1, lambda df: df.selectExpr("doc_id", "0 AS key")
    )
    result_df = group_similar(
        documents(spark, ADVERSARIAL_ROWS), single_bucket_config, SimilarityConfig()
    )
    assert_rows(result_df, brute_force_components(ADVERSARIAL_ROWS))


def collect_candidate_pairs(spark, rows, threshold=0.75):
    texts_df = table(spark, "doc_id bigint, component bigint, text string", rows)
    with ScratchWorkspace(spark, "test") as workspace:
        return set(
            collect_rows(find_cross_component_pairs(texts_df, 5, threshold, workspace))
        )


@pytest.mark.parametrize("threshold", [0.55, 0.75, 1.0])
def test_rare_shingle_candidates_include_every_similar_pair(spark, threshold):
    texts = [*ADVERSARIAL_TEXTS, make_word_sequence("at", 0, 59), None, ""]
    shingle_sets = enumerate(map(shingles_of, texts))
    pairs = itertools.combinations(shingle_sets, 2)
    similar_pairs = {
        (right_id, left_id)
        for (left_id, left_set), (right_id, right_set) in pairs
        if jaccard(left_set, right_set) >= threshold
    }
    assert similar_pairs <= collect_candidate_pairs(
        spark, [(n, n, text) for n, text in enumerate(texts)], threshold
    )


def test_boilerplate_and_similar_clusters_add_no_spurious_candidates(crowded):
    boilerplate = make_word_sequence("common", 0, 104)
    rows = [(n, n, f"{boilerplate} {generate_text(n, 20)}") for n in range(200)]
    for component_id in (1000, 2000):
        shared_text = (
            f"{boilerplate} {make_word_sequence(f'group{component_id}x', 0, 20)}"
        )
        rows += [
            (component_id + n, component_id, f"{shared_text} own{component_id + n}")
            for n in range(200)
        ]
    rows.append((3000, 3000, f"{boilerplate} {generate_text(7, 20)} more"))
    # All 180,300 pairs have a similarity of 0.7 or more.
    assert collect_candidate_pairs(crowded, rows) == {(3000, 7)}


def test_keeps_one_row_per_cluster(odd_docs):
    deduped_rows = collect_rows(
        near_dedup.drop_near_duplicates(odd_docs).select("doc_id", "text")
    )
    expected = [row[:2] for row in EDGE_CASE_ROWS if row[0] not in (2, 3, 4, 12)]
    assert sorted(deduped_rows, key=repr) == sorted(
        [*expected, (12, min(generate_text(5), generate_text(6)))], key=repr
    )


def test_band_collision_rate_supports_documented_recall():
    pairs = [
        (make_word_sequence(f"p{n}x", 0, 104), make_word_sequence(f"p{n}x", 0, 79))
        for n in range(2000)
    ]
    bands = ShingleSets.of_texts(pa.array(list(itertools.chain(*pairs))), 5).bands(
        24, 3
    )
    collision_counts = (bands[::2] == bands[1::2]).sum(axis=1)
    collision_prob = 0.75**3
    assert collision_counts.mean() == pytest.approx(24 * collision_prob, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        24 * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert near_dedup.false_negative_probability(0.75) < 1 / 27_000


def test_estimated_jaccard_approximates_exact_jaccard(spark):
    pairs = [
        (generate_text(n, 200), replace_random_words(generate_text(n, 200), n, seed=n))
        for n in range(120)
    ]
    fingerprints_df = table(spark, "one string, other string", pairs).select(
        fingerprint(col("one")).alias("one"), fingerprint(col("other")).alias("other")
    )
    estimates = np.ravel(
        fingerprints_df.select(estimate_jaccard(col("one"), col("other"))).collect()
    )
    errors = estimates - [
        jaccard(shingles_of(left), shingles_of(right)) for left, right in pairs
    ]
    assert (
        estimates[0] == 1 and abs(errors.mean()) < 0.01 and np.abs(errors).max() < 0.16
    )


def test_fingerprints_match_iff_shingle_sets_match(odd_docs):
    rows = add_fingerprints(odd_docs).collect()
    shingle_sets = [shingles_of(row.text) for row in rows]
    assert len(rows) == len(EDGE_CASE_ROWS)
    for (left_row, left_set), (right_row, right_set) in itertools.combinations(
        zip(rows, shingle_sets), 2
    ):
        assert (left_row.fingerprint == right_row.fingerprint) == (
            left_set == right_set
        )
    assert {row.fingerprint for row in rows if not row.text} == {"f" * 512}
