"""Test source mixing by weighted fair queueing."""

from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_rows, collect_rows
from wattmix.llm import mixing, queries

SOURCES = ["a", "b", "b", None, *"cccccc"]
ROWS = [(n, generate_text(n, 5 + n % 16), "en", SOURCES[n % 10]) for n in range(900)]


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in targets
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "rows", [ROWS, EDGE_CASE_ROWS], ids=["dominant source", "odd rows"]
)
def test_each_source_is_within_one_document_of_capped_target(crowded, rows):
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    docs = documents(crowded, rows)
    results = mixing.account(docs, queries.default_mix_config()).collect()
    assert Counter(row[:2] for row in results) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert all(
        row.taken in {row.size * epochs for epochs in range(4)} for row in results
    )
    assert sum(row.taken for row in results) <= sum(source_sizes.values())
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in results if row.source == source]
        assert all(
            (r.source_size, r.target) == (source_sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )

    resampled_rows = mixing.resample(
        docs.repartition(5), queries.default_mix_config()
    ).collect()
    expected_ids = [
        row.doc_id for row in results if row.size for _ in range(row.taken // row.size)
    ]
    assert Counter(row.doc_id for row in resampled_rows) == Counter(expected_ids)


def test_every_prefix_of_mix_matches_target_proportions(spark):
    config = mixing.MixConfig(
        mixing.weights_by_name({"a": 3, None: 1, "b": 0}), budget_share=0.3
    )
    mixed_rows = (
        mixing.mix_sources(documents(spark, ROWS), config).orderBy("position").collect()
    )
    word_counts = Counter()
    for row in mixed_rows:
        assert row.position == word_counts.total()
        word_counts[row.source] += len(split_words(row.text))
        assert abs(word_counts["a"] / 3 - word_counts[None]) <= 20
    assert set(word_counts) == {"a", None} and {row.epoch for row in mixed_rows} == {
        0,
        1,
        2,
    }
    first_epoch_ids = [
        row.doc_id for row in mixed_rows if row.source == "a" and row.epoch == 0
    ]
    assert sorted(first_epoch_ids) == list(range(0, 900, 10)) != first_epoch_ids


def test_budget_above_all_caps_samples_each_document_max_epochs_times(spark):
    config = mixing.MixConfig(
        mixing.round_robin_weights([1]), budget_share=10, max_epochs=2
    )
    docs = documents(spark, ROWS[:20])
    assert_rows(mixing.resample(docs, config), collect_rows(docs) * 2)
