"""Test every operator and stage on empty input and on name collisions with internal columns."""

import pytest

from corpus_pipeline import STAGES
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import assert_rows, collect_rows
from wattmix.llm import (
    exact_dedup,
    fingerprints,
    licenses,
    mixing,
    pseudonyms,
    quality,
    queries,
    sharding,
    toxicity,
)
from wattmix.llm.corpus import read_labels


def flag_toxic(spark, docs, data_dir):
    labels = read_labels(spark, data_dir, "toxic")
    return toxicity.flag_toxic(docs, labels, toxicity.fit_toxicity(docs, labels))


def score_quality(spark, docs, data_dir):
    return quality.score_quality(
        docs, queries.fit_default_quality_model(docs, data_dir)
    )


def make_step(operator, *args):
    return lambda spark, docs, data_dir: operator(docs, *args)


STEPS = {
    **{f"{name} stage": stage for name, stage in STAGES},
    "flag_toxic": flag_toxic,
    "score_quality": score_quality,
    "pseudonymize": make_step(pseudonyms.pseudonymize, "a made-up key"),
    "find_copies": make_step(exact_dedup.find_copies),
    "mix": make_step(
        lambda docs: mixing.mix_sources(docs, queries.default_mix_config())
    ),
    "account": make_step(
        lambda docs: mixing.account(docs, queries.default_mix_config())
    ),
    "scan_licenses": make_step(licenses.scan_licenses),
    "add_fingerprints": make_step(fingerprints.add_fingerprints),
    "match_fingerprints": make_step(fingerprints.match_fingerprints),
    "assign_shards": make_step(sharding.assign_shards, 3),
}
FILTER_STAGES = [f"{name} stage" for name, _ in STAGES[:-1]]


@pytest.mark.parametrize("name", STEPS)
def test_handles_conflicting_columns_and_empty_input(spark, odd_docs, odd_dir, name):
    baseline = STEPS[name](spark, odd_docs, odd_dir).toArrow()
    conflict_result = STEPS[name](
        spark, with_conflicting_columns(odd_docs), odd_dir
    ).toArrow()
    assert baseline.num_rows > 0
    assert_rows(conflict_result.select(baseline.schema.names), collect_rows(baseline))
    passthrough_columns = [
        column
        for column in conflict_result.schema.names
        if column not in baseline.schema.names
    ]
    assert all(
        set(conflict_result[column].to_pylist()) == {column}
        for column in passthrough_columns
    )
    if name in FILTER_STAGES:
        assert (
            conflict_result.schema.names == odd_docs.columns + CONFLICTING_COLUMN_NAMES
        )

    empty_result = STEPS[name](spark, odd_docs.limit(0), odd_dir).toArrow()
    assert (
        empty_result.num_rows == 0
        and empty_result.schema.types == baseline.schema.types
    )
