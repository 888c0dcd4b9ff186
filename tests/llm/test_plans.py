"""Check the number of text shuffles and Python nodes in each operator's physical plan."""

import pytest

from wattmix.llm import (
    exact_dedup,
    fingerprints,
    licenses,
    mixing,
    pseudonyms,
    queries,
    sharding,
)
from wattmix.llm.corpus import read_documents


def iter_plan_nodes(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(index))


@pytest.mark.parametrize(
    ("operator", "text_shuffles", "python_steps"),
    [
        (lambda docs: pseudonyms.pseudonymize(docs, "a made-up key"), 0, 0),
        (licenses.scan_licenses, 0, 0),
        (exact_dedup.drop_copies, 1, 0),
        (lambda docs: mixing.resample(docs, queries.default_mix_config()), 1, 0),
        (lambda docs: sharding.assign_shards(docs, 4), 1, 0),
        (fingerprints.add_fingerprints, 0, 1),
    ],
    ids=["pseudonyms", "licenses", "exact dedup", "mixing", "sharding", "fingerprints"],
)
def test_plan_has_expected_text_shuffles_and_python_nodes(
    spark, small_dir, operator, text_shuffles, python_steps
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    result_df = operator(read_documents(session, small_dir))
    nodes = list(iter_plan_nodes(result_df._jdf.queryExecution().executedPlan()))
    shuffle_schemas = [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert sum("text:string" in schema for schema in shuffle_schemas) == text_shuffles
    assert sum("Python" in node.nodeName() for node in nodes) == python_steps
