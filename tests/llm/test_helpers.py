"""Test prefix sums, salted joins and connected components against simple reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_rows, collect_rows, table
from wattmix.llm.components import connected_components
from wattmix.llm.prefix_sums import PrefixSums, range_id_by_hash, range_id_by_sampling
from wattmix.llm.skew import salted_join
from wattmix.sources.scratch import ScratchWorkspace


@pytest.mark.parametrize("sampled", [True, False])
def test_prefix_sums_match_window_function(spark, sampled):
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS key",
        "id % 7 AS amount",
        "if(id % 3 = 0, NULL, id % 2) AS group",
    )
    range_id = (
        range_id_by_sampling(df, "key") if sampled else range_id_by_hash(spark, "key")
    )
    prefix_sums = PrefixSums(
        df, {"before": col("amount")}, range_id, ["key"], ["group"]
    )
    expected_sum = F.sum("amount").over(
        Window.partitionBy("group").orderBy("key")
    ) - col("amount")
    assert_rows(
        prefix_sums.add_to(df), collect_rows(df.withColumn("before", expected_sum))
    )
    assert df.groupBy(range_id).count().agg(F.max("count")).first()[0] < 200


def test_salted_join_distributes_hot_key_and_matches_regular_join(crowded):
    crowded.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = crowded.range(900).selectExpr(
        "id", "if(id < 800, 0, nullif(id, 850)) AS key"
    )
    lookup_df = table(
        crowded, "key bigint, value string", [(0, "a"), (0, "b"), (801, "c")]
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how="left")
    assert_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", "left")))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 900
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    cycle_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(1, 40), range(2, 41)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *[(299, leaf) for leaf in range(200, 299)],
        *[(500, 500), (2, 1)],
    ]
    components = [range(1, 41), range(100, 160), range(200, 300)]
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    with ScratchWorkspace(spark, "test") as workspace:
        components_df = connected_components(
            table(spark, "doc_id bigint, other_id bigint", edges), workspace
        )
        assert_rows(components_df, expected)
