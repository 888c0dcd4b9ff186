"""Compare sketch- and sample-based estimates with exact values."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from tests.support import collect_rows, table
from tests.task_log import collect_task_metrics
from wattmix.operators import estimates
from wattmix.queries import mix
from wattmix.vocabulary import SOLAR


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, sorted_values, quantile):
    count = len(sorted_values)
    min_rank = max(math.floor((quantile - 0.005) * count), 1)
    max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_estimates_distinct_plants_across_months_at_high_cardinality(spark):
    facts_df = spark.range(200_000).select(
        col("id").alias("plant_id"),
        lit(date(2020, 1, 1)).alias("period"),
        lit(2020).alias("year"),
        explode(expr("if(id < 50000, array(1, 2), array(2, 3))")).alias("month"),
        lit(SOLAR).alias("source"),
        lit(1.0).alias("avg_mw"),
    )
    requests = [(1, 2020, 2020, None, None), (2, 2020, 2020, ["1"], None)]
    actual = dict(
        collect_rows(
            estimates.estimate_active_plants(
                facts_df, table(spark, "slice_requests", requests)
            )
        )
    )
    assert actual == pytest.approx({1: 200_000, 2: 50_000}, rel=0.05)


def test_sketches_are_not_shuffled_per_slice(spark):
    facts_df = spark.range(24_000).select(
        col("id").alias("plant_id"),
        lit(date(2020, 1, 1)).alias("period"),
        lit(2020).alias("year"),
        (col("id") % 12 + 1).cast("int").alias("month"),
        lit(SOLAR).alias("source"),
        lit(1.0).alias("avg_mw"),
    )
    months = {
        n: [str(bit + 1) for bit in range(12) if n >> bit & 1] for n in range(1, 2**12)
    }
    requests_df = table(
        spark, "slice_requests", [(n, 2020, 2020, months[n], None) for n in months]
    )
    actual = {}
    tasks = collect_task_metrics(
        spark,
        lambda: actual.update(
            collect_rows(estimates.estimate_active_plants(facts_df, requests_df))
        ),
    )
    assert actual == pytest.approx({n: 2000 * len(months[n]) for n in months}, rel=0.05)
    assert sum(task.bytes_shuffled for task in tasks) < 1000 * len(months)
