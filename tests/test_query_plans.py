"""Test physical plan properties that timings on small tables can't reveal."""

import contextlib
import io
import re

import pytest

from wattmix.operators import lookups, slicing
from wattmix.operators.cleaning import clean_and_enrich
from wattmix.operators.slicing import Slice
from wattmix.plans.transformation import publish_facts
from wattmix.queries.catalog import QUERIES
from wattmix.sources.tables import read_input, read_taxonomy


def get_final_plan(df) -> str:
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().rsplit("== Initial Plan ==", 1)[0]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def test_cleaning_needs_no_shuffle(spark, small_dir, taxonomy):
    plan = get_final_plan(
        clean_and_enrich(read_input(spark, small_dir, "generation_raw"), taxonomy)
    )
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_lookups_are_broadcast_only_below_size_threshold(spark, small_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_final_plan(
        QUERIES["classify_source"](session, small_dir)
    )
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10)
    assert "BroadcastHashJoin" not in get_final_plan(
        QUERIES["classify_source"](session, small_dir)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("annual_by_source", "period source avg_mw"),
        ("source_ranking", "period source avg_mw"),
        ("slice_summary", "period source avg_mw"),
        ("trailing_year_mix", "period source subsystem avg_mw"),
        ("unit_outages", "reading_id unit_id din_instante val_geracao"),
        ("fill_reading_gaps", "reading_id unit_id din_instante val_geracao"),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    session, small_dir, name, columns, monkeypatch
):
    # Disable materialization of the slice's cells so the source scan stays in the inspected plan.
    monkeypatch.setattr(slicing, "materialize", lambda df, purpose: df)
    plan = get_final_plan(QUERIES[name](session, small_dir))
    (schema,) = re.findall(
        r"FileScan .*/generation_\w+\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_slice_prunes_year_partitions_and_pushes_down_filters(
    session, small_dir, tmp_path
):
    raw = read_input(session, small_dir, "generation_raw")
    taxonomy = read_taxonomy(session)
    facts = publish_facts(raw, taxonomy, str(tmp_path))
    plan = get_final_plan(
        Slice(2020, 2021, ["1", "02"], ["Solar", "Nuclear"]).apply(facts)
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2020", plan)
    assert "In(month, [1,2])" in plan and "In(source, [Nuclear,Solar])" in plan


@pytest.mark.parametrize(
    ("name", "first_year"), [("filter_slice", 2017), ("latest_year", 2024)]
)
def test_period_range_filter_is_pushed_down(session, small_dir, name, first_year):
    plan = get_final_plan(QUERIES[name](session, small_dir))
    assert (
        f"GreaterThanOrEqual(period,{first_year}-01-01), LessThanOrEqual(period,"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    """slice_annual period_composition slice_renewable_mix seasonal_profile leading_source
    kpi_source_growth slice_summary approx_active_plants""".split(),
)
def test_slice_queries_avoid_shuffle_join_on_source(spark, small_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(QUERIES[name](session, small_dir))
    assert re.search("BroadcastHashJoin.*wanted", plan)
    assert not re.search("(SortMerge|ShuffledHash)Join.*(wanted|source)", plan)
