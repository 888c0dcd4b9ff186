"""Tests for ingestion jobs under failures, reruns and restarts. All responses are synthetic."""

import json
import shutil
from datetime import date

import pytest

from tests.support import assert_rows, at, get_file_mtimes, collect_rows, table
from wattmix.plans import ingestion
from wattmix.plans.field_union import combine_feeds
from wattmix.plans.open_register import land_register
from wattmix.plans.resumable import ResumableIngestion
from wattmix.plans.transformation import run_generation_pipeline
from wattmix.sources.tables import read_plant_types


def make_responses_df(spark, *bodies):
    rows = [
        (extract_id, "generation", 2020, at(0), 200, body)
        for extract_id, body in enumerate(bodies)
    ]
    return table(spark, "feed_extracts", rows)


def test_table_is_unchanged_when_all_inputs_fail(spark, tmp_path):
    ingestion.ingest_feed(make_responses_df(spark, "[{}]"), "generation", str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "generation_records.parquet")
    result = ingestion.ingest_feed(
        make_responses_df(spark, "<html>", ""), "generation", str(tmp_path)
    )
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "generation_records.parquet") == mtimes_before
    )
    assert collect_rows(result.account()) == [("generation", 2020, 2, 2, 0)]
    failed_df = result.failed.select("body", "reason")
    assert_rows(failed_df, [("<html>", "not_json"), ("", "empty_body")])


def test_uncommitted_run_is_not_visible_and_restart_is_idempotent(spark, tmp_path):
    bodies = ["[{}, {}]", "[{}, {}]", "[{", "[]", "[{}]"]
    job = ResumableIngestion(spark, str(tmp_path))
    job.run(make_responses_df(spark, *bodies[:1]))
    job.stage(make_responses_df(spark, *bodies[:3]))
    assert job.records().count() == 2

    job.run(make_responses_df(spark, *bodies))
    landed_rows = [
        (0, 1, "landed", 2),
        (1, 2, "landed", 2),
        (3, 2, "landed", 0),
        (4, 2, "landed", 1),
    ]
    assert_rows(job.status(), [*landed_rows, (2, 2, "failed", 0)])

    mtimes_before = get_file_mtimes(tmp_path)
    job.run(make_responses_df(spark, *bodies))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_combine_feeds_creates_column_per_field_for_wide_schema(spark, tmp_path):
    common_fields = {"uf": "a", "UF": "b", "year": "c"}
    rare_fields = {f"f{n}": str(n) for n in range(1002)}
    counts_df = combine_feeds(
        make_responses_df(
            spark, json.dumps([common_fields, common_fields | rare_fields])
        ),
        str(tmp_path),
    )
    filled_counts = dict(counts_df.select("column_name", "filled_count").collect())
    assert filled_counts == dict.fromkeys(common_fields, 2) | dict.fromkeys(
        rare_fields, 1
    )

    combined_df = spark.read.parquet(str(tmp_path / "generation_combined.parquet"))
    disambiguated_fields = {"UF": "b", "uf_": "a", "year_": "c"}
    row = combined_df.filter("f0 IS NOT NULL").first().asDict()
    assert row == {"extract_id": 0, "year": 2020} | disambiguated_fields | rare_fields


def test_marts_are_unchanged_when_all_responses_fail(spark, taxonomy, tmp_path):
    record = {
        "din_instante": "2020-05-01 00:00:00",
        "nom_subsistema": "Sul",
        "val_geracao": 50,
    }
    args = (
        read_plant_types(spark),
        taxonomy,
        str(tmp_path / "raw"),
        str(tmp_path / "out"),
    )
    mart_rows = collect_rows(
        run_generation_pipeline(make_responses_df(spark, json.dumps([record])), *args)
    )
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert (
        mart_rows
        and collect_rows(
            run_generation_pipeline(make_responses_df(spark, "<html>"), *args)
        )
        == mart_rows
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
