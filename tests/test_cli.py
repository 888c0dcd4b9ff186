"""End-to-end tests that run the CLI commands in their typical operational order."""

import json
import shutil

import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_reading_row,
    collect_rows,
    table,
)
from wattmix.cli import main
from wattmix.queries import marts, reports, revisions


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_batch_commands_end_to_end(spark, run, small_dir, tmp_path):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    processed_dir = tmp_path / "processed"
    run("transform", small_dir, processed_dir)
    # Simulate an interrupted run by leaving an orphaned part file and a truncated export.
    part_file = next(
        (processed_dir / "generation.parquet" / "year=2020").glob("part-*")
    )
    shutil.copy(part_file, part_file.with_name("part-leftover.parquet"))
    (processed_dir / "renewable_mix.csv").write_text("year,renew")
    run("transform", small_dir, processed_dir, "--output", tmp_path / "outputs")
    assert_matches_sql(read_output("outputs"), marts.RUN_TRANSFORMATION_SQL, small_dir)

    run("reports", processed_dir, tmp_path)
    assert_matches_sql(
        read_output("source_ranking.parquet"), reports.SOURCE_RANKING_SQL, small_dir
    )
    assert_matches_sql(
        read_output("seasonality_stats.parquet"),
        reports.SEASONALITY_STATS_SQL,
        small_dir,
    )

    run(
        "sql",
        processed_dir,
        "SELECT max(year) FROM generation",
        "--output",
        tmp_path / "answer",
    )
    assert collect_rows(read_output("answer")) == [(2024,)]

    filter_args = ["--years", 2020, 2022, "--months", 1, 2, "--sources", "Solar"]
    run(
        "dashboard",
        processed_dir,
        tmp_path,
        *filter_args,
        "--output",
        tmp_path / "kpis",
    )
    assert collect_rows(read_output("kpis").select("last_year", "leading_source")) == [
        (2022, "Solar")
    ]
    assert collect_rows(
        read_output("chart_series.parquet").select("series").distinct()
    ) == [
        ("Renovável",),
        ("Solar",),
    ]

    run("revise", small_dir, processed_dir, "--output", tmp_path / "revised")
    columns = ["year", "source", "total_gwh", "share_pct", "previous_gwh", "refreshed"]
    revised_df = read_output("revised").select(columns)
    assert_matches_sql(revised_df, revisions.REFRESH_MARTS_INCREMENTAL_SQL, small_dir)

    run("dashboard", processed_dir, tmp_path, "--output", tmp_path / "all_years")
    assert collect_rows(read_output("all_years").select("start_year", "last_year")) == [
        (2015, 2025)
    ]

    run("backfill", small_dir, processed_dir, "--reload", 2023, 2024, "--load-no", 2)
    exported_pdf = pd.read_csv(processed_dir / "annual_by_source.csv")
    assert exported_pdf.total_gwh.sum() == pytest.approx(
        revised_df.toPandas().total_gwh.sum()
    )


def test_stream_revise_and_reports_in_shared_directory_match_batch(
    spark, run, small_dir, tmp_path
):
    raw_df = spark.read.parquet(f"{small_dir}/generation_raw.parquet")
    for batch_index in (0, 1):
        incoming_df = raw_df.where(f"plant_id % 2 = {batch_index}")
        incoming_df.write.parquet(str(tmp_path / "generation_raw.parquet"), "append")
        run("stream", "annual-mart", tmp_path, tmp_path / "live")
        if batch_index == 0:
            run("revise", small_dir, tmp_path / "live")
    run("transform", small_dir, tmp_path / "batch")
    run("revise", small_dir, tmp_path / "batch")

    for mode in ("live", "batch"):
        run("reports", tmp_path / mode, tmp_path / mode)
    for name in ("generation_overview.parquet", "seasonality_stats.parquet"):
        live_df, batch_df = (
            spark.read.parquet(str(tmp_path / subdir / name))
            for subdir in ("live", "batch")
        )
        assert_rows(live_df, collect_rows(batch_df))


def test_transform_raises_when_raw_dataset_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="generation_raw"):
        run("transform", tmp_path, tmp_path / "processed")


def test_stream_processes_available_input_files(spark, run, tmp_path):
    readings_df = table(
        spark,
        "generation_readings",
        [make_reading_row(1, 1, 0, 2.0), make_reading_row(2, 1, 1, 3.0)],
    )
    readings_df.write.parquet(str(tmp_path / "generation_readings.parquet"))
    run("stream", "daily-generation", tmp_path, tmp_path / "live")
    daily_df = spark.read.parquet(str(tmp_path / "live" / "daily_generation.parquet"))
    assert collect_rows(daily_df.select("mwh")) == [(5.0,)]


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        (["resume"], "records.parquet"),
        (["ingest-register"], "register_lines.parquet"),
        (["compact"], "current_readings.parquet"),
        (["register", "--start"], "plant_register.parquet/snapshot=2"),
    ],
)
def test_incremental_command_populates_output_table(
    spark, run, small_dir, tmp_path, command, stored
):
    run(*command, small_dir, tmp_path)
    assert not spark.read.parquet(str(tmp_path / stored)).isEmpty()
