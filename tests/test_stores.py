"""Test that table updates are idempotent and independent of ordering and batching."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_rows,
    at,
    get_file_mtimes,
    make_declarations_df,
    make_reading_row,
    collect_rows,
    table,
)
from tests.task_log import collect_task_metrics
from wattmix.plans.fact_store import FactStore
from wattmix.plans.ingestion import ingest_declarations
from wattmix.plans.reading_store import ReadingStore
from wattmix.plans.transformation import run_transformation
from wattmix.sources import storage
from wattmix.vocabulary import SOLAR

RAW = [(1, date(year, 1, 15), SOLAR, 100) for year in (2019, 2020, 2020, 2021)]


def make_revisions_df(spark, *revisions):
    """Build January revisions for plant 1 from (revision_id, year, avg_mw); a None avg_mw marks a withdrawal."""
    rows = [
        (
            revision_id,
            revision_id,
            at(0),
            1,
            f"{year}-01-01",
            SOLAR,
            "Sul",
            mw,
            mw is None,
        )
        for revision_id, year, mw in revisions
    ]
    return table(spark, "generation_revisions", rows)


@pytest.fixture
def store(spark, taxonomy, tmp_path):
    store = FactStore(str(tmp_path), taxonomy)
    store.load(make_declarations_df(spark, RAW))
    return store


def test_reload_years_does_not_rewrite_other_partitions(spark, store, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "generation.parquet" / "year=2019")
    for _ in range(2):
        store.reload_years(
            make_declarations_df(spark, RAW[:3]), [2020, 2021], load_no=2
        )
    assert collect_rows(store.facts().select("year", "load_no")) == [
        (2019, 1),
        (2020, 2),
        (2020, 2),
    ]
    assert (
        get_file_mtimes(tmp_path / "generation.parquet" / "year=2019") == mtimes_before
    )


def test_stale_duplicate_and_reloaded_input_does_not_revert_revisions(
    spark, store, tmp_path
):
    newer_revisions = make_revisions_df(
        spark, (5, 2020, "7"), (6, 2021, None), (7, 2022, "8")
    )
    expected = [(2019, 100.0, None), (2020, 7.0, 5), (2022, 8.0, 7)]
    assert store.merge_revisions(newer_revisions) == [2020, 2021, 2022]
    assert_rows(store.facts().select("year", "avg_mw", "revision_id"), expected)

    mtimes_before = get_file_mtimes(tmp_path / "generation.parquet")
    store.merge_revisions(make_revisions_df(spark, (1, 2020, "1"), (2, 2021, "2")))
    store.merge_revisions(newer_revisions)
    assert get_file_mtimes(tmp_path / "generation.parquet") == mtimes_before

    store.reload_years(make_declarations_df(spark, RAW), [2020, 2021], load_no=2)
    assert_rows(store.facts().select("year", "avg_mw", "revision_id"), expected)


def test_full_transformation_preserves_merged_revisions(
    spark, store, taxonomy, tmp_path
):
    store.merge_revisions(make_revisions_df(spark, (1, 2020, "7"), (2, 2021, None)))
    ingest_declarations(make_declarations_df(spark, RAW), str(tmp_path))
    run_transformation(spark, str(tmp_path), str(tmp_path), taxonomy)
    assert collect_rows(store.facts().select("year", "avg_mw")) == [
        (2019, 100.0),
        (2020, 7.0),
    ]


def test_transformation_failing_on_invalid_date_leaves_outputs_unchanged(
    spark, taxonomy, tmp_path
):
    def transform(period):
        raw = table(
            spark, "period string, source string, avg_mw double", [(period, SOLAR, 1.0)]
        )
        storage.write_table(raw, storage.table_path(str(tmp_path), "generation_raw"))
        run_transformation(spark, str(tmp_path), str(tmp_path / "out"), taxonomy)

    transform("2020-01-01")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        transform("not a date")
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_invalid_revisions_stay_quarantined_across_merges(spark, store, tmp_path):
    store.merge_revisions(make_revisions_df(spark, (1, 2020, "-7"), (2, 2020, "n/d")))
    store.merge_revisions(make_revisions_df(spark, (2, 2020, "n/d"), (3, "20x0", "7")))
    rejected = spark.read.parquet(str(tmp_path / "rejected_revisions.parquet"))
    expected_reasons = [
        (1, "negative_power"),
        (2, "unreadable_power"),
        (3, "refused_batch"),
    ]
    assert collect_rows(rejected.select("revision_id", "reason")) == expected_reasons


def test_annual_mart_refresh_is_idempotent_across_restarts(spark, store, tmp_path):
    store.publish_annual_mart()
    mtimes_before = get_file_mtimes(tmp_path / "annual_by_source.parquet" / "year=2019")
    revisions = make_revisions_df(spark, (1, 2020, "50"), (2, 2021, None))
    store.merge_revisions(revisions)
    for _ in range(2):
        mart = store.refresh_annual_mart(store.merge_revisions(revisions))
        assert_rows(
            mart.select("year", "total_gwh", "previous_gwh", "refreshed"),
            [(2019, 72.0, 72.0, False), (2020, 36.0, 144.0, True)],
        )
    assert (
        get_file_mtimes(tmp_path / "annual_by_source.parquet" / "year=2019")
        == mtimes_before
    )


def test_upsert_is_idempotent_and_independent_of_batch_boundaries(spark, tmp_path):
    first, second, third = (
        make_reading_row(n, 1, 0, mw) for n, mw in enumerate([1.0, 2.0, float("inf")])
    )
    other_week = make_reading_row(9, 1, 500, -1.0)
    store = ReadingStore(spark, str(tmp_path))
    for batch in ([first, first, third, other_week], [first, second]):
        store.upsert(table(spark, "generation_readings", batch))
    current = store.current().select(
        "din_instante", "reading_id", "val_geracao", "versions"
    )
    assert_rows(current, [(at(0), 2, None, 3), (at(500), 9, -1.0, 1)])

    mtimes_before = get_file_mtimes(tmp_path)
    store.upsert(table(spark, "generation_readings", [first, second]))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_interrupted_before_recording_ids_can_be_retried(
    spark, tmp_path, monkeypatch
):
    original_overwrite = storage.overwrite_partitions

    def overwrite_then_fail(*args):
        original_overwrite(*args)
        raise InterruptedError

    store = ReadingStore(spark, str(tmp_path))
    batch = table(
        spark,
        "generation_readings",
        [make_reading_row(1, 1, 0, 1.0), make_reading_row(2, 1, 0, 2.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "overwrite_partitions", overwrite_then_fail)
        store.upsert(batch)
    store.upsert(batch)
    assert collect_rows(store.current().select("val_geracao", "versions")) == [(2.0, 2)]


def test_upsert_into_new_partitions_shuffles_and_writes_once(spark, tmp_path):
    rows = [make_reading_row(n, n % 10, n // 10, 1.0) for n in range(5000)]
    store = ReadingStore(spark, str(tmp_path))
    tasks = collect_task_metrics(
        spark, lambda: store.upsert(table(spark, "generation_readings", rows))
    )
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * len(rows)
    assert (
        sum(task.rows_written for task in tasks) == store.current().count() == len(rows)
    )


def test_upsert_deduplicates_against_legacy_seen_messages_table(spark, tmp_path):
    def make_readings_df(*reading_ids):
        return table(
            spark,
            "generation_readings",
            [make_reading_row(n, 1, 0, float(n)) for n in reading_ids],
        )

    latest = make_readings_df(5).withColumn("versions", lit(2).cast("bigint"))
    latest.write.parquet(f"{tmp_path}/current_readings.parquet/week=2024-01-01")
    seen = make_readings_df(1, 5).select("reading_id", "unit_id", "din_instante")
    seen.write.parquet(f"{tmp_path}/seen_messages.parquet/week=2024-01-01")

    store = ReadingStore(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    store.upsert(make_readings_df(1, 5))
    assert get_file_mtimes(tmp_path) == mtimes_before
    store.upsert(make_readings_df(1, 3, 7))
    assert collect_rows(
        store.current().select("reading_id", "val_geracao", "versions")
    ) == [(7, 7.0, 4)]
