"""Test that the number of rows each task holds stays bounded as the meter feed grows."""

from itertools import accumulate, pairwise, product

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_rows, at, make_reading_row
from tests.task_log import collect_task_metrics
from wattmix.operators import spreading
from wattmix.queries.catalog import QUERIES
from wattmix.sources.tables import read_input_stream
from wattmix.streaming import silences
from wattmix.streaming.running import catch_up

UNITS, HOURS = 100, 120
MESSAGE_COUNT = UNITS * HOURS
ROWS_PER_TASK = 400


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Write input tables where every unit reports 1 MW each hour and the plant's capacity is 2 MW."""
    data_dir = tmp_path_factory.mktemp("feed")
    tables = {
        "generation_readings": [
            make_reading_row(n, n % UNITS, n // UNITS, 1.0)
            for n in range(MESSAGE_COUNT)
        ],
        "load_readings": [
            (n, 1, at(n), "Sul", 2.0 * UNITS, at(n + 1)) for n in range(HOURS)
        ],
        "capacity_register": [(1, *[None] * 5, 2000.0, *[None] * 3, at(0).date())],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            data_dir / f"{name}.parquet",
            compression="none",
        )
    return str(data_dir)


@pytest.fixture
def run(spark, feed_dir, monkeypatch):
    """Return a function that runs a query with small tasks, checks its rows and returns task metrics."""
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run_query(name, expected):
        return collect_task_metrics(
            spark, lambda: assert_rows(QUERIES[name](spark, feed_dir), expected)
        )

    return run_query


def test_gap_filling_has_bounded_task_size(run):
    expected = [
        (unit, at(hour), 1.0, "measured")
        for unit in range(UNITS)
        for hour in range(HOURS)
    ]
    tasks = run("fill_reading_gaps", expected)
    assert max(task.rows_read for task in tasks if task.memory) <= 4 * ROWS_PER_TASK


def test_capacity_alerts_do_not_sort_messages(run):
    tasks = run("stream_capacity_alerts", [])
    assert sum(task.rows_written for task in tasks) == MESSAGE_COUNT
    assert max(task.rows_held for task in tasks) <= HOURS


def test_feed_health_aggregation_has_bounded_task_size(run):
    arrival_dates = [at(hour + 1).date() for hour in range(HOURS)]
    expected = [
        (day, *[UNITS * arrival_dates.count(day)] * 2, 0, 0, 0, 3600)
        for day in set(arrival_dates)
    ]
    tasks = run("stream_late_readings", expected)
    assert (
        max(task.rows_held for task in tasks if task.rows_shuffled) <= 2 * ROWS_PER_TASK
    )


def test_load_coverage_join_and_log_writes_have_bounded_task_size(run):
    expected = [
        ("Sul", at(hour), 1.0 * UNITS, 2.0 * UNITS, 50.0) for hour in range(HOURS)
    ]
    tasks = run("stream_load_coverage", expected)
    assert max(task.rows_held for task in tasks) <= 2 * ROWS_PER_TASK


def test_silence_detection_preaggregates_messages_into_time_buckets(run):
    tasks = run("stream_silent_units", [])
    assert max(task.rows_held for task in tasks) <= MESSAGE_COUNT / 8


@pytest.mark.parametrize(
    ("units", "instants", "step"),
    [(1, 60_000, 1), (600, 100, 1), (600, 100, 4)],
    ids=["long_history", "many_units", "always_silent"],
)
def test_silence_detection_has_bounded_task_size(
    spark, tmp_path, monkeypatch, units, instants, step
):
    # Cover gaps of exactly four hours and just under, throughout the week and at fractional hours.
    intervals = [{0: 4, 50: 3.75}.get(index % 101, step) for index in range(instants)]
    report_hours = list(accumulate(intervals))
    reports = product(report_hours, range(units))
    rows = [
        make_reading_row(reading_id, unit, hour, 1.0)
        for reading_id, (hour, unit) in enumerate(reports)
    ]
    input_dir = tmp_path / "generation_readings.parquet"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table("generation_readings", rows), input_dir / "0.parquet"
    )
    gaps = [
        (at(start), at(end))
        for start, end in pairwise(report_hours)
        if end - start >= 4
    ]
    expected = [(unit, *gap) for unit in range(units) for gap in gaps]

    monkeypatch.setattr(spreading, "ROWS_PER_TASK", ROWS_PER_TASK)
    writers = silences.alert_on_silence(
        read_input_stream(spark, str(tmp_path), "generation_readings"), output_dir
    )
    tasks = collect_task_metrics(spark, lambda: catch_up(writers))
    assert_rows(silences.read_silences(spark, output_dir), expected)
    assert max(task.rows_read for task in tasks if task.memory) <= 12 * ROWS_PER_TASK
