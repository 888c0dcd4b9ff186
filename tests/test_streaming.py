"""Test streaming job output between micro-batches and after a failed batch is retried."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import collect_list, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    get_file_mtimes,
    make_reading_row,
    collect_rows,
    table,
)
from wattmix.sources.tables import read_input_stream
from wattmix.streaming import (
    alerts,
    annual_mart,
    feed_health,
    meter_totals,
    raw_zone,
    restatement,
    silences,
)
from wattmix.streaming.running import (
    catch_up,
    create_checkpointed_writer,
    replay_as_stream,
)
from wattmix.vocabulary import SOLAR, WIND


class FileStreamSource:
    """An input directory that tests write Parquet files to, and the stream that reads it."""

    def __init__(self, spark, data_dir: Path, name: str):
        self._name = name
        self._numbers = itertools.count()
        self._folder = data_dir / f"{name}.parquet"
        self._folder.mkdir()
        self.stream = read_input_stream(spark, str(data_dir), name)

    def deliver(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._name, list(rows)), path)


@pytest.fixture
def meters(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "generation_readings")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(autouse=True)
def stop_after_second_batch(monkeypatch):
    """Make each foreachBatch sink fail once, after writing its second batch and before the commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        pending_errors = [InterruptedError("stopped for the test")]

        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)


def catch_up_after_stop(writers):
    for writer in writers:
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            catch_up([writer])
    catch_up(writers)


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark, out):
    arrival_times = [None, datetime.min, *map(at, range(28))]
    df = table(
        spark, "n int, received_at timestamp_ntz", list(enumerate(arrival_times))
    )

    def build_writers(stream):
        writer = create_checkpointed_writer(
            stream.withColumn("batch", current_timestamp()), out, "rows"
        )
        return [writer.format("parquet").option("path", f"{out}/rows.parquet")]

    replay_as_stream(build_writers, [df], "received_at")
    ids_by_batch = (
        spark.read.parquet(f"{out}/rows.parquet")
        .groupBy("batch")
        .agg(collect_list("n"))
    )
    batches = [sorted(row_ids) for _, row_ids in sorted(ids_by_batch.collect())]
    assert [len(batch) for batch in batches] == [11, 9, 10]
    assert sum(batches, []) == list(range(30))


def test_late_corrections_update_or_delete_daily_totals(spark, meters, out):
    writers = meter_totals.maintain_daily_generation(meters.stream, out)
    meters.deliver(
        *[
            make_reading_row(n, 1, hour, 9.0)
            for n, hour in enumerate([0, 1, 1000, 2000])
        ]
    )
    catch_up(writers)
    unaffected_partition = Path(out, "daily_generation.parquet", "day=2024-03-24")
    mtimes_before = get_file_mtimes(unaffected_partition)

    meters.deliver(
        make_reading_row(10, 1, 0, 2.0, delay=5000),
        make_reading_row(11, 1, 1000, -1.0, delay=5000),
    )
    catch_up_after_stop(writers)
    assert_rows(
        meter_totals.read_totals(spark, out, meter_totals.DAILY_GENERATION_TABLE),
        [(1, date(2024, 1, 1), 11.0, 2, 9.0), (1, date(2024, 3, 24), 9.0, 1, 9.0)],
    )
    assert mtimes_before and get_file_mtimes(unaffected_partition) == mtimes_before


def test_unaffected_days_are_skipped_and_old_batches_are_compacted(
    spark, meters, out, monkeypatch
):
    monkeypatch.setattr(restatement, "LOG_SLOTS", 3)
    writers = meter_totals.maintain_daily_generation(meters.stream, out)
    meters.deliver(make_reading_row(0, 1, 0, 1.0), make_reading_row(1, 1, 24, 1e30))
    catch_up(writers)
    # Deliberately corrupt the first day's files so that any batch that reads them fails.
    first_day_files = {
        path: path.read_bytes()
        for path in get_file_mtimes(out)
        if "=2024-01-01" in str(path)
    }
    for path in first_day_files:
        path.write_bytes(b"spoilt")

    for hour in range(25, 30):
        meters.deliver(make_reading_row(hour, 1, hour, float(hour)))
        (catch_up_after_stop if hour == 25 else catch_up)(writers)
    meters.deliver(make_reading_row(99, 1, 24, 2.0, delay=9))
    catch_up(writers)

    assert first_day_files and {path.read_bytes() for path in first_day_files} == {
        b"spoilt"
    }
    for path, content in first_day_files.items():
        path.write_bytes(content)
    assert_rows(
        meter_totals.read_totals(spark, out, meter_totals.DAILY_GENERATION_TABLE),
        [(1, date(2024, 1, 1), 1.0, 1, 1.0), (1, date(2024, 1, 2), 137.0, 6, 29.0)],
    )
    assert len(list(Path(out).glob("*_log.parquet/log_day=2024-01-02/*"))) == 3
    assert spark.read.parquet(f"{out}/daily_generation_bookings.parquet").count() == 3


def test_renewable_share_uses_original_reading_when_correction_arrives_first(
    spark, meters, taxonomy, out
):
    labels = table(spark, "plant_type_labels", [("EÓLICA", WIND)])
    writers = meter_totals.maintain_renewable_share(
        meters.stream, labels, taxonomy, out
    )
    meters.deliver(make_reading_row(5, 1, 0, 9.0), make_reading_row(6, 2, 0, 9.0))
    catch_up(writers)
    meters.deliver(
        make_reading_row(1, 1, 0, 2.0, delay=48),
        make_reading_row(2, 2, 0, 3.0, delay=49),
    )
    catch_up_after_stop(writers)
    windows = meter_totals.read_totals(spark, out, meter_totals.RENEWABLE_SHARE_TABLE)
    assert_rows(windows, [(at(start), 2.0, 2.0, 100.0) for start in (-18, -12, -6, 0)])


def test_load_coverage_joins_hours_when_one_stream_lags(spark, meters, tmp_path, out):
    loads = FileStreamSource(spark, tmp_path, "load_readings")
    writers = meter_totals.maintain_load_coverage(meters.stream, loads.stream, out)
    meters.deliver(make_reading_row(1, 1, 0, 5.0), make_reading_row(2, 1, 2000, 5.0))
    catch_up(writers)
    assert meter_totals.read_totals(
        spark, out, meter_totals.LOAD_COVERAGE_TABLE
    ).isEmpty()

    loads.deliver((1, 1, at(0.5), "Sul", 20.0, at(2)))
    catch_up_after_stop(writers)
    coverage = meter_totals.read_totals(spark, out, meter_totals.LOAD_COVERAGE_TABLE)
    assert_rows(coverage, [("Sul", at(0), 5.0, 20.0, 25.0)])


def test_late_messages_are_deduplicated_and_earlier_days_are_restated(
    spark, meters, out
):
    writers = feed_health.monitor_feed(meters.stream, out)
    late_reading = make_reading_row(3, 1, 0, None, delay=50)
    meters.deliver(make_reading_row(2, 1, 0, 1.0), late_reading)
    catch_up(writers)
    meters.deliver(late_reading, make_reading_row(1, 1, 0, 1.0, delay=51))
    catch_up_after_stop(writers)
    assert_rows(
        feed_health.read_feed_health(spark, out),
        [
            (date(2024, 1, 1), 1, 1, 1, 0, 0, 3600),
            (date(2024, 1, 3), 3, 2, 1, 2, 1, 51 * 3600),
        ],
    )
    late_messages = spark.read.parquet(f"{out}/late_messages.parquet")
    assert collect_rows(late_messages.select("reading_id")) == [(1,), (3,)]


def test_ongoing_silence_raises_alert_and_is_updated_without_duplicates(
    spark, meters, out
):
    writers = silences.alert_on_silence(meters.stream, out)
    meters.deliver(
        make_reading_row(1, 1, 0, None),
        make_reading_row(2, 2, 0, 1.0),
        make_reading_row(3, 2, 4, 1.0),
    )
    catch_up(writers)
    assert_rows(
        silences.read_silences(spark, out), [(1, at(0), None), (2, at(0), at(4))]
    )

    # Unit 2's reading for hour 2 is still on time and closes its gap; unit 1's arrives too late.
    meters.deliver(
        make_reading_row(4, 2, 2, 1.0, 6),
        make_reading_row(5, 1, 2, 1.0, 7),
        make_reading_row(6, 1, 7, 1.0, 6),
    )
    catch_up_after_stop(writers)
    assert_rows(silences.read_silences(spark, out), [(1, at(0), at(7))])

    meters.deliver(make_reading_row(7, 1, 30, 1.0))
    catch_up(writers)
    expected = [(1, at(0), at(7)), (1, at(7), at(30)), (2, at(4), None)]
    assert_rows(silences.read_silences(spark, out), expected)


def test_capacity_alerts_are_deduplicated_regardless_of_redelivery_delay(
    spark, meters, out
):
    register = table(spark, "plant_id bigint, capacity_kw double", [(1, 5000.0)])
    writers = alerts.alert_over_capacity(meters.stream, register, out)
    over_capacity = make_reading_row(1, 1, 0, 5.01)
    meters.deliver(
        over_capacity,
        make_reading_row(2, 1, 1, 5.0),
        make_reading_row(3, 1, 2, float("inf")),
    )
    catch_up(writers)
    meters.deliver(
        over_capacity, make_reading_row(4, 1, 0, 1.0), make_reading_row(5, 1, 9000, 6.0)
    )
    catch_up_after_stop(writers)
    assert collect_rows(
        alerts.read_capacity_alerts(spark, out).select("reading_id")
    ) == [(1,), (5,)]


def test_late_declarations_update_fact_table_and_annual_mart(
    spark, taxonomy, tmp_path, out
):
    source = FileStreamSource(spark, tmp_path, "generation_raw")
    writers = annual_mart.maintain_annual_mart(source.stream, taxonomy, out)
    old_row, new_row = (
        (1, date(year, 1, 1), *[None] * 3, SOLAR, None, "100") for year in (1990, 2024)
    )
    source.deliver(new_row)
    catch_up(writers)
    source.deliver(old_row, new_row)
    catch_up_after_stop(writers)
    totals = annual_mart.read_annual_mart(spark, out).select(
        "year", "row_count", "total_gwh"
    )
    assert_rows(totals, [(1990, 1, 72.0), (2024, 2, 144.0)])
    assert spark.read.parquet(f"{out}/generation.parquet").count() == 3


def test_failed_responses_are_quarantined_with_raw_body(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "feed_extracts")
    writers = raw_zone.land_responses(source.stream, out)
    # Both bodies are synthetic; the second is truncated.
    for index, body in enumerate(['[{"val_carga": "2.5"}]', '[{"val_carga": 1}']):
        source.deliver((index, "load", 2020, at(0), 200, body))
        (catch_up_after_stop if index else catch_up)(writers)
    assert_rows(
        raw_zone.summarize_raw_zone(spark, out), [("load", 2020, 1, 1, None, None, 2.5)]
    )
    failures = spark.read.parquet(f"{out}/streamed_failures.parquet").select(
        "body", "reason"
    )
    assert collect_rows(failures) == [('[{"val_carga": 1}', "not_json")]
