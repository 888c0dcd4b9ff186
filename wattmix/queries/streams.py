"""Streaming queries. Each replays its input tables in several batches, restarting between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmix.queries import inputs
from wattmix.queries.inputs import (
    ANNUAL_CTE,
    ANNUAL_SHARE_EXPR,
    PROVISIONAL_READINGS_CTE,
    READINGS_CTE,
    RECORDS_CTE,
)
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input
from wattmix.streaming import (
    alerts,
    annual_mart,
    feed_health,
    meter_totals,
    raw_zone,
    silences,
)
from wattmix.streaming.running import replay_as_stream


def _read_generation_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "generation_readings")


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest grid operator responses as they arrive and summarize the raw zone by feed and year."""
    raw_dir = create_scratch_dir(spark, "raw")
    job = partial(raw_zone.land_responses, raw_dir=raw_dir)
    replay_as_stream(job, [read_input(spark, data_dir, "feed_extracts")], "fetched_at")
    return raw_zone.summarize_raw_zone(spark, raw_dir)


STREAM_INGEST_EXTRACTS_SQL = f"""WITH {RECORDS_CTE}
SELECT feed, year, count(DISTINCT extract_id) AS extracts, count(*) AS records,
       min(din_instante) AS first_instant, max(din_instante) AS last_instant,
       sum(CASE feed WHEN 'generation' THEN val_geracao WHEN 'load' THEN val_carga END) AS total_mw
FROM records GROUP BY feed, year"""


def stream_annual_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fact table and annual mart, including late-arriving declarations."""
    out_dir = create_scratch_dir(spark, "live")
    taxonomy = inputs.taxonomy(spark, data_dir)
    job = partial(annual_mart.maintain_annual_mart, taxonomy=taxonomy, out_dir=out_dir)
    replay_as_stream(job, [read_input(spark, data_dir, "generation_raw")], "period")
    mart = annual_mart.read_annual_mart(spark, out_dir)
    return mart.select(
        "year", "source", "source_type", "row_count", "total_gwh", "share_pct"
    )


STREAM_ANNUAL_MART_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, source, source_type, row_count, cents / 100 AS total_gwh, {ANNUAL_SHARE_EXPR} AS share_pct
FROM annual"""


def stream_daily_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily energy totals per plant, with late corrections superseding earlier readings."""
    out_dir = create_scratch_dir(spark, "live")
    job = partial(meter_totals.maintain_daily_generation, out_dir=out_dir)
    replay_as_stream(job, [_read_generation_readings(spark, data_dir)], "received_at")
    return meter_totals.read_totals(spark, out_dir, meter_totals.DAILY_GENERATION_TABLE)


STREAM_DAILY_GENERATION_SQL = f"""WITH {READINGS_CTE}
SELECT plant_id, din_instante::DATE AS day, sum(mw) AS mwh, count(*) AS readings,
       max(mw) AS peak_unit_mw
FROM readings GROUP BY 1, 2"""


def stream_sliding_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provisional renewable share over a 24-hour window that slides every six hours."""
    out_dir = create_scratch_dir(spark, "live")
    job = partial(
        meter_totals.maintain_renewable_share,
        labels=inputs.labels(spark, data_dir),
        taxonomy=inputs.taxonomy(spark, data_dir),
        out_dir=out_dir,
    )
    replay_as_stream(job, [_read_generation_readings(spark, data_dir)], "received_at")
    return meter_totals.read_totals(spark, out_dir, meter_totals.RENEWABLE_SHARE_TABLE)


STREAM_SLIDING_RENEWABLE_SHARE_SQL = f"""WITH {PROVISIONAL_READINGS_CTE}
SELECT time_bucket(INTERVAL 6 HOUR, din_instante) - to_hours(back) AS window_start,
       sum(mw) AS total_mwh, sum(if(source_type = 'Renovável', mw, 0)) AS renewable_mwh,
       renewable_mwh / nullif(total_mwh, 0) * 100 AS renewable_pct
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM first_readings)
LEFT JOIN plant_type_labels USING (nom_tipousina) LEFT JOIN source_taxonomy USING (source)
GROUP BY 1"""


def stream_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the generation and load streams to compute hourly load coverage per subsystem."""
    out_dir = create_scratch_dir(spark, "live")
    feeds = [
        _read_generation_readings(spark, data_dir),
        read_input(spark, data_dir, "load_readings"),
    ]
    replay_as_stream(
        partial(meter_totals.maintain_load_coverage, out_dir=out_dir),
        feeds,
        "received_at",
    )
    return meter_totals.read_totals(spark, out_dir, meter_totals.LOAD_COVERAGE_TABLE)


STREAM_LOAD_COVERAGE_SQL = f"""WITH {PROVISIONAL_READINGS_CTE}
SELECT subsystem, date_trunc('hour', din_instante) AS hour_start, sum(val_geracao) AS generation_mw,
       sum(val_carga) AS load_mw, generation_mw / nullif(load_mw, 0) * 100 AS coverage_pct
FROM (FROM first_readings UNION ALL BY NAME FROM first_loads)
WHERE subsystem IS NOT NULL GROUP BY 1, 2 HAVING count(unit_id) > 0 AND count(area_id) > 0"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the meter feed by arrival day for duplicates, corrections, late and invalid messages."""
    out_dir = create_scratch_dir(spark, "live")
    job = partial(feed_health.monitor_feed, out_dir=out_dir)
    replay_as_stream(job, [_read_generation_readings(spark, data_dir)], "received_at")
    return feed_health.read_feed_health(spark, out_dir)


STREAM_LATE_READINGS_SQL = """
SELECT received_at::DATE AS day, count(*) AS deliveries, count(DISTINCT reading_id) AS messages,
       count(DISTINCT reading_id) FILTER (reading_id > first_id) AS corrections,
       count(DISTINCT reading_id) FILTER (received_at > din_instante + INTERVAL 48 HOUR)
           AS late_messages,
       count(DISTINCT reading_id) FILTER ((isfinite(val_geracao) AND val_geracao >= 0) IS NOT TRUE)
           AS unusable_messages,
       max(date_sub('second', din_instante, received_at)) AS max_delay_seconds
FROM (SELECT *, min(reading_id) OVER (PARTITION BY unit_id, din_instante) AS first_id
      FROM generation_readings)
GROUP BY 1"""


def stream_silent_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever a unit's meter stops reporting on time for three hours or more."""
    out_dir = create_scratch_dir(spark, "live")
    job = partial(silences.alert_on_silence, out_dir=out_dir)
    replay_as_stream(job, [_read_generation_readings(spark, data_dir)], "received_at")
    return silences.read_silences(spark, out_dir)


STREAM_SILENT_UNITS_SQL = """
SELECT unit_id, last_heard,
       lead(last_heard) OVER (PARTITION BY unit_id ORDER BY last_heard) AS heard_again
FROM (SELECT DISTINCT unit_id, din_instante AS last_heard FROM generation_readings
      WHERE received_at <= din_instante + INTERVAL 6 HOUR)
QUALIFY coalesce(heard_again, max(last_heard) OVER ()) >= last_heard + INTERVAL 4 HOUR"""


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming meter messages whose value exceeds their plant's registered capacity."""
    out_dir = create_scratch_dir(spark, "live")
    register = read_input(spark, data_dir, "capacity_register")
    job = partial(alerts.alert_over_capacity, register=register, out_dir=out_dir)
    replay_as_stream(job, [_read_generation_readings(spark, data_dir)], "received_at")
    return alerts.read_capacity_alerts(spark, out_dir)


STREAM_CAPACITY_ALERTS_SQL = """
SELECT DISTINCT reading_id, plant_id, unit_id, din_instante, val_geracao,
       capacity_kw / 1000 AS capacity_mw
FROM generation_readings JOIN capacity_register USING (plant_id)
WHERE isfinite(capacity_kw) AND capacity_kw > 0 AND isfinite(val_geracao)
  AND round(val_geracao - capacity_kw / 1000, 10) > 0"""
