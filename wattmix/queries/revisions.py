"""Queries that parse the grid operator's revisions and upsert them into the published tables."""

from pyspark.sql import DataFrame, SparkSession

from wattmix.functions.dates import month_start
from wattmix.operators import revisions, vintages
from wattmix.operators.cleaning import filter_with_period
from wattmix.plans.fact_store import FactStore, report_rejected_batches
from wattmix.queries import inputs
from wattmix.queries.inputs import (
    ANNUAL_SHARE_EXPR,
    FACTS_CTE,
    sql_to_millionths,
    sql_round_half_even,
    sql_parse_number,
)
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input, read_taxonomy

_TYPED_CTE = rf"""
typed AS (
    SELECT *, bool_and(period IS NULL OR day IS NOT NULL) OVER (PARTITION BY batch_id) AS accepted
    FROM (SELECT *, {sql_parse_number("avg_mw")} AS mw,
                 CASE WHEN regexp_full_match(period, '\d{{4}}-\d\d-\d\d')
                      THEN try_cast(period AS DATE) END AS day
          FROM generation_revisions))"""

_MERGED_CTE = f"""{FACTS_CTE}, {_TYPED_CTE},
usable AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
           {sql_round_half_even(sql_to_millionths("mw") + " * 72", "1000000")} AS cents
    FROM typed
    WHERE accepted AND day IS NOT NULL AND (withdrawn OR (source IS NOT NULL AND mw >= 0))),
winners AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY plant_id, month_start ORDER BY revision_id DESC) = 1),
merged AS (
    SELECT plant_id, month_start, source, subsystem, avg_mw, cents, NULL::BIGINT AS revision_id
    FROM facts ANTI JOIN winners USING (plant_id, month_start)
    UNION ALL
    SELECT plant_id, month_start, source, subsystem, mw, cents, revision_id
    FROM winners WHERE NOT withdrawn)"""


def _build_fact_store(spark: SparkSession, data_dir: str) -> FactStore:
    store = FactStore(create_scratch_dir(spark, "processed"), read_taxonomy(spark))
    store.load(read_input(spark, data_dir, "generation_raw"))
    return store


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast revision columns. An invalid date rejects its batch; an invalid measure becomes null."""
    raw_df = read_input(spark, data_dir, "generation_revisions")
    rejected_batches = report_rejected_batches(
        raw_df, create_scratch_dir(spark, "revisions")
    )
    typed_df = revisions.coerce_types(raw_df, rejected_batches)
    return typed_df.select("revision_id", "batch_id", "accepted", "period", "avg_mw")


COERCE_TYPES_SQL = f"""WITH {_TYPED_CTE}
SELECT revision_id, batch_id, accepted, if(accepted, day, NULL) AS period,
       if(accepted, mw, NULL) AS avg_mw
FROM typed"""


def upsert_monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, merge revisions (updates, deletes and inserts) and read it back."""
    store = _build_fact_store(spark, data_dir)
    store.merge_revisions(read_input(spark, data_dir, "generation_revisions"))
    period = month_start("period").alias("period")
    return filter_with_period(store.facts()).select(
        "plant_id", period, "source", "subsystem", "avg_mw", "gwh", "revision_id"
    )


UPSERT_MONTHLY_REVISIONS_SQL = f"""WITH {_MERGED_CTE}
SELECT plant_id, month_start AS period, source, subsystem, avg_mw, cents / 100 AS gwh, revision_id
FROM merged"""


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the annual mart, then incrementally refresh only the years affected by revisions."""
    store = _build_fact_store(spark, data_dir)
    store.publish_annual_mart()
    affected_years = store.merge_revisions(
        read_input(spark, data_dir, "generation_revisions")
    )
    mart = store.refresh_annual_mart(affected_years)
    return mart.select(
        "year", "source", "total_gwh", "share_pct", "previous_gwh", "refreshed"
    )


REFRESH_MARTS_INCREMENTAL_SQL = f"""WITH {_MERGED_CTE},
rebuilt AS (
    SELECT year(month_start)::INT AS year, source, sum(cents) AS cents FROM merged GROUP BY ALL),
earlier AS (SELECT year, source, sum(cents) / 100 AS previous_gwh FROM facts GROUP BY ALL)
SELECT year, source, cents / 100 AS total_gwh, {ANNUAL_SHARE_EXPR} AS share_pct, previous_gwh,
       year IN (SELECT year(day) FROM winners) AS refreshed
FROM (SELECT *, sum(cents) OVER (PARTITION BY year) AS year_cents FROM rebuilt)
LEFT JOIN earlier USING (year, source)"""


def annual_mart_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual mart snapshots as of each revision date, for auditing published figures."""
    raw_df = read_input(spark, data_dir, "generation_revisions")
    rejected_batches = report_rejected_batches(
        raw_df, create_scratch_dir(spark, "revisions")
    )
    valid_df = revisions.get_valid_revisions(
        revisions.validate_revisions(raw_df, rejected_batches)
    )
    return vintages.annual_mart_vintages(inputs.facts(spark, data_dir), valid_df)


ANNUAL_MART_VINTAGES_SQL = f"""WITH {_MERGED_CTE},
days AS (SELECT DISTINCT issued_at::DATE AS as_of FROM usable),
standing AS (
    FROM days JOIN usable ON issued_at::DATE <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, plant_id, month_start ORDER BY revision_id DESC) = 1),
rebuilt AS (
    SELECT as_of, year(month_start)::INT AS year, source, sum(cents) AS cents
    FROM (SELECT as_of, month_start, source, cents
          FROM (SELECT *, unnest((SELECT list(as_of) FROM days)) AS as_of FROM facts)
          ANTI JOIN standing USING (as_of, plant_id, month_start)
          UNION ALL SELECT as_of, month_start, source, cents FROM standing WHERE NOT withdrawn)
    GROUP BY ALL)
SELECT as_of, year, source, cents / 100 AS total_gwh, {ANNUAL_SHARE_EXPR} AS share_pct,
       (cents - coalesce(original, 0)) / 100 AS revised_gwh
FROM (SELECT *, sum(cents) OVER (PARTITION BY as_of, year) AS year_cents FROM rebuilt)
LEFT JOIN (SELECT year, source, sum(cents) AS original FROM facts GROUP BY ALL)
USING (year, source)"""
