"""Queries for the dashboard's filters, charts and KPI cards, run for each stored filter request."""

from pyspark.sql import DataFrame, SparkSession

from wattmix.operators import dashboard, estimates
from wattmix.operators.slicing import Slice
from wattmix.plans.reporting import refresh_dashboard
from wattmix.plans.transformation import publish_facts
from wattmix.queries import inputs
from wattmix.queries.inputs import (
    ANNUAL_CTE,
    ANNUAL_SHARE_EXPR,
    CLASS_COLUMNS,
    FACTS_CTE,
    sql_round_half_even,
)
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input
from wattmix.vocabulary import HYDRO, NUCLEAR, SOLAR, THERMAL, WIND

# Warm-season months (October to March) of 2017 to 2023, for all sources except biomass.
WARM_SEASON_SLICE = Slice(
    2017,
    2023,
    ("1", "2", "3", "10", "11", "12"),
    (HYDRO, WIND, SOLAR, THERMAL, NUCLEAR),
)

_SLICE_PREDICATE = """
    year BETWEEN year_from AND year_to
    AND (coalesce(len(month_list), 0) = 0 OR list_contains(
         [try_cast(m AS INT) FOR m IN month_list IF regexp_full_match(m, ' *[+-]?[0-9]+ *')],
         month))
    AND (coalesce(len(source_list), 0) = 0 OR list_contains(source_list, source))"""

_SLICES_CTE = f"""{FACTS_CTE},
sliced AS (
    SELECT request_id, year_from, cells.*
    FROM slice_requests
    JOIN (SELECT year, month, source, sum(cents) AS cents, count(*) AS row_count
          FROM facts GROUP BY ALL) AS cells ON {_SLICE_PREDICATE}),
yearly AS (
    SELECT totals.*, {CLASS_COLUMNS},
           sum(cents) OVER (PARTITION BY request_id, year) AS year_cents,
           max(year) OVER (PARTITION BY request_id) AS last_year
    FROM (SELECT request_id, year_from, year, source, sum(cents) AS cents
          FROM sliced GROUP BY ALL) AS totals
    LEFT JOIN source_taxonomy USING (source))"""


def _sql_total(year: str, condition: str = "true") -> str:
    return f"(coalesce(sum(cents) FILTER (year = {year} AND {condition}), 0) / 100)"


def _sql_growth(condition: str = "true") -> str:
    start_gwh = _sql_total("year_from", condition)
    last_gwh = _sql_total("last_year", condition)
    return f"if({start_gwh} > 0, ({last_gwh} / {start_gwh} - 1) * 100, 0)"


def _load_aggregates_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    agg_df = dashboard.build_monthly_aggregates(inputs.facts(spark, data_dir))
    return agg_df, read_input(spark, data_dir, "slice_requests")


def filter_slice(
    spark: SparkSession, data_dir: str, view: Slice = WARM_SEASON_SLICE
) -> DataFrame:
    """Return the fact rows that match a dashboard filter."""
    filtered_df = view.apply_by_period(inputs.facts(spark, data_dir))
    return filtered_df.select(
        "plant_id", "period", "year", "month", "source", "subsystem", "gwh"
    )


FILTER_SLICE_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, period, year, month, source, subsystem, cents / 100 AS gwh
FROM facts
WHERE year BETWEEN 2017 AND 2023 AND month IN (1, 2, 3, 10, 11, 12)
  AND source IN ('Hidráulica', 'Eólica', 'Solar', 'Termelétrica', 'Nuclear')"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, year bounds and sources available as filter options."""
    return dashboard.filter_domains(
        dashboard.build_monthly_aggregates(inputs.facts(spark, data_dir))
    )


FILTER_DOMAINS_SQL = f"""WITH {FACTS_CTE}
SELECT 'year' AS dimension, year::VARCHAR AS value,
       (row_number() OVER (ORDER BY year))::INT AS sort_order
FROM facts GROUP BY year
UNION ALL
SELECT 'source', source, (row_number() OVER (ORDER BY source))::INT FROM facts GROUP BY source
UNION ALL SELECT 'min_year', min(year)::VARCHAR, 1 FROM facts HAVING count(*) > 0
UNION ALL SELECT 'max_year', max(year)::VARCHAR, 1 FROM facts HAVING count(*) > 0"""


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and build the five charts of the unfiltered view from it."""
    output_dir = create_scratch_dir(spark, "dashboard")
    taxonomy = inputs.taxonomy(spark, data_dir)
    publish_facts(read_input(spark, data_dir, "generation_raw"), taxonomy, output_dir)
    return refresh_dashboard(spark, output_dir, output_dir, taxonomy)


RUN_DASHBOARD_REFRESH_SQL = f"""WITH {ANNUAL_CTE}
SELECT 'evolution' AS chart, source AS series, year AS x_value, cents / 100 AS y_value FROM annual
UNION ALL SELECT 'share', source, year, {ANNUAL_SHARE_EXPR} FROM annual
UNION ALL SELECT 'composition', source, 0, sum(cents) / 100 FROM facts GROUP BY source
UNION ALL
SELECT 'seasonality', source, month, sum(cents) / 100 / count(*) FROM facts GROUP BY source, month
UNION ALL
SELECT 'renewable_mix', 'Renovável', year, {sql_round_half_even("sum(cents) * 1000", "year_cents")} / 10
FROM annual WHERE is_renewable GROUP BY year, year_cents"""


def slice_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's annual energy and share of the filtered total, per request."""
    agg_df, requests = _load_aggregates_and_requests(spark, data_dir)
    return dashboard.slice_annual(agg_df, requests, inputs.taxonomy(spark, data_dir))


SLICE_ANNUAL_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, year, source, source_type, is_renewable, cents / 100 AS gwh,
       {ANNUAL_SHARE_EXPR} AS share_pct
FROM yearly"""


def period_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's energy and share over the entire selected period, per request."""
    return dashboard.period_composition(*_load_aggregates_and_requests(spark, data_dir))


PERIOD_COMPOSITION_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, source, part / 100 AS gwh,
       {sql_round_half_even("part * 10000", "whole")} / 100 AS share_pct
FROM (SELECT request_id, source, sum(cents) AS part,
             sum(part) OVER (PARTITION BY request_id) AS whole
      FROM sliced GROUP BY request_id, source)"""


def slice_renewable_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual renewable percentage of the filtered generation, per request."""
    agg_df, requests = _load_aggregates_and_requests(spark, data_dir)
    return dashboard.slice_renewable_mix(
        agg_df, requests, inputs.taxonomy(spark, data_dir)
    )


SLICE_RENEWABLE_MIX_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, year, {sql_round_half_even("sum(cents) * 1000", "year_cents")} / 10 AS renewable_pct
FROM yearly WHERE is_renewable GROUP BY request_id, year, year_cents"""


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean energy per fact row by request, month and source, with month labels."""
    return dashboard.seasonal_profile(*_load_aggregates_and_requests(spark, data_dir))


SEASONAL_PROFILE_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, month,
       split_part('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ', month) AS month_name,
       source, sum(cents) / 100 / sum(row_count) AS avg_gwh
FROM sliced GROUP BY request_id, month, source"""


def leading_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top source and its share in the latest year with data, per request."""
    return dashboard.leading_source(*_load_aggregates_and_requests(spark, data_dir))


LEADING_SOURCE_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, last_year, source, {ANNUAL_SHARE_EXPR} AS share_pct
FROM yearly
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY year DESC, cents DESC, source) = 1"""


def kpi_source_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known source's growth from a request's start year to its last year with data."""
    agg_df, requests = _load_aggregates_and_requests(spark, data_dir)
    return dashboard.kpi_source_growth(
        agg_df, requests, inputs.taxonomy(spark, data_dir)
    )


KPI_SOURCE_GROWTH_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, known AS source, year_from AS start_year, last_year,
       {_sql_total("year_from", "y.source = known")} AS start_gwh,
       {_sql_total("last_year", "y.source = known")} AS last_gwh,
       {_sql_growth("y.source = known")} AS growth_pct
FROM (SELECT *, unnest((SELECT list(t.source) FROM source_taxonomy AS t)) AS known FROM yearly) AS y
GROUP BY request_id, known, year_from, last_year"""


def _build_slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    agg_df, requests = _load_aggregates_and_requests(spark, data_dir)
    return dashboard.slice_summary(agg_df, requests, inputs.taxonomy(spark, data_dir))


def slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for all KPI cards and insights, per request."""
    return _build_slice_summary(spark, data_dir).drop("start_year")


SLICE_SUMMARY_SQL = f"""WITH {_SLICES_CTE}
SELECT request_id, last_year, {_sql_total("year_from")} AS start_gwh,
       {_sql_total("last_year")} AS last_gwh, last_gwh / 1000 AS total_twh,
       {_sql_growth()} AS change_pct,
       {_sql_growth("source = 'Solar'")} AS solar_growth_pct,
       {_sql_growth("source = 'Eólica'")} AS wind_growth_pct,
       {_sql_total("last_year", "is_renewable")} / nullif(last_gwh, 0) * 100 AS renewable_pct,
       first(source ORDER BY year DESC, cents DESC, source) AS leading_source
FROM yearly GROUP BY request_id, last_year"""


def kpi_total_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total generation KPI for the latest year with data, per request."""
    return slice_summary(spark, data_dir).select(
        "request_id", "last_year", "last_gwh", "total_twh"
    )


KPI_TOTAL_GENERATION_SQL = f"""
SELECT request_id, last_year, last_gwh, total_twh FROM ({SLICE_SUMMARY_SQL})"""


def kpi_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's latest-year renewable share KPI, or 0 if it selects no renewables."""
    return slice_summary(spark, data_dir).select(
        "request_id", "last_year", "renewable_pct"
    )


KPI_RENEWABLE_SHARE_SQL = (
    f"SELECT request_id, last_year, renewable_pct FROM ({SLICE_SUMMARY_SQL})"
)


def total_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in total generation from the start year to the latest year, per request."""
    metric_columns = ["start_year", "last_year", "start_gwh", "last_gwh", "change_pct"]
    return _build_slice_summary(spark, data_dir).select("request_id", *metric_columns)


TOTAL_CHANGE_SQL = f"""
SELECT request_id, year_from AS start_year, last_year, start_gwh, last_gwh, change_pct
FROM ({SLICE_SUMMARY_SQL}) JOIN slice_requests USING (request_id)"""


def approx_active_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of generating plants in each request's slice."""
    requests = read_input(spark, data_dir, "slice_requests")
    return estimates.estimate_active_plants(inputs.facts(spark, data_dir), requests)


EXACT_ACTIVE_PLANTS_SQL = f"""WITH {FACTS_CTE},
cells AS (
    SELECT year, month, source, list(plant_id) AS ids FROM facts WHERE avg_mw > 0 GROUP BY ALL)
SELECT request_id, coalesce(list_unique(flatten(list(ids))), 0) AS active_plants
FROM slice_requests LEFT JOIN cells ON {_SLICE_PREDICATE} GROUP BY request_id"""
