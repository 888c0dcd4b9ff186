"""Queries for the seven standard reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wattmix.operators.marts import annual_totals
from wattmix.operators.reports import run_report
from wattmix.plans.reporting import publish_reports, publish_views
from wattmix.queries import inputs, marts
from wattmix.queries.inputs import ANNUAL_CTE, FACTS_CTE, sql_round_half_away
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input


def _sql_rounded_gwh(gwh_hundredths: str) -> str:
    return f"{sql_round_half_away(gwh_hundredths, '100')}::DOUBLE"


def _sql_percent(numerator: str, denominator: str, digits: int) -> str:
    return f"{sql_round_half_away(f'({numerator}) * {100 * 10**digits}', denominator)} / {10**digits}"


def generation_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy and share per source, ordered by year and then by descending energy."""
    return run_report("generation_overview", marts.annual_by_source(spark, data_dir))


GENERATION_OVERVIEW_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, source, source_type, source_group, {_sql_rounded_gwh("cents")} AS gwh,
       {_sql_percent("cents", "year_cents", 2)} AS share_pct
FROM annual ORDER BY year, gwh DESC, source"""


def renewable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly total energy, split into renewable and non-renewable amounts and shares."""
    return run_report("renewable_split", marts.annual_by_source(spark, data_dir))


RENEWABLE_SPLIT_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, {_sql_rounded_gwh("year_cents")} AS total_gwh, {_sql_rounded_gwh("cents")} AS renewable_gwh,
       {_sql_percent("cents", "year_cents", 2)} AS renewable_pct,
       {_sql_rounded_gwh("year_cents - cents")} AS non_renewable_gwh,
       {_sql_percent("year_cents - cents", "year_cents", 2)} AS non_renewable_pct
FROM (SELECT year, year_cents, sum(cents) AS cents FROM annual WHERE is_renewable GROUP BY ALL)
ORDER BY year"""


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's growth relative to its previous year with data."""
    return run_report("annual_growth", annual_totals(inputs.facts(spark, data_dir)))


ANNUAL_GROWTH_SQL = f"""WITH {ANNUAL_CTE}
SELECT now.year, now.source, {_sql_rounded_gwh("now.cents")} AS gwh,
       {_sql_rounded_gwh("earlier.cents")} AS prev_gwh,
       {_sql_percent("now.cents - earlier.cents", "earlier.cents", 1)} AS yoy_pct
FROM annual AS now
ASOF JOIN annual AS earlier ON now.source = earlier.source AND now.year > earlier.year
ORDER BY now.year, yoy_pct DESC NULLS LAST, now.source"""


def new_renewables_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly solar and wind energy, each with its share of their combined total."""
    return run_report(
        "new_renewables_share", annual_totals(inputs.facts(spark, data_dir))
    )


NEW_RENEWABLES_SHARE_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, source, {_sql_rounded_gwh("cents")} AS gwh, {_sql_percent("cents", "pair", 3)} AS share_pct
FROM (SELECT *, sum(cents) OVER (PARTITION BY year) AS pair
      FROM annual WHERE source IN ('Solar', 'Eólica'))
ORDER BY year, source"""


def source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by energy in the latest year with data."""
    return run_report("source_ranking", marts.annual_by_source(spark, data_dir))


SOURCE_RANKING_SQL = f"""WITH {ANNUAL_CTE}
SELECT source, source_type, {_sql_rounded_gwh("cents")} AS gwh,
       {_sql_percent("cents", "year_cents", 2)} AS share_pct,
       (rank() OVER (ORDER BY cents DESC))::INT AS ranking
FROM annual WHERE year = (SELECT max(year) FROM annual) ORDER BY ranking, source"""


def hydro_vs_new_renewables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly hydro energy with combined solar and wind energy."""
    return run_report(
        "hydro_vs_new_renewables", annual_totals(inputs.facts(spark, data_dir))
    )


HYDRO_VS_NEW_RENEWABLES_SQL = f"""WITH {FACTS_CTE},
sides AS (
    SELECT year, {sql_round_half_away("sum(cents) FILTER (source = 'Hidráulica')", "100")} AS hydro,
           {sql_round_half_away("sum(cents) FILTER (source IN ('Solar', 'Eólica'))", "100")} AS newer
    FROM facts GROUP BY year)
SELECT year, hydro::DOUBLE AS hydro_gwh, newer::DOUBLE AS new_renewables_gwh,
       {_sql_percent("newer", "hydro", 1)} AS ratio_pct
FROM sides ORDER BY year"""


def seasonality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, min, max and stddev of hydro, wind and solar facts per calendar month."""
    return run_report("seasonality_stats", inputs.facts(spark, data_dir))


SEASONALITY_STATS_SQL = f"""WITH {FACTS_CTE}
SELECT month, source, {sql_round_half_away("sum(cents)", "100 * count(*)")}::DOUBLE AS avg_gwh,
       {_sql_rounded_gwh("max(cents)")} AS max_gwh, {_sql_rounded_gwh("min(cents)")} AS min_gwh,
       round(stddev_samp(cents) / 100) AS stddev_gwh
FROM all_facts WHERE source IN ('Hidráulica', 'Eólica', 'Solar')
GROUP BY month, source ORDER BY source, month NULLS LAST"""


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SQL views and join the annual mart to the aggregated facts in Spark SQL."""
    raw_df = read_input(spark, data_dir, "generation_raw")
    publish_views(
        raw_df, inputs.taxonomy(spark, data_dir), create_scratch_dir(spark, "processed")
    )
    return spark.sql("""
        SELECT year, source, total_gwh, fact_gwh, row_count
        FROM annual_by_source
        JOIN (SELECT year, source, sum(rint(gwh * 100)) / 100 AS fact_gwh, count(*) AS row_count
              FROM generation GROUP BY year, source) USING (year, source)
        """)


SQL_VIEWS_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, source, cents / 100 AS total_gwh, cents / 100 AS fact_gwh, row_count FROM annual"""


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SQL views and all seven reports built on them, and return report row counts."""
    output_dir = create_scratch_dir(spark, "reports")
    raw_df = read_input(spark, data_dir, "generation_raw")
    publish_views(raw_df, inputs.taxonomy(spark, data_dir), output_dir)
    row_counts = [
        report_df.select(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report_df in publish_reports(spark, output_dir).items()
    ]
    return reduce(DataFrame.union, row_counts)


RUN_SQL_REPORTS_SQL = f"""
SELECT 'generation_overview' AS report, count(*) AS row_count FROM ({GENERATION_OVERVIEW_SQL})
UNION ALL SELECT 'renewable_split', count(*) FROM ({RENEWABLE_SPLIT_SQL})
UNION ALL SELECT 'annual_growth', count(*) FROM ({ANNUAL_GROWTH_SQL})
UNION ALL SELECT 'new_renewables_share', count(*) FROM ({NEW_RENEWABLES_SHARE_SQL})
UNION ALL SELECT 'source_ranking', count(*) FROM ({SOURCE_RANKING_SQL})
UNION ALL SELECT 'hydro_vs_new_renewables', count(*) FROM ({HYDRO_VS_NEW_RENEWABLES_SQL})
UNION ALL SELECT 'seasonality_stats', count(*) FROM ({SEASONALITY_STATS_SQL})"""
