"""Data mart queries and the jobs that publish the marts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattmix.operators import marts
from wattmix.plans import ingestion, transformation
from wattmix.plans.resumable import ResumableIngestion
from wattmix.plans.transformation import ANNUAL_MART, FACTS, MIX_MART
from wattmix.queries import inputs
from wattmix.queries.inputs import (
    ANNUAL_CTE,
    ANNUAL_SHARE_EXPR,
    CLASS_COLUMNS,
    FACTS_CTE,
    RECORDS_CTE,
    sql_to_millionths,
    sql_round_half_even,
)
from wattmix.session import run_concurrently
from wattmix.sources.scratch import materialize, create_scratch_dir
from wattmix.sources.storage import read_or_empty, table_path
from wattmix.sources.tables import read_input
from wattmix.streaming.raw_zone import land_responses
from wattmix.streaming.running import replay_as_stream


def annual_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual mart: yearly energy and share of the generation mix per source."""
    return marts.annual_by_source(
        inputs.facts(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )


ANNUAL_BY_SOURCE_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, source, source_type, source_group, cents / 100 AS total_gwh,
       {ANNUAL_SHARE_EXPR} AS share_pct, is_renewable
FROM annual"""


def new_renewables_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the growth mart: monthly solar and wind energy with YoY growth (12-row lag)."""
    facts = inputs.facts(spark, data_dir)
    taxonomy = inputs.taxonomy(spark, data_dir)
    return marts.new_renewables_growth(facts, taxonomy)


NEW_RENEWABLES_GROWTH_SQL = f"""WITH {FACTS_CTE},
monthly AS (
    SELECT month_start, year, month, source, sum(cents) AS total,
           lag(total, 12) OVER (PARTITION BY source ORDER BY month_start) AS earlier
    FROM facts JOIN source_taxonomy USING (source) WHERE source_group = 'Novas renováveis'
    GROUP BY month_start, year, month, source)
SELECT strftime(month_start, '%Y-%m') AS year_month, year, month, source, total / 100 AS gwh,
       {sql_round_half_even("(total - earlier) * 10000", "earlier")} / 100 AS yoy_pct
FROM monthly ORDER BY source, year_month"""


def renewable_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mix mart: renewable energy and its share of total generation per year."""
    return marts.renewable_mix(annual_by_source(spark, data_dir))


RENEWABLE_MIX_SQL = f"""WITH {ANNUAL_CTE}
SELECT year, cents / 100 AS renewable_gwh, {ANNUAL_SHARE_EXPR} AS renewable_pct
FROM (SELECT year, year_cents, sum(cents) AS cents FROM annual WHERE is_renewable GROUP BY ALL)"""


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly energy and share of the generation mix per source."""
    return marts.monthly_share(inputs.facts(spark, data_dir))


MONTHLY_SHARE_SQL = f"""WITH {FACTS_CTE},
monthly AS (
    SELECT year, month, source, sum(cents) AS part,
           sum(part) OVER (PARTITION BY year, month) AS whole
    FROM facts GROUP BY year, month, source)
SELECT year, month, source, part / 100 AS gwh,
       {sql_round_half_even("part * 10000", "whole")} / 100 AS share_pct
FROM monthly"""


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for the latest year with data."""
    latest_df = marts.latest_year(inputs.facts(spark, data_dir))
    return latest_df.select("plant_id", "period", "year", "source", "subsystem", "gwh")


LATEST_YEAR_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, period, year, source, subsystem, cents / 100 AS gwh
FROM facts WHERE year = (SELECT max(year) FROM facts)"""


def generation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube for BI tools by year, source group and subsystem, with all subtotals."""
    cube = marts.generation_cube(
        inputs.facts(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )
    return transformation.publish_mart(
        cube, "generation_cube", create_scratch_dir(spark, "processed")
    )


GENERATION_CUBE_SQL = f"""WITH {FACTS_CTE}
SELECT grouping(year, source_group, subsystem)::INT AS rolled_up, year, source_group, subsystem,
       sum(cents) / 100 AS gwh, count(*) AS row_count, count(DISTINCT plant_id) AS plants
FROM (SELECT facts.*, {CLASS_COLUMNS} FROM facts LEFT JOIN source_taxonomy USING (source))
GROUP BY CUBE (year, source_group, subsystem) HAVING count(*) > 0"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annual and mix marts to CSV, read them back and join them on year."""
    annual_df = materialize(annual_by_source(spark, data_dir), "annual")
    exports = transformation.export_marts(
        {ANNUAL_MART: annual_df, MIX_MART: marts.renewable_mix(annual_df)},
        create_scratch_dir(spark, "exports"),
    )
    joined_df = exports[ANNUAL_MART].join(exports[MIX_MART], "year", "left")
    return joined_df.drop("source_type", "source_group")


EXPORT_CSV_SQL = f"""
SELECT * EXCLUDE (source_type, source_group)
FROM ({ANNUAL_BY_SOURCE_SQL}) LEFT JOIN ({RENEWABLE_MIX_SQL}) USING (year)"""


def run_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table, three marts and two CSV exports, and summarize each output."""
    processed_dir = create_scratch_dir(spark, "processed")
    taxonomy = inputs.taxonomy(spark, data_dir)
    return transformation.run_transformation(spark, data_dir, processed_dir, taxonomy)


RUN_TRANSFORMATION_SQL = f"""
WITH outputs (output_name, formats, row_count, gwh) AS (
    (WITH {FACTS_CTE} SELECT 'generation', ['parquet'], count(*), sum(cents) / 100 FROM all_facts)
    UNION ALL SELECT 'annual_by_source', ['parquet', 'csv'], count(*), sum(total_gwh)
              FROM ({ANNUAL_BY_SOURCE_SQL})
    UNION ALL SELECT 'new_renewables_growth', ['parquet'], count(*), sum(gwh)
              FROM ({NEW_RENEWABLES_GROWTH_SQL})
    UNION ALL SELECT 'renewable_mix', ['parquet', 'csv'], count(*), sum(renewable_gwh)
              FROM ({RENEWABLE_MIX_SQL}))
SELECT output_name, unnest(formats) AS file_format, row_count,
       round(coalesce(gwh, 0), 2) AS total_gwh
FROM outputs"""


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and the three marts as Parquet only, and summarize each output."""
    processed_dir = create_scratch_dir(spark, "processed")
    taxonomy = inputs.taxonomy(spark, data_dir)
    raw_df = read_input(spark, data_dir, "generation_raw")
    facts = transformation.publish_facts(raw_df, taxonomy, processed_dir)
    tables = transformation.publish_marts(facts, taxonomy, processed_dir)
    return transformation.describe_outputs(tables, "parquet")


PUBLISH_MARTS_SQL = f"FROM ({RUN_TRANSFORMATION_SQL}) WHERE file_format = 'parquet'"


def extracts_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grid operator responses to monthly means, clean them and publish the annual mart."""
    annual_df = transformation.run_generation_pipeline(
        read_input(spark, data_dir, "feed_extracts"),
        inputs.labels(spark, data_dir),
        inputs.taxonomy(spark, data_dir),
        create_scratch_dir(spark, "raw"),
        create_scratch_dir(spark, "processed"),
    )
    return annual_df.select("year", "source", "source_type", "total_gwh", "share_pct")


EXTRACTS_TO_MARTS_SQL = f"""WITH {RECORDS_CTE},
months AS (
    SELECT date_trunc('month', din_instante) AS period, coalesce(source, 'Outro') AS source,
           nom_subsistema, sum({sql_to_millionths("val_geracao")}) AS total,
           count(DISTINCT din_instante) AS instants
    FROM records LEFT JOIN plant_type_labels USING (nom_tipousina)
    WHERE feed = 'generation' AND year BETWEEN 2015 AND 2024 AND din_instante IS NOT NULL
      AND nom_subsistema IS NOT NULL AND val_geracao >= 0
    GROUP BY 1, 2, 3),
years AS (
    SELECT year(period)::INT AS year, source,
           sum({sql_round_half_even("total * 72", "instants * 1000000")}) AS cents
    FROM months GROUP BY 1, 2)
SELECT year, source, coalesce(source_type, 'Outro') AS source_type, cents / 100 AS total_gwh,
       {ANNUAL_SHARE_EXPR} AS share_pct
FROM (SELECT *, sum(cents) OVER (PARTITION BY year) AS year_cents FROM years)
LEFT JOIN source_taxonomy USING (source)"""


def transform_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses in each ingestion mode, transform each raw zone and union the facts."""
    extracts = read_input(spark, data_dir, "feed_extracts")
    taxonomy = inputs.taxonomy(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    ingest_by_mode = {
        "batch": partial(
            ingestion.run_ingestion, spark, data_dir, datasets=("generation",)
        ),
        "resumed": lambda raw_dir: ResumableIngestion(spark, raw_dir).run(extracts),
        "stream": lambda raw_dir: replay_as_stream(
            partial(land_responses, raw_dir=raw_dir), [extracts], "fetched_at"
        ),
    }
    output_schema = """
        period date, source string, subsystem string, source_type string, avg_mw double,
        gwh double"""

    def ingest_and_transform(mode: str) -> DataFrame:
        raw_dir = create_scratch_dir(spark, "raw")
        processed_dir = create_scratch_dir(spark, "processed")
        ingest_by_mode[mode](raw_dir)
        if transformation.read_raw_generation(spark, raw_dir) is not None:
            transformation.run_transformation(
                spark, raw_dir, processed_dir, taxonomy, labels
            )
        facts = read_or_empty(spark, table_path(processed_dir, FACTS), output_schema)
        return facts.select(lit(mode).alias("route"), "*")

    jobs = [partial(ingest_and_transform, mode) for mode in ingest_by_mode]
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


TRANSFORM_LANDED_RECORDS_SQL = f"""WITH {RECORDS_CTE},
months AS (
    SELECT route, date_trunc('month', din_instante)::DATE AS period,
           coalesce(source, 'Outro') AS source, nom_subsistema AS subsystem,
           sum({sql_to_millionths("val_geracao")}) AS total, count(DISTINCT din_instante) AS instants
    FROM (SELECT *, unnest(['batch', 'resumed', 'stream']) AS route FROM records)
    LEFT JOIN plant_type_labels USING (nom_tipousina)
    WHERE feed = 'generation' AND (route <> 'batch' OR year BETWEEN 2015 AND 2024)
      AND din_instante IS NOT NULL AND nom_subsistema IS NOT NULL AND val_geracao >= 0
    GROUP BY 1, 2, 3, 4)
SELECT route, period, source, subsystem, coalesce(source_type, 'Outro') AS source_type,
       total / (instants * 1000000) AS avg_mw,
       {sql_round_half_even("total * 72", "instants * 1000000")} / 100 AS gwh
FROM months LEFT JOIN source_taxonomy USING (source)"""
