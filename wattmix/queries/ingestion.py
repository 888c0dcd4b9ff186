"""Queries that ingest grid operator responses and capacity register files."""

from pyspark.sql import DataFrame, SparkSession

from wattmix.plans import ingestion
from wattmix.plans.field_union import combine_feeds
from wattmix.queries.inputs import REGISTER_LINES_CTE, RECORDS_CTE
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input


def ingest_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2015-2024 generation responses into a raw table, skipping failed ones entirely."""
    extracts = read_input(spark, data_dir, "feed_extracts")
    return ingestion.ingest_feed(
        extracts, "generation", create_scratch_dir(spark, "raw")
    ).rows


INGEST_GENERATION_SQL = f"""WITH {RECORDS_CTE}
SELECT extract_id, year, din_instante, nom_subsistema, nom_tipousina, val_geracao
FROM records WHERE feed = 'generation' AND year BETWEEN 2015 AND 2024"""


def ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest 2015-2024 verified-load responses into a raw table, skipping failed ones entirely."""
    extracts = read_input(spark, data_dir, "feed_extracts")
    return ingestion.ingest_feed(
        extracts, "load", create_scratch_dir(spark, "raw")
    ).rows


INGEST_LOAD_SQL = f"""WITH {RECORDS_CTE}
SELECT extract_id, year, din_instante, nom_subsistema, val_carga, sig_uf, dsc_origem
FROM records WHERE feed = 'load' AND year BETWEEN 2015 AND 2024"""


def ingest_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the regulator's capacity register files into a typed raw table."""
    files = read_input(spark, data_dir, "capacity_files")
    return ingestion.ingest_capacity(files, create_scratch_dir(spark, "raw")).rows.drop(
        "year"
    )


INGEST_CAPACITY_SQL = f"WITH {REGISTER_LINES_CTE} SELECT * FROM lines"


def write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly declarations to the raw zone unchanged, partitioned by declared year."""
    raw_df = read_input(spark, data_dir, "generation_raw")
    return ingestion.ingest_declarations(raw_df, create_scratch_dir(spark, "raw"))


WRITE_RAW_SQL = "SELECT * FROM generation_raw"


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest generation and capacity, and count inputs, failures and rows per dataset and year."""
    return ingestion.run_ingestion(spark, data_dir, create_scratch_dir(spark, "raw"))


RUN_INGESTION_SQL = f"""WITH {RECORDS_CTE}, {REGISTER_LINES_CTE},
inputs AS (
    SELECT 'generation' AS dataset, year, reason IS NOT NULL AS failed,
           (SELECT count(*) FROM records WHERE records.extract_id = responses.extract_id) AS landed
    FROM responses WHERE feed = 'generation' AND year BETWEEN 2015 AND 2024
    UNION ALL
    SELECT 'capacity', year(published_on)::INT, NOT readable,
           (SELECT count(*) FROM lines WHERE lines.file_id = files.file_id)
    FROM files)
SELECT dataset, year, count(*) AS inputs, count(*) FILTER (failed) AS failed_inputs,
       sum(landed)::BIGINT AS landed_rows
FROM inputs GROUP BY ALL"""


def ingest_skip_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed response with its failure reason, so the request can be retried."""
    extracts = read_input(spark, data_dir, "feed_extracts")
    return ingestion.quarantine_failed_responses(
        extracts, create_scratch_dir(spark, "raw")
    )


INGEST_SKIP_FAILED_SQL = f"""WITH {RECORDS_CTE}
SELECT extract_id, feed, requested_year, reason,
       bool_and(reason IS NOT NULL) OVER (PARTITION BY feed, year) AS year_lost
FROM responses QUALIFY reason IS NOT NULL"""


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each feed's responses by field name, and count non-null values per year and column."""
    return combine_feeds(
        read_input(spark, data_dir, "feed_extracts"), create_scratch_dir(spark, "raw")
    )


UNION_EXTRACTS_SQL = f"""WITH {RECORDS_CTE},
fields AS (SELECT DISTINCT feed, unnest(json_keys(object)) AS column_name FROM objects)
SELECT feed, year, column_name, count(*) AS row_count,
       count(object ->> ('$."' || column_name || '"')) AS filled_count
FROM objects JOIN fields USING (feed) GROUP BY feed, year, column_name"""
