"""Publish the processed zone: the fact table, three marts and two CSV exports.

Every output is fully overwritten, so jobs are idempotent, even when rerun after an interruption.
A run whose input is invalid or missing leaves the existing outputs unchanged.
"""

import logging
import posixpath
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from wattmix.functions.arithmetic import exact_sum
from wattmix.operators import marts
from wattmix.operators.cleaning import add_calendar, clean_and_enrich, is_valid
from wattmix.operators.quality import invalid_rows
from wattmix.operators.readings import to_readings, monthly_power
from wattmix.operators.revisions import LATEST_REVISION_SCHEMA, apply_revisions
from wattmix.plans.ingestion import ingest_feed
from wattmix.plans.resumable import ResumableIngestion
from wattmix.session import run_concurrently
from wattmix.sources.csv_export import export_csv, read_export
from wattmix.sources.datasets import read_first_available
from wattmix.sources.responses import RECORD_SCHEMA
from wattmix.sources.storage import exists, read_or_empty, table_path, write_table
from wattmix.sources.tables import read_plant_types
from wattmix.streaming.raw_zone import read_streamed_records
from wattmix.vocabulary import FIRST_YEAR, LAST_YEAR

log = logging.getLogger(__name__)

FACTS = "generation"
ANNUAL_MART = "annual_by_source"
GROWTH_MART = "new_renewables_growth"
MIX_MART = "renewable_mix"
APPLIED_REVISIONS = "applied_revisions"

DECLARATIONS = "generation_raw"
METERED_MONTHS = "metered_monthly"
PLANT_TYPES = "plant_type_labels"
# Monthly datasets in the raw zone, in priority order.
RAW_DATASETS = (DECLARATIONS, METERED_MONTHS)

_EXPORT_ORDER = {ANNUAL_MART: ["year", "source"], MIX_MART: ["year"]}
_ENERGY_COLUMNS = {
    FACTS: "gwh",
    ANNUAL_MART: "total_gwh",
    GROWTH_MART: "gwh",
    MIX_MART: "renewable_gwh",
}


def publish_facts(
    raw_df: DataFrame,
    taxonomy: DataFrame,
    processed_dir: str,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the fact table, partitioned by year, and read it back.

    If given, ``revisions`` holds the latest revisions, which replace the rows for the same plant
    and month.
    """
    facts = clean_and_enrich(raw_df, taxonomy)
    if revisions is not None:
        facts = apply_revisions(facts, revisions, taxonomy)
    written = write_table(facts, table_path(processed_dir, FACTS), "year")
    log.info("Cleaning left %d valid rows", written.rows)
    return written.read()


def publish_mart(mart: DataFrame, name: str, processed_dir: str) -> DataFrame:
    """Overwrite a mart and read it back. The annual mart is partitioned for per-year refreshes."""
    partition_by = "year" if name == ANNUAL_MART else None
    return write_table(mart, table_path(processed_dir, name), partition_by).read()


def publish_marts(
    facts: DataFrame, taxonomy: DataFrame, processed_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the three marts, read them back and return them with the facts, keyed by name."""
    publish = partial(publish_mart, processed_dir=processed_dir)
    annual, growth = run_concurrently(
        facts.sparkSession,
        lambda: publish(marts.annual_by_source(facts, taxonomy), ANNUAL_MART),
        lambda: publish(marts.new_renewables_growth(facts, taxonomy), GROWTH_MART),
    )
    mix = publish(marts.renewable_mix(annual), MIX_MART)
    return {FACTS: facts, ANNUAL_MART: annual, GROWTH_MART: growth, MIX_MART: mix}


def export_marts(
    tables: dict[str, DataFrame], processed_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the CSV exports of the annual and mix marts and read them back, keyed by name."""
    spark = tables[ANNUAL_MART].sparkSession

    def export_mart(name: str) -> tuple[str, DataFrame]:
        path = posixpath.join(processed_dir, f"{name}.csv")
        export_csv(tables[name], path, _EXPORT_ORDER[name])
        return name, read_export(spark, path, tables[name].schema)

    return dict(
        run_concurrently(spark, *[partial(export_mart, name) for name in _EXPORT_ORDER])
    )


def describe_outputs(outputs: dict[str, DataFrame], file_format: str) -> DataFrame:
    """Return the row count and total energy of each output."""
    summaries = [
        df.select(
            lit(name).alias("output_name"),
            lit(file_format).alias("file_format"),
            count("*").alias("row_count"),
            zeroifnull(exact_sum(_ENERGY_COLUMNS[name])).alias("total_gwh"),
        )
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.union, summaries)


def read_raw_generation(spark: SparkSession, raw_dir: str) -> DataFrame | None:
    """Read generation records from batch, resumable or streaming ingestion, in that order.

    Return the first non-empty dataset, or None if all are empty.
    """
    readers = (
        lambda: read_or_empty(
            spark, table_path(raw_dir, "generation_records"), RECORD_SCHEMA
        ),
        lambda: ResumableIngestion(spark, raw_dir)
        .records()
        .filter("feed = 'generation'"),
        lambda: read_streamed_records(spark, raw_dir).filter("feed = 'generation'"),
    )
    return next(
        (records for read in readers if not (records := read()).isEmpty()), None
    )


def _load_plant_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    path = table_path(raw_dir, PLANT_TYPES)
    return read_plant_types(spark, path if exists(spark, path) else None)


def run_transformation(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    taxonomy: DataFrame,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Clean the first available raw dataset, publish all six outputs and return their summary.

    Declarations take priority, and previously merged revisions are reapplied to them. The fallbacks
    are ingested records aggregated by month, then a stored table of those monthly aggregates.
    ``labels`` defaults to the raw zone's plant type lookup table, or else the built-in one.
    """
    has_declarations = exists(spark, table_path(raw_dir, DECLARATIONS))
    records = None if has_declarations else read_raw_generation(spark, raw_dir)
    if records is None:
        candidate_paths = [table_path(raw_dir, name) for name in RAW_DATASETS]
        raw_df = input_df = read_first_available(spark, candidate_paths).table
    else:
        labels = _load_plant_types(spark, raw_dir) if labels is None else labels
        raw_df, input_df = (
            _to_monthly_declarations(to_readings(records), labels),
            records,
        )

    revisions_path, revisions = table_path(processed_dir, APPLIED_REVISIONS), None
    if has_declarations and exists(spark, revisions_path):
        revisions = spark.read.schema(LATEST_REVISION_SCHEMA).parquet(revisions_path)
    _, facts = run_concurrently(
        spark,
        lambda: log.info("Loaded %d raw rows", input_df.count()),
        lambda: publish_facts(raw_df, taxonomy, processed_dir, revisions),
    )
    tables = publish_marts(facts, taxonomy, processed_dir)
    exports = export_marts(tables, processed_dir)
    return describe_outputs(tables, "parquet").union(describe_outputs(exports, "csv"))


def _to_monthly_declarations(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate readings by month into the declaration schema.

    Each row covers all plants of a source and subsystem, so ``plant_id`` is null.
    """
    return add_calendar(monthly_power(readings, labels)).select(
        lit(None).cast("bigint").alias("plant_id"),
        "period",
        "year",
        "month",
        "quarter",
        "source",
        "subsystem",
        col("avg_mw").cast("string"),
        "instants",
        "readings",
    )


def publish_monthly_power(
    readings: DataFrame, labels: DataFrame, raw_dir: str
) -> DataFrame:
    """Aggregate readings by month into a raw table in the declaration schema, and read it back."""
    monthly_df = _to_monthly_declarations(readings, labels)
    return write_table(monthly_df, table_path(raw_dir, METERED_MONTHS)).read()


def run_generation_pipeline(
    extracts: DataFrame,
    labels: DataFrame,
    taxonomy: DataFrame,
    raw_dir: str,
    processed_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Process generation responses end to end and return the published annual mart.

    If no records are ingested, nothing is published and the existing mart is returned unchanged.
    """
    records = ingest_feed(extracts, "generation", raw_dir, first_year, last_year).rows
    if records.isEmpty():
        log.error("No record has landed; the published tables stay as they were")
        annual_path = table_path(processed_dir, ANNUAL_MART)
        return read_or_empty(extracts.sparkSession, annual_path, marts.ANNUAL_SCHEMA)
    # Store the lookup table with the records so later transformations map to the same sources.
    labels = write_table(labels, table_path(raw_dir, PLANT_TYPES)).read()
    monthly_df = publish_monthly_power(to_readings(records), labels, raw_dir)
    facts = publish_facts(monthly_df, taxonomy, processed_dir)
    return publish_marts(facts, taxonomy, processed_dir)[ANNUAL_MART]


def quarantine_invalid(df: DataFrame, raw_dir: str) -> DataFrame:
    """Split declarations into valid and quarantine tables, and return the quarantined rows."""
    valid, quarantined, input_count = run_concurrently(
        df.sparkSession,
        lambda: write_table(
            df.filter(is_valid(df)), table_path(raw_dir, "generation_valid")
        ),
        lambda: write_table(
            invalid_rows(df), table_path(raw_dir, "generation_quarantine")
        ),
        df.count,
    )
    if valid.rows + quarantined.rows != input_count:
        raise RuntimeError(
            f"{valid.rows} valid and {quarantined.rows} quarantined rows don't add up to {input_count}"
        )
    return quarantined.read()
