"""Ingest operator responses and register files into the raw zone.

Each dataset is one table, partitioned by year. Failed inputs are quarantined in full, with a
reason, in a companion table. If no input is valid, the dataset's table is left unchanged.
"""

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wattmix.session import run_concurrently
from wattmix.sources.register_files import register_lines, screen_files
from wattmix.sources.responses import (
    FEED_FIELDS,
    select_failures,
    parse_responses,
    extract_records,
)
from wattmix.sources.scratch import materialize
from wattmix.sources.storage import create_empty_df, table_path, write_table
from wattmix.sources.tables import read_input
from wattmix.vocabulary import FIRST_YEAR, LAST_YEAR

log = logging.getLogger(__name__)


class IngestionResult(NamedTuple):
    """A dataset's ``inputs``, ``failed`` inputs and ingested ``rows``, each with a ``year``."""

    dataset: str
    inputs: DataFrame
    failed: DataFrame
    rows: DataFrame

    def account(self) -> DataFrame:
        """Count the inputs, failed inputs and ingested rows for each year that has an input."""
        dfs = {
            "inputs": self.inputs,
            "failed_inputs": self.failed,
            "landed_rows": self.rows,
        }
        tagged = [
            df.select("year", lit(name).alias("part")) for name, df in dfs.items()
        ]
        counts = [count_if(col("part") == name).alias(name) for name in dfs]
        combined = reduce(DataFrame.union, tagged)
        return combined.groupBy(lit(self.dataset).alias("dataset"), "year").agg(*counts)


def _write_raw_dataset(
    dataset: str, validated: DataFrame, rows: DataFrame, raw_dir: str
) -> IngestionResult:
    observation = Observation()
    failures = validated.observe(observation, count("*").alias("inputs")).dropna(
        subset="reason"
    )
    failed = write_table(failures, table_path(raw_dir, f"{dataset}_failed"))
    num_inputs = observation.get["inputs"]
    if failed.rows:
        log.warning(
            "Skipped %d of %d %s inputs: %s",
            failed.rows,
            num_inputs,
            dataset,
            failed.path,
        )
    if failed.rows == num_inputs:
        log.error("No %s input is usable; its raw table stays as it was", dataset)
        ingested = create_empty_df(rows.sparkSession, rows.schema)
    else:
        ingested = write_table(
            rows, table_path(raw_dir, f"{dataset}_records"), "year"
        ).read()
        counts_by_year = sorted(ingested.groupBy("year").count().collect())
        log.info("Landed %s records per year: %s", dataset, dict(counts_by_year))
    return IngestionResult(dataset, validated, failed.read(), ingested)


def ingest_feed(
    extracts: DataFrame,
    feed: str,
    raw_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> IngestionResult:
    """Overwrite ``<feed>_records`` with records from the feed's valid responses in a year range."""
    year = col("requested_year")
    extracts = extracts.filter(
        (col("feed") == feed) & year.between(first_year, last_year)
    )
    parsed = materialize(parse_responses(extracts, FEED_FIELDS[feed]), "responses")
    validated = parsed.drop("objects").withColumn("year", year)
    return _write_raw_dataset(
        feed, validated, extract_records(parsed).drop("feed"), raw_dir
    )


def ingest_capacity(files: DataFrame, raw_dir: str) -> IngestionResult:
    """Overwrite ``capacity_records`` with the lines of all readable register files."""
    year = F.year("published_on")
    lines = register_lines(files).withColumn("year", year)
    return _write_raw_dataset(
        "capacity", screen_files(files).withColumn("year", year), lines, raw_dir
    )


def ingest_declarations(raw: DataFrame, raw_dir: str) -> DataFrame:
    """Overwrite the raw zone's ``generation_raw`` with unmodified declarations and read it back."""
    return write_table(raw, table_path(raw_dir, "generation_raw"), "year").read()


def run_ingestion(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    datasets: tuple[str, ...] = ("generation", "capacity"),
) -> DataFrame:
    """Ingest the datasets (any of 'generation', 'load' and 'capacity') and return summary counts.

    Datasets are ingested independently: an error in one is raised only after the others finish.
    """

    def ingest_dataset(dataset: str) -> DataFrame:
        if dataset == "capacity":
            return ingest_capacity(
                read_input(spark, data_dir, "capacity_files"), raw_dir
            ).account()
        extracts = read_input(spark, data_dir, "feed_extracts")
        return ingest_feed(extracts, dataset, raw_dir, first_year, last_year).account()

    summaries = run_concurrently(
        spark, *[partial(ingest_dataset, dataset) for dataset in datasets]
    )
    return reduce(DataFrame.union, summaries)


def quarantine_failed_responses(extracts: DataFrame, raw_dir: str) -> DataFrame:
    """Write the failed responses of all feeds, and list them so that the requests can be retried.

    ``year_lost`` is true when the feed has no valid response for that year.
    """
    failures = select_failures(parse_responses(extracts))
    failed = write_table(failures, table_path(raw_dir, "failed_responses")).read()
    keys = ["feed", "requested_year"]
    year_status = (
        extracts.select(*keys, lit(1).alias("good"))
        .union(failed.select(*keys, lit(-1)))
        .groupBy(keys)
        .agg((F.sum("good") == 0).alias("year_lost"))
    )
    return failed.join(year_status, keys).select(
        "extract_id", *keys, "reason", "year_lost"
    )
