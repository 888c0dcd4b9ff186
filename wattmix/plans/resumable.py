"""Incremental ingestion that can safely resume after an interruption at any point."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from wattmix.sources.responses import RECORD_SCHEMA, parse_responses, extract_records
from wattmix.sources.scratch import materialize
from wattmix.sources.storage import (
    get_latest_complete_version,
    read_or_empty,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


class ResumableIngestion:
    """Ingest each response into the raw zone exactly once, regardless of feed and year.

    Each run writes its records to its own partition, then commits by writing the responses it
    processed to a commit log. Readers see only committed runs. A restart reuses the run number of
    the uncommitted run and therefore overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self._spark = spark
        self._records = table_path(raw_dir, "records")
        self._ledger = table_path(raw_dir, "handled_responses")

    def last_run(self) -> int:
        """Return the last committed run number, or 0 if no run has been committed."""
        return get_latest_complete_version(self._spark, self._ledger, "run_no")

    def _committed(self, path: str, schema: str) -> DataFrame:
        df = read_or_empty(self._spark, path, f"{schema}, run_no int")
        return df.filter(col("run_no") <= self.last_run())

    def _open_run(self, path: str) -> str:
        return posixpath.join(path, f"run_no={self.last_run() + 1}")

    def records(self) -> DataFrame:
        """Return the records from all committed runs."""
        return self._committed(self._records, RECORD_SCHEMA)

    def handled(self) -> DataFrame:
        """Return each processed response with its ``run_no`` and failure ``reason``, if any."""
        return self._committed(self._ledger, "extract_id bigint, reason string")

    def stage(self, extracts: DataFrame) -> DataFrame | None:
        """Write the records of new responses. Return the parsed responses, or None if none are new."""
        # Anti-join only the IDs against the commit log to avoid shuffling old response bodies.
        new_ids = extracts.select("extract_id").join(
            self.handled(), "extract_id", "left_anti"
        )
        if new_ids.isEmpty():
            log.info("No new responses")
            return None
        pending_df = extracts.join(
            materialize(new_ids, "pending"), "extract_id", "left_semi"
        )
        parsed_df = materialize(parse_responses(pending_df), "responses")
        write_table(extract_records(parsed_df), self._open_run(self._records), "feed")
        return parsed_df

    def commit(self, staged_df: DataFrame) -> None:
        """Write the staged responses to the commit log, making their records visible."""
        write_table(
            staged_df.select("extract_id", "reason"), self._open_run(self._ledger)
        )

    def run(self, extracts: DataFrame) -> None:
        """Ingest responses that are not yet in the commit log. Write nothing if there are none."""
        staged_df = self.stage(extracts)
        if staged_df is not None:
            self.commit(staged_df)

    def status(self) -> DataFrame:
        """Return the run number, outcome and ingested row count of each processed response."""
        row_counts = self.records().groupBy("extract_id").count()
        outcome = (
            when(col("reason").isNull(), "landed").otherwise("failed").alias("outcome")
        )
        landed_rows = zeroifnull("count").alias("landed_rows")
        responses = self.handled().join(row_counts, "extract_id", "left")
        return responses.select("extract_id", "run_no", outcome, landed_rows)
