"""Incremental updates to the published fact table and annual mart."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, year

from wattmix.operators import marts, revisions
from wattmix.operators.cleaning import FACT_TYPES, clean_and_enrich
from wattmix.plans.transformation import (
    ANNUAL_MART,
    APPLIED_REVISIONS,
    FACTS,
    GROWTH_MART,
    MIX_MART,
    export_marts,
    publish_mart,
)
from wattmix.session import run_concurrently
from wattmix.sources import storage
from wattmix.sources.scratch import materialize

log = logging.getLogger(__name__)

# The last two columns record lineage. They are read as null from files that lack them.
_STORED_TYPES = FACT_TYPES | {"revision_id": "bigint", "load_no": "int"}


def report_rejected_batches(incoming: DataFrame, output_dir: str) -> DataFrame:
    """Write the rejected batches, each with an invalid value, and read the table back."""
    path = storage.table_path(output_dir, "refused_batches")
    rejected_batches = storage.write_table(
        revisions.find_rejected_batches(incoming), path
    )
    if rejected_batches.rows:
        log.warning(
            "Refused %d batches for an impossible date: %s", rejected_batches.rows, path
        )
    return rejected_batches.read()


def _distinct_years(df: DataFrame) -> list[int]:
    return sorted(map(int, storage.collect_partition_values(df, "year")))


class FactStore:
    """The fact table in the processed zone, updated by year partition.

    A companion table tracks the latest revision of each plant-month, including withdrawals. This
    prevents a late-arriving older revision from overwriting a newer one, and a reload from
    reverting any applied revision.
    """

    def __init__(self, processed_dir: str, taxonomy: DataFrame):
        self._spark = taxonomy.sparkSession
        self._taxonomy = taxonomy
        self._folder = processed_dir
        self._path = partial(storage.table_path, processed_dir)

    def facts(self) -> DataFrame:
        """Read the fact table."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _STORED_TYPES.items()
        )
        return self._spark.read.schema(schema).parquet(self._path(FACTS))

    def applied(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the latest applied revision of each plant-month, optionally filtered by year."""
        path = self._path(APPLIED_REVISIONS)
        applied = storage.read_or_empty(
            self._spark, path, revisions.LATEST_REVISION_SCHEMA
        )
        return applied if years is None else applied.filter(col("year").isin(*years))

    def _load(
        self, raw: DataFrame, load_no: int, applied_revisions: DataFrame
    ) -> DataFrame:
        facts = clean_and_enrich(raw, self._taxonomy)
        revised = revisions.apply_revisions(facts, applied_revisions, self._taxonomy)
        return revised.withColumn("load_no", lit(load_no))

    def load(self, raw: DataFrame, load_no: int = 1) -> None:
        """Overwrite the whole fact table from the raw declarations."""
        storage.write_table(
            self._load(raw, load_no, self.applied()), self._path(FACTS), "year"
        )

    def reload_years(
        self, raw: DataFrame, years: Collection[int], load_no: int
    ) -> None:
        """Overwrite the given year partitions from raw declarations, leaving others untouched."""
        period = col("period").cast("date")
        # A date range predicate is pushed down to the scan, unlike a predicate on year(period).
        in_range = period.between(f"{min(years):04d}-01-01", f"{max(years):04d}-12-31")
        filtered = raw.filter(in_range & year(period).isin(*years))
        facts = self._load(filtered, load_no, self.applied(years))
        storage.replace_partitions(facts, self._path(FACTS), "year", years)

    def _screen(self, incoming: DataFrame) -> DataFrame:
        """Quarantine invalid revisions with a reason; return the latest valid per plant-month."""
        rejected_batches = report_rejected_batches(incoming, self._folder)
        validated = revisions.validate_revisions(incoming, rejected_batches)
        rejected = validated.dropna(subset="reason").withColumn(
            "issued_in", year("issued_at")
        )
        rejects_path = self._path("rejected_revisions")
        latest_revisions, _ = run_concurrently(
            self._spark,
            lambda: materialize(revisions.get_latest_revisions(validated), "revisions"),
            lambda: storage.append_if_absent(
                rejected, rejects_path, "revision_id", "issued_in"
            ),
        )
        return latest_revisions

    def merge_revisions(self, incoming: DataFrame) -> list[int]:
        """Upsert or delete plant-months, and return the years of all valid incoming revisions.

        Only years with a revision newer than the applied one are rewritten. The applied revisions
        table is updated last, so an interrupted merge can safely be rerun.
        """
        latest_revisions = self._screen(incoming)
        years = _distinct_years(latest_revisions)
        applied = self.applied(years)
        applied_ids = applied.select(
            *revisions.PLANT_MONTH_KEYS, col("revision_id").alias("applied")
        )
        updates = (
            latest_revisions.join(applied_ids, revisions.PLANT_MONTH_KEYS, "left")
            .filter("applied IS NULL OR revision_id > applied")
            .drop("applied")
        )
        if changed_years := _distinct_years(updates):
            existing_facts = self.facts().filter(col("year").isin(changed_years))
            facts = revisions.apply_revisions(existing_facts, updates, self._taxonomy)
            storage.replace_partitions(facts, self._path(FACTS), "year", changed_years)
            merged = revisions.deduplicate_revisions(
                self.applied(changed_years).unionByName(updates)
            )
            storage.overwrite_partitions(merged, self._path(APPLIED_REVISIONS), "year")
        return years

    def publish_annual_mart(self) -> None:
        """Rebuild the annual mart from all stored facts."""
        annual = marts.annual_by_source(self.facts(), self._taxonomy)
        publish_mart(annual, ANNUAL_MART, self._folder)

    def annual_mart(self) -> DataFrame:
        """Read the annual mart."""
        return self._spark.read.schema(marts.ANNUAL_SCHEMA).parquet(
            self._path(ANNUAL_MART)
        )

    def refresh_annual_mart(self, years: Collection[int]) -> DataFrame:
        """Rebuild the given years of the annual mart. Shares are per year, so others can't change.

        Returns the mart with each row's ``previous_gwh`` and a ``refreshed`` flag. The previous
        totals are persisted first, so rerunning a refresh reports the same values.
        """
        is_refreshed = col("year").isin(list(years))
        rebuilt = marts.annual_by_source(
            self.facts().filter(is_refreshed), self._taxonomy
        )
        new_rows = materialize(rebuilt, "refreshed-years")
        existing = self.annual_mart()
        existing_totals = existing.selectExpr(
            "year", "source", "total_gwh AS previous_gwh"
        )
        path = self._path("previous_totals")
        if not (
            storage.exists(self._spark, path)
            and storage.has_same_rows(new_rows, existing[is_refreshed])
        ):
            storage.write_table(existing_totals, path)
            storage.replace_partitions(new_rows, self._path(ANNUAL_MART), "year", years)
        previous_totals = self._spark.read.schema(existing_totals.schema).parquet(path)
        previous_gwh = when(is_refreshed, col("previous_gwh")).otherwise(
            col("total_gwh")
        )
        joined = self.annual_mart().join(previous_totals, ["year", "source"], "left")
        return joined.withColumns(
            {"previous_gwh": previous_gwh, "refreshed": is_refreshed}
        )

    def refresh_marts(self, years: Collection[int]) -> DataFrame:
        """Run ``refresh_annual_mart``, then republish the other marts and the exports."""
        changes = self.refresh_annual_mart(years)
        # Growth compares across years, so that mart needs a full rebuild.
        growth = marts.new_renewables_growth(self.facts(), self._taxonomy)
        publish_mart(growth, GROWTH_MART, self._folder)
        annual = changes.drop("previous_gwh", "refreshed")
        mix = publish_mart(marts.renewable_mix(annual), MIX_MART, self._folder)
        export_marts({ANNUAL_MART: annual, MIX_MART: mix}, self._folder)
        return changes
