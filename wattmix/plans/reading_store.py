"""A table of current meter readings, maintained with incremental upserts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    row_number,
    size,
    when,
)

from wattmix.functions.arithmetic import is_finite
from wattmix.functions.dates import week_start
from wattmix.operators.readings import INSTANT
from wattmix.operators.spreading import estimate_partition_count
from wattmix.sources import storage
from wattmix.sources.tables import SCHEMAS

_KEY_COLUMNS = ["week", INSTANT, "unit_id"]
_PAYLOAD_COLUMNS = [
    "plant_id",
    "nom_subsistema",
    "nom_tipousina",
    "val_geracao",
    "received_at",
]
_CURRENT_SCHEMA = f"""
    {SCHEMAS["generation_readings"]}, versions bigint, replaced_ids array<bigint>, week date"""
_SEEN_SCHEMA = f"reading_id bigint, unit_id bigint, {INSTANT} timestamp_ntz, week date"


def _changed_weeks(
    messages: DataFrame, stored: DataFrame, stored_weeks: list[str]
) -> list[str]:
    """Return the weeks that have new messages. Only ids from already stored weeks are shuffled."""
    weeks = set(storage.collect_partition_values(messages, "week"))
    overlap = weeks.intersection(stored_weeks)
    in_overlap = col("week").isin(sorted(overlap))
    ids = explode(array_append("replaced_ids", col("reading_id"))).alias("reading_id")
    incoming = messages.filter(in_overlap)
    existing = stored.filter(in_overlap)
    num_partitions = estimate_partition_count(
        messages.sparkSession, incoming.count() + existing.count()
    )
    seen_ids = existing.select(ids).repartition(num_partitions, "reading_id")
    unseen = incoming.repartition(num_partitions, "reading_id").join(
        seen_ids, "reading_id", "left_anti"
    )
    return sorted(
        (weeks - overlap).union(storage.collect_partition_values(unseen, "week"))
    )


def _merge_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate incoming messages and stored rows to the latest row per key, sorted by key.

    Dropping duplicates, picking the latest version and writing by week share one shuffle and sort.
    """
    newest_first = Window.partitionBy(_KEY_COLUMNS).orderBy(desc("reading_id"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ids = array_union(
        collect_set("reading_id").over(full_window),
        coalesce(first("replaced_ids", ignorenulls=True).over(full_window), array()),
    )
    return (
        readings.repartitionByRange(
            estimate_partition_count(readings.sparkSession, readings.count()),
            *_KEY_COLUMNS,
        )
        .withColumns({"place": row_number().over(newest_first), "ids": ids})
        .filter("place = 1")
        .withColumns(
            {
                "val_geracao": when(is_finite("val_geracao"), col("val_geracao")),
                "versions": size("ids").cast("bigint"),
                "replaced_ids": array_remove("ids", col("reading_id")),
            }
        )
        .drop("place", "ids")
    )


class ReadingStore:
    """Stores the message with the highest id per unit and timestamp, with a ``versions`` count.

    Each row keeps the ids of the messages it superseded, which distinguishes a redelivery from a
    new version, even for a message that was corrected long ago. The table is partitioned by the
    week of the timestamp, and a load rewrites only the partitions that have new messages.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._current = storage.table_path(base_dir, "current_readings")
        self._seen = storage.table_path(base_dir, "seen_messages")

    def _stored(self) -> DataFrame:
        return storage.read_or_empty(self._spark, self._current, _CURRENT_SCHEMA)

    def _stored_with_ids(self) -> DataFrame:
        """Read stored rows, backfilling null ``replaced_ids`` from the legacy message id table."""
        seen = storage.read_or_empty(self._spark, self._seen, _SEEN_SCHEMA)
        legacy_ids = seen.groupBy(_KEY_COLUMNS).agg(
            collect_set("reading_id").alias("listed")
        )
        ids = coalesce("replaced_ids", "listed", array())
        return (
            self._stored()
            .join(legacy_ids, _KEY_COLUMNS, "left")
            .withColumn("replaced_ids", ids)
        )

    def current(self) -> DataFrame:
        """Return the current readings. NaN and infinite values are null; negative ones are kept."""
        return self._stored().select(
            "unit_id", INSTANT, "reading_id", *_PAYLOAD_COLUMNS, "versions"
        )

    def upsert(self, messages: DataFrame) -> None:
        """Upsert a batch. Ids are stored with their rows, so an interrupted load can be rerun."""
        columns = [*_KEY_COLUMNS, "reading_id", *_PAYLOAD_COLUMNS]
        stored = self._stored_with_ids()
        messages = messages.withColumn("week", week_start(INSTANT)).select(columns)
        stored_weeks = storage.list_partitions(self._spark, self._current, "week")
        changed_weeks = _changed_weeks(messages, stored, stored_weeks)
        if not changed_weeks:
            return

        existing = stored.select(*columns, "replaced_ids")
        combined = messages.unionByName(existing, allowMissingColumns=True)
        merged = _merge_readings(combined.filter(col("week").isin(changed_weeks)))
        storage.overwrite_partitions(
            storage.PrepartitionedRows(merged), self._current, "week"
        )
