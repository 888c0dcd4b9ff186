"""Deduplicate meter messages into readings and aggregate the readings by month.

A meter may report a timestamp several times: duplicates share a message ID, and a correction has
a higher one. Deduplication aggregates by meter and timestamp, which spreads a large plant across
all tasks. There is nearly one group per message, so a large feed is repartitioned first.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hour,
    lit,
    max_by,
    min_by,
    shiftright,
    when,
)

from wattmix.functions.arithmetic import exact_mean, exact_sum, is_finite_non_negative
from wattmix.functions.dates import hours_interval, month_start
from wattmix.operators.cleaning import filter_with_period, filter_with_subsystem
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.spreading import estimate_input_rows, repartition_if_large
from wattmix.vocabulary import OTHER

INSTANT = "din_instante"

# A message is late if it arrives more than this many hours after its event time.
LATE_AFTER_HOURS = 48
# Co-locate each timestamp's meters in blocks of 2**14 IDs, so per-timestamp totals combine map-side.
_METER_BLOCK_BITS = 14


class FeedColumns(NamedTuple):
    """Column names for a feed's message ID, meter key and mean MW value."""

    message_id: str
    meter: tuple[str, ...]
    value: str


GENERATION_FEED = FeedColumns("reading_id", ("unit_id",), "val_geracao")
LOAD_FEED = FeedColumns("load_id", ("area_id",), "val_carga")


def received_within(limit_hours: int) -> Column:
    """Check whether a message arrived at most ``limit_hours`` after its event time."""
    return col("received_at") <= col(INSTANT) + hours_interval(limit_hours)


def is_late() -> Column:
    """Derive the ``is_late`` column from a message's ``received_at``."""
    return (~received_within(LATE_AFTER_HOURS)).alias("is_late")


def group_by_high_cardinality_key(df: DataFrame, key_cols: list[str]) -> GroupedData:
    """Group by a nearly unique key, adding ``key_hash`` as the first grouping column.

    Spark falls back to sort-based aggregation when aggregating strings, and the sort is much
    faster when the first column alone distinguishes rows.
    """
    return df.groupBy(F.hash(*key_cols).alias("key_hash"), *key_cols)


def _deduplicate_messages(
    messages: DataFrame, feed: FeedColumns, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    # Aggregate each column separately so Spark can prune unused columns from the scan.
    key_cols = [*feed.meter, INSTANT]
    agg_exprs = [
        agg_func(name, feed.message_id).alias(name)
        for name in messages.drop(*key_cols).columns
    ]
    return (
        group_by_high_cardinality_key(messages, key_cols)
        .agg(*agg_exprs)
        .drop("key_hash")
    )


def to_readings(messages: DataFrame, feed: FeedColumns = GENERATION_FEED) -> DataFrame:
    """Keep rows with a valid value and rename the value and region to ``mw`` and ``subsystem``."""
    column_mapping = {feed.value: "mw", "nom_subsistema": "subsystem"}
    return messages.filter(is_finite_non_negative(feed.value)).withColumnsRenamed(
        column_mapping
    )


def get_latest_readings(
    messages: DataFrame, feed: FeedColumns = GENERATION_FEED
) -> DataFrame:
    """Return the latest message per meter and timestamp, if its value is valid."""
    return to_readings(_deduplicate_messages(messages, feed, max_by), feed)


def current_readings(
    messages: DataFrame, feed: FeedColumns = GENERATION_FEED
) -> DataFrame:
    """Return the readings after all corrections. An invalid correction removes the earlier value."""
    block_col = "meter_block"
    with_blocks = messages.withColumn(
        block_col, shiftright(feed.meter[-1], _METER_BLOCK_BITS)
    )
    repartitioned = repartition_if_large(
        with_blocks, [block_col, INSTANT], estimate_input_rows(messages)
    )
    return get_latest_readings(
        repartitioned, feed._replace(meter=(block_col, *feed.meter))
    ).drop(block_col)


def get_provisional_readings(
    messages: DataFrame, feed: FeedColumns = GENERATION_FEED
) -> DataFrame:
    """Return the first message per meter and timestamp, if it is valid and not ``is_late``."""
    return to_readings(
        _deduplicate_messages(messages, feed, min_by).filter("NOT is_late"), feed
    )


def add_source(
    readings: DataFrame, labels: DataFrame, unlisted: str | None = OTHER
) -> DataFrame:
    """Look up each row's ``source`` by plant type, defaulting to ``unlisted`` if unmapped."""
    joined = readings.join(broadcast_if_small(labels), "nom_tipousina", "left")
    return joined.withColumn("source", coalesce("source", lit(unlisted)))


def monthly_power(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return mean power per month, source and subsystem, summing units per timestamp first.

    Timestamps without readings aren't treated as zero, and partial months aren't scaled.
    """
    return (
        add_source(
            filter_with_subsystem(readings).filter(col(INSTANT).isNotNull()), labels
        )
        .groupBy("source", "subsystem", INSTANT)
        .agg(exact_sum("mw").alias("mw"), count("*").alias("readings"))
        .groupBy(month_start(INSTANT).alias("period"), "source", "subsystem")
        .agg(
            exact_mean("mw").alias("avg_mw"),
            count("*").alias("instants"),
            F.sum("readings").alias("readings"),
        )
    )


def hourly_profile(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each source's mean, minimum and maximum total output by month and hour of day."""
    return (
        add_source(readings, labels)
        .groupBy("source", INSTANT)
        .agg(exact_sum("mw").alias("mw"))
        .groupBy(
            "source",
            month_start(INSTANT).alias("period"),
            hour(INSTANT).alias("hour_of_day"),
        )
        .agg(
            exact_mean("mw").alias("avg_mw"),
            F.min("mw").alias("min_mw"),
            F.max("mw").alias("max_mw"),
            count("*").alias("instants"),
        )
    )


def reconcile_monthly(
    readings: DataFrame, facts: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile metered and declared power for each metered plant and month.

    Metered power is the sum of the per-unit means. Declared power agrees if its difference
    relative to the metered power is at most ``tolerance``.
    """
    metered = (
        readings.groupBy("plant_id", "unit_id", month_start(INSTANT).alias("period"))
        .agg(exact_mean("mw").alias("mw"))
        .groupBy("plant_id", "period")
        .agg(exact_sum("mw").alias("metered_mw"))
    )
    declared = (
        filter_with_period(facts)
        .groupBy("plant_id", month_start("period").alias("period"))
        .agg(exact_sum("avg_mw").alias("declared_mw"), count("*").alias("declarations"))
    )
    abs_diff = F.abs(col("declared_mw") - col("metered_mw"))
    # Add an epsilon so floating-point error doesn't fail a difference exactly at the tolerance.
    max_diff = col("metered_mw") * (tolerance + 1e-13)
    status = (
        when(abs_diff.isNull(), "undeclared")
        .when(abs_diff <= max_diff, "agrees")
        .otherwise("differs")
    )
    return (
        metered.join(declared, ["plant_id", "period"], "left")
        .fillna({"declarations": 0})
        .withColumn("verdict", status)
    )
