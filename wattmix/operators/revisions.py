"""Validate, deduplicate and apply revisions to monthly declarations, received as text batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, trunc, when, year

from wattmix.functions.dates import month_start
from wattmix.functions.parsing import parse_iso_date, parse_number
from wattmix.operators.cleaning import clean_and_enrich
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.quality import rejection_reason

PLANT_MONTH_KEYS = ["plant_id", "period"]
LATEST_REVISION_SCHEMA = """
    plant_id bigint, period date, revision_id bigint, source string, subsystem string,
    avg_mw double, withdrawn boolean, year int"""


def find_rejected_batches(revisions: DataFrame) -> DataFrame:
    """Return batches with a period that isn't a valid YYYY-MM-DD date, with one example each."""
    return (
        revisions.filter(col("period").isNotNull() & parse_iso_date("period").isNull())
        .groupBy("batch_id")
        .agg(
            F.min("period").alias("offending_period"),
            count("*").alias("offending_rows"),
        )
    )


def _mark_accepted(revisions: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    is_accepted = col("offending_period").isNull().alias("accepted")
    joined = revisions.join(broadcast_if_small(rejected_batches), "batch_id", "left")
    return joined.select(*revisions.columns, is_accepted)


def coerce_types(revisions: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Parse ``period`` and ``avg_mw`` (both null in rejected batches) and add ``accepted``.

    An invalid date suggests a misread file, so it rejects the whole batch. An invalid measure
    only becomes null.
    """
    is_accepted = col("accepted")
    return _mark_accepted(revisions, rejected_batches).withColumns(
        {
            "period": when(is_accepted, parse_iso_date("period")),
            "avg_mw": when(is_accepted, parse_number("avg_mw")),
        }
    )


def validate_revisions(revisions: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, null for valid revisions. Withdrawals don't require a measure."""
    reason = (
        when(~col("accepted"), "refused_batch")
        .when(col("period").isNull(), "missing_period")
        .when(~col("withdrawn"), rejection_reason())
    )
    return (
        _mark_accepted(revisions, rejected_batches)
        .withColumn("reason", reason)
        .drop("accepted")
    )


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the revision with the highest id for each plant and month. Expects typed input."""
    payload = struct("revision_id", "source", "subsystem", "avg_mw", "withdrawn")
    return (
        revisions.groupBy(PLANT_MONTH_KEYS)
        .agg(max_by(payload, "revision_id").alias("newest"))
        .select(*PLANT_MONTH_KEYS, "newest.*", year("period").alias("year"))
    )


def get_valid_revisions(validated: DataFrame) -> DataFrame:
    """Return revisions with no rejection reason, typed, with ``period`` truncated to the month."""
    typed = {
        "period": trunc(parse_iso_date("period"), "month"),
        "avg_mw": parse_number("avg_mw"),
    }
    return validated.filter("reason IS NULL").withColumns(typed)


def get_latest_revisions(validated: DataFrame) -> DataFrame:
    """Return the latest valid revision per plant and month, matching ``LATEST_REVISION_SCHEMA``."""
    return deduplicate_revisions(get_valid_revisions(validated))


def get_unrevised_facts(facts: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the facts whose plant and month have no match in ``latest_revisions``."""
    revised_keys = latest_revisions.select(
        col("plant_id").alias("revised_plant"), col("period").alias("revised_month")
    )
    same_plant = col("plant_id") == col("revised_plant")
    same_month = month_start("period") == col("revised_month")
    return facts.join(revised_keys, same_plant & same_month, "left_anti")


def apply_revisions(
    facts: DataFrame, latest: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Replace each revised plant-month's facts with its latest revision, or delete if withdrawn."""
    replacements = clean_and_enrich(
        latest.filter("NOT withdrawn"), taxonomy, "revision_id"
    )
    return get_unrevised_facts(facts, latest).unionByName(
        replacements, allowMissingColumns=True
    )
