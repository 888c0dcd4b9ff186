"""Point-in-time snapshots (vintages) of the annual mart for each day with a revision.

Rebuilding the mart for each day would rescan all facts every time. Instead, energy is aggregated
once per validity interval, and only those totals are expanded across the snapshot dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    lead,
    lit,
    max_by,
    struct,
    year,
)

from wattmix.functions.arithmetic import add_share, exact_sum
from wattmix.functions.dates import day_of, month_start
from wattmix.operators.cleaning import add_energy, filter_with_period
from wattmix.operators.lookups import broadcast_if_small
from wattmix.operators.revisions import PLANT_MONTH_KEYS
from wattmix.sources.scratch import materialize


def _revision_validity_intervals(valid_revisions: DataFrame) -> DataFrame:
    """Return each revision that was ever current for its plant-month, valid ``[since, until)``."""
    payload = struct("revision_id", "source", "avg_mw", "withdrawn")
    daily = valid_revisions.groupBy(
        *PLANT_MONTH_KEYS, day_of("issued_at").alias("since")
    )
    history_window = Window.partitionBy(PLANT_MONTH_KEYS).orderBy("since")
    return (
        daily.agg(max_by(payload, "revision_id").alias("newest"))
        .select(*PLANT_MONTH_KEYS, "since", "newest.*")
        .withColumn("highest", F.max("revision_id").over(history_window))
        .filter("revision_id = highest")
        .withColumn("until", lead("since").over(history_window))
    )


def _energy_by_validity_interval(facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Sum energy by year, source and validity interval. Original facts have a null ``since``."""
    first_revised = intervals.groupBy(PLANT_MONTH_KEYS).agg(
        F.min("since").alias("until")
    )
    originals = (
        filter_with_period(facts)
        .withColumns({"period": month_start("period"), "since": lit(None).cast("date")})
        .join(broadcast_if_small(first_revised), PLANT_MONTH_KEYS, "left")
    )
    columns = ["period", "source", "gwh", "since", "until"]
    history = originals.select(columns).union(
        add_energy(intervals.filter("NOT withdrawn"))[columns]
    )
    grouped = history.groupBy(year("period").alias("year"), "source", "since", "until")
    return grouped.agg(exact_sum("gwh").alias("gwh"))


def annual_mart_vintages(facts: DataFrame, valid_revisions: DataFrame) -> DataFrame:
    """Return each source's annual energy and share ``as_of`` every day with a valid revision.

    ``revised_gwh`` is the difference between the total on that day and the original total.
    """
    is_effective = (
        "(since IS NULL OR since <= as_of) AND (until IS NULL OR as_of < until)"
    )
    vintages = (
        _energy_by_validity_interval(
            facts, materialize(_revision_validity_intervals(valid_revisions), "reigns")
        )
        .withColumn(
            "days", valid_revisions.agg(collect_set(day_of("issued_at"))).scalar()
        )
        .withColumn("as_of", explode("days"))
        .withColumn("stood", expr(is_effective))
        .groupBy("as_of", "year", "source")
        .agg(
            exact_sum("if(stood, gwh, NULL)").alias("total_gwh"),
            exact_sum("gwh * (int(stood) - int(since IS NULL))").alias("revised_gwh"),
        )
        .filter("total_gwh IS NOT NULL")
    )
    return add_share(vintages, "total_gwh", ["as_of", "year"], digits=2).select(
        "as_of", "year", "source", "total_gwh", "share_pct", "revised_gwh"
    )
