"""Data quality reports on rejected rows and unmapped labels, so they can be fixed upstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when, year

from wattmix.functions.parsing import normalize_label, parse_number


def rejection_reason() -> Column:
    """Return the first reason that cleaning rejects a declaration, or null if it is valid."""
    power = parse_number("avg_mw")
    return (
        when(isnull("source"), "missing_source")
        .when(power >= 0, None)
        .when(expr("avg_mw IS NULL OR trim(avg_mw) = ''"), "missing_power")
        .when(isnull(power), "unreadable_power")
        .otherwise("negative_power")
    )


def invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw declarations that cleaning rejects, with an added ``reason`` column."""
    return raw.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def row_audit(raw: DataFrame) -> DataFrame:
    """Count loaded, rejected (by reason), valid and exact duplicate rows per year of ``period``."""
    reason = col("reason")
    occurrences = col("copies")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, occurrences).otherwise(0))

    distinct_rows = raw.groupBy(raw.columns).agg(count("*").alias("copies"))
    return (
        distinct_rows.withColumn("reason", rejection_reason())
        .groupBy(year("period").alias("year"))
        .agg(
            F.sum(occurrences).alias("loaded_rows"),
            count_where(reason == "missing_source").alias("missing_source"),
            count_where(reason.isin("missing_power", "unreadable_power")).alias(
                "unreadable_power"
            ),
            count_where(reason == "negative_power").alias("negative_power"),
            count_where(reason.isNull()).alias("valid_rows"),
            F.sum(occurrences - 1).alias("repeated_rows"),
        )
    )


def unmapped_labels(
    df: DataFrame, known_labels: DataFrame, label_col: str
) -> DataFrame:
    """Return labels missing from ``known_labels``, with row and plant counts and a suggested source.

    The suggestion comes from a known label that differs only in surrounding spaces, case or accents.
    """
    label = col(label_col).alias("label")
    label_counts = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label)
        .agg(count("*").alias("row_count"), count_distinct("plant_id").alias("plants"))
    )
    suggestions = known_labels.groupBy(normalize_label(label_col).alias("folded")).agg(
        F.min("source").alias("suggested_source")
    )
    return (
        label_counts.join(known_labels.select(label), "label", "left_anti")
        .withColumn("folded", normalize_label("label"))
        .join(suggestions, "folded", "left")
        .select("label", "row_count", "plants", "suggested_source")
    )
