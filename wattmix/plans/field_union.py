"""Combine responses whose schema drifts over the years, discovering the fields at runtime."""

from collections.abc import Collection, Iterable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_keys,
)

from wattmix.session import run_concurrently
from wattmix.sources.responses import extract_untyped_records
from wattmix.sources.scratch import materialize
from wattmix.sources.storage import table_path, write_table


def resolve_column_names(
    fields: Iterable[str], reserved: Collection[str]
) -> dict[str, str]:
    """Map each field to a unique column name.

    Spark is case-insensitive, so names that collide ignoring case get trailing underscores.
    """
    used_names, column_names = {"", *reserved}, {}
    for field in fields:
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field] = name
    return column_names


def _write_feed(records: DataFrame, feed: str, fields: list[str], raw_dir: str) -> None:
    metadata_columns = ["extract_id", "year"]
    names = resolve_column_names(fields, metadata_columns)
    columns = [col("record")[lit(field)].alias(name) for field, name in names.items()]
    feed_df = records.filter(col("feed") == feed).select(*metadata_columns, *columns)
    write_table(
        feed_df, table_path(raw_dir, f"{quote(feed, safe='')}_combined"), "year"
    )


def _count_fields(records: DataFrame) -> DataFrame:
    """Count non-null values per feed, year and field. A null field holds the total record count."""
    field = col("column_name")
    fields = array_append(array_distinct(map_keys("record")), lit(None).cast("string"))
    return (
        records.withColumn("column_name", explode(fields))
        .groupBy("feed", "year", field)
        .agg(
            count_if(field.isNull() | col("record")[field].isNotNull()).alias(
                "filled_count"
            )
        )
    )


def combine_feeds(extracts: DataFrame, raw_dir: str) -> DataFrame:
    """Write ``<feed>_combined`` with a string column per field; return non-null counts by year."""
    # Sort by feed so that each feed's write can skip the Parquet pages of the other feeds.
    records = materialize(
        extract_untyped_records(extracts.sortWithinPartitions("feed")), "records"
    )
    counts = materialize(_count_fields(records), "field-counts")
    fields = counts.select("feed", "column_name").distinct()

    schemas = fields.groupBy("feed").agg(collect_list("column_name")).collect()
    writes = [
        partial(_write_feed, records, feed, sorted(names), raw_dir)
        for feed, names in schemas
    ]
    run_concurrently(extracts.sparkSession, *writes)

    row_counts = counts.filter("column_name IS NULL").select(
        "feed", "year", col("filled_count").alias("row_count")
    )
    return (
        row_counts.join(fields.dropna(subset="column_name"), "feed")
        .join(counts, ["feed", "year", "column_name"], "left")
        .select("feed", "year", "column_name", "row_count", "filled_count")
        .fillna({"filled_count": 0})
    )
