"""Ingest the plant register, inferring its schema from the file headers and values."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wattmix.functions.parsing import parse_integer, parse_number
from wattmix.plans.field_union import resolve_column_names
from wattmix.sources.register_files import lines_by_header, read_headers
from wattmix.sources.scratch import ScratchWorkspace
from wattmix.sources.storage import quoted, table_path, write_table

log = logging.getLogger(__name__)

REGISTER_LINES = "register_lines"
PROFILE_SCHEMA = """
    published_on date, column_name string, column_type string, row_count bigint,
    filled_count bigint, distinct_count bigint"""

_METADATA_COLUMNS = ["file_id", "published_on"]
_WIDENING_TYPES = ("bigint", "double", "string")


class RegisterIngestionResult(NamedTuple):
    """The ingested table, header-to-column mapping, skipped files and overlong line count."""

    table: DataFrame
    columns: dict[str, str]
    skipped_files: DataFrame
    overlong_lines: int


def _infer_types(lines: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each field, omitting all-null fields."""
    cells = lines.select(explode("fields").alias("name", "value")).dropna()
    is_number = parse_number("value").isNotNull() & ~col("value").contains(" ")
    type_rank = (
        when(parse_integer("value").isNotNull(), 0).when(is_number, 1).otherwise(2)
    )
    max_ranks = cells.groupBy("name").agg(F.max(type_rank)).collect()
    return {name: _WIDENING_TYPES[rank] for name, rank in max_ranks}


def land_register(files: DataFrame, raw_dir: str) -> RegisterIngestionResult | None:
    """Overwrite ``register_lines`` with the lines of all files, aligned by header name and typed.

    Files without a valid header are quarantined with a reason. If no file is valid, the table is
    left unchanged and None is returned.
    """
    with_headers = read_headers(files)
    failures = with_headers.drop("names").dropna(subset="reason")
    skipped = write_table(failures, table_path(raw_dir, "register_files_skipped"))
    headers = with_headers.filter("reason IS NULL").select(explode("names")).distinct()
    columns = resolve_column_names(
        sorted(name for (name,) in headers.collect()), _METADATA_COLUMNS
    )
    if not columns:
        log.error("No register file is usable; its raw table stays as it was")
        return None

    with ScratchWorkspace(files.sparkSession, "register") as workspace:
        lines = workspace.store(lines_by_header(with_headers))
        num_overlong = lines.filter("fields IS NULL").count()
        valid_lines = lines.dropna(subset="fields")
        types = _infer_types(valid_lines)
        typed_columns = [
            col("fields")[lit(name)].cast(types.get(name, "string")).alias(column)
            for name, column in columns.items()
        ]
        path = table_path(raw_dir, REGISTER_LINES)
        written = write_table(
            valid_lines.select(*_METADATA_COLUMNS, *typed_columns), path, "published_on"
        )
    log.info(
        "Skipped %d register files and %d over-long lines", skipped.rows, num_overlong
    )
    return RegisterIngestionResult(
        written.read(), columns, skipped.read(), num_overlong
    )


def profile_columns(result: RegisterIngestionResult) -> DataFrame:
    """Return each column's type and its row, non-null and distinct counts per publication date."""
    types = dict(result.table.dtypes)

    def to_struct(name: str, column: str) -> Column:
        value = col(quoted(column))
        # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
        normalized = value + 0.0 if types[column] == "double" else value
        return struct(
            lit(name).alias("column_name"),
            lit(types[column]).alias("column_type"),
            normalized.cast("string").alias("value"),
        )

    cells = inline(
        array(*[to_struct(name, column) for name, column in result.columns.items()])
    )
    return (
        result.table.select("published_on", cells)
        .groupBy("published_on", "column_name", "column_type")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
        )
    )
