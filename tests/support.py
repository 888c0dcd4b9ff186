"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmix.sources.tables import SCHEMAS

# A Monday, so that hour 168 is the first hour of the next week.
BASE_TIMESTAMP = datetime(2024, 1, 1)


def at(hour: float) -> datetime:
    """Return the timestamp ``hour`` hours after ``BASE_TIMESTAMP``."""
    return BASE_TIMESTAMP + timedelta(hours=hour)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_declarations_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build ``generation_raw`` from (plant_id, period, source, avg_mw), all in one subsystem."""
    full_rows = [
        (plant_id, period, *[None] * 3, source, "Sul", str(mw))
        for plant_id, period, source, mw in rows
    ]
    return table(spark, "generation_raw", full_rows)


def make_reading_row(
    reading_id: int, unit_id: int, hour: float, mw: float | None, delay: float = 1
) -> tuple:
    """Build a ``generation_readings`` row for a wind unit of plant 1.

    The reading is received ``delay`` hours after its event time.
    """
    return (reading_id, 1, unit_id, at(hour), "Sul", "EÓLICA", mw, at(hour + delay))


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't misalign the compared rows."""
    non_float_values = [None if isinstance(value, float) else value for value in row]
    return repr(non_float_values), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def collect_rows(result: DataFrame | pa.Table, in_order: bool = False) -> list[tuple]:
    """Collect a result as tuples, sorted unless ``in_order`` is set."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = list(zip(*(column.to_pylist() for column in arrow_table.columns)))
    return rows if in_order else sorted(rows, key=_sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], in_order: bool = False
) -> None:
    """Assert that a result has exactly the expected rows, within floating-point tolerance."""
    actual_rows = collect_rows(actual, in_order)
    expected_rows = expected if in_order else sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _timestamps_to_strings(result: pa.Table) -> pa.Table:
    """Cast timestamps to strings, since ``datetime`` can't hold a window start before year 1."""
    types = [
        pa.string() if pa.types.is_timestamp(dtype) else dtype
        for dtype in result.schema.types
    ]
    return result.cast(pa.schema(list(zip(result.schema.names, types))))


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, in_order: bool = False
) -> None:
    """Assert that a result has the same columns, types and rows as running ``sql`` in DuckDB."""
    actual = result.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(
        _timestamps_to_strings(actual),
        collect_rows(_timestamps_to_strings(expected), in_order),
        in_order,
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the mtime of every file under a directory, to check what a job left unmodified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
