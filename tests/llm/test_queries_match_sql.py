"""Check corpus queries that have a SQL equivalent against the DuckDB result for that SQL."""

import pytest

from tests.llm.corpora import run_duckdb
from tests.support import assert_rows, collect_rows
from wattmix.llm import queries


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.license_scan, queries.LICENSE_NAMES_SQL),
        (queries.balanced_shards, queries.SHARD_ASSIGNMENTS_SQL),
    ],
    ids=["copies", "licenses", "shards"],
)
def test_query_matches_sql(request, spark, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_duckdb(sql, data_dir)
    actual = query(spark, data_dir).select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))
