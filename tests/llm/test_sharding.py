"""Tests for splitting documents into contiguous, size-balanced shards."""

import itertools

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows
from wattmix.llm.sharding import assign_shards, write_shards


def collect_shards(sharded_df):
    rows = sharded_df.orderBy("shard", "slot").collect()
    return [
        list(shard_rows)
        for _, shard_rows in itertools.groupby(rows, lambda row: row.shard)
    ]


def test_shards_are_contiguous_and_balanced_with_consecutive_slots(crowded):
    rows = [(n**3, generate_text(n, n % 50) + "é") for n in range(600)]
    shards = collect_shards(assign_shards(documents(crowded, rows), 7))
    assert [row.doc_id for shard in shards for row in shard] == [n for n, _ in rows]
    sizes = [len(text.encode()) + 1 for _, text in rows]
    assert len(shards) == 7
    for shard in shards:
        assert [row.slot for row in shard] == list(range(len(shard)))
        assert abs(sum(row.size for row in shard) - sum(sizes) / 7) <= max(sizes)


def test_write_shards_writes_each_edge_case_row_once(spark, odd_docs, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(odd_docs, path, 4)
    written_df = spark.read.parquet(path)
    assert_rows(written_df.select(odd_docs.columns), make_document_rows(EDGE_CASE_ROWS))
    shards = collect_shards(written_df)
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert (shards[0][0].doc_id, shards[0][0].size) == (None, 1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(odd_docs, path, 4)
