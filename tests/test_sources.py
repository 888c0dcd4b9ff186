from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.support import get_file_mtimes, collect_rows, table
from wattmix.sources import storage
from wattmix.sources.csv_export import export_csv, read_export
from wattmix.sources.datasets import MEASURE_COLUMNS, read_dataset, read_first_available
from wattmix.sources.responses import parse_responses
from wattmix.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchWorkspace,
    create_scratch_dir,
)


def test_parse_responses_accepts_only_single_json_array_of_objects(spark):
    # The malformed bodies are synthetic.
    expected_reasons = {
        "[]": None,
        ' [{"a": [1, {"b": null}]}]\n': None,
        '[{"a": 1}': "not_json",
        '[{"a": 1}] trailing': "not_json",
        '[{"a": 1}],[{"marker": "0"}]]': "not_json",
        '[{"a": 1},]': "not_json",
        '[{"a": NaN}]': "not_json",
        '{"a": 1}': "not_records",
        '[{"a": 1}, 2]': "not_records",
        '[{"a": 1}, null]': "not_records",
        "\n": "empty_body",
    }
    responses = table(
        spark,
        "http_status int, sent string",
        [(200, body) for body in expected_reasons],
    )
    parsed = parse_responses(responses.selectExpr("*", "sent AS body"))
    assert dict(parsed.select("sent", "reason").collect()) == expected_reasons


def test_csv_export_writes_single_sorted_file_that_round_trips(spark, tmp_path):
    schema = "place int, label string, value double"
    path = tmp_path / "mart.csv"
    labels = [
        "Eólica",
        "Eo\u0301lica",
        'a,"b"',
        " padded ",
        "",
        None,
        "a\r\nb",
        "\\",
        '""',
        " ",
    ]
    rows = [
        (index, label, index / 3 * 1e7 or None) for index, label in enumerate(labels)
    ]
    export_csv(table(spark, schema, [(99, "stale", 1.0)]), str(path), ["place"])
    export_csv(table(spark, schema, rows[::-1]), str(path), ["place"])
    assert path.read_text(encoding="utf-8").startswith("place,label,value\n0,Eólica,\n")
    assert collect_rows(read_export(spark, str(path), schema), in_order=True) == rows


def test_reads_first_available_dataset_with_required_columns(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("absent", "unmeasured", "measured")]
    pd.DataFrame({"source": ["a"]}).to_parquet(paths[1])
    pd.DataFrame({"gwh": [1.0]}).to_parquet(paths[2])
    assert read_first_available(spark, paths).candidate == 2
    assert read_first_available(spark, paths, MEASURE_COLUMNS).candidate == 3
    with pytest.raises(FileNotFoundError, match="avg_mw or gwh"):
        read_first_available(spark, paths[:2], MEASURE_COLUMNS)


def test_read_dataset_normalizes_pandas_file_with_portuguese_columns(spark, tmp_path):
    path = str(tmp_path / "monthly.parquet")
    columns = {
        "data": pd.to_datetime(["2020-03-01"]),
        "fonte": ["Solar"],
        "geracao_mwmed": [2.5],
    }
    pd.DataFrame(columns).to_parquet(path)
    row = read_dataset(spark, path).first()
    assert row.asDict() == {
        "period": date(2020, 3, 1),
        "source": "Solar",
        "avg_mw": 2.5,
    }


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    spark, tmp_path
):
    schema = "value int, year int"
    path = str(tmp_path)
    stored_table = storage.write_table(
        table(spark, schema, [(1, 1), (2, 2), (3, 3)]), path, "year"
    )
    mtimes_before = get_file_mtimes(tmp_path / "year=3")
    storage.replace_partitions(table(spark, schema, [(10, 1)]), path, "year", [1, 2])
    assert collect_rows(stored_table.read()) == [(10, 1), (3, 3)]
    assert get_file_mtimes(tmp_path / "year=3") == mtimes_before


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    storage.write_table(table(spark, "value int, year int", []), str(tmp_path), "year")
    assert spark.read.parquet(str(tmp_path)).columns == ["value", "year"]


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_write_table_overwrites_only_on_success(spark, tmp_path, partition_by):
    schema = "value int, year int"
    path = str(tmp_path / "table")
    storage.write_table(
        table(spark, schema, [(1, 1), (2, 2), (3, None)]), path, partition_by
    )
    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = table(spark, schema, [(0, 1)]).selectExpr(
        "int(1 DIV value) AS value", "year"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        storage.write_table(failing_df, path, partition_by)
    assert get_file_mtimes(tmp_path) == mtimes_before

    for rows in ([(4, 2)], [(5, None)], []):
        storage.write_table(table(spark, schema, rows), path, partition_by)
        assert collect_rows(spark.read.parquet(path)) == rows
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_write_table_writes_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(1000, numPartitions=16).selectExpr("id", "id % 5 AS year")
    storage.write_table(df, str(tmp_path / "table"), "year")
    assert len(list(tmp_path.rglob("part-*"))) == 5


def test_scratch_workspace_deletes_its_tables_on_exit(spark):
    with ScratchWorkspace(spark, "test") as workspace:
        (file_path,) = workspace.store(spark.range(1, numPartitions=1)).inputFiles()
        assert storage.exists(spark, file_path)
    assert not storage.exists(spark, file_path)


def test_read_latest_snapshot_skips_incomplete_snapshot(spark, tmp_path):
    storage.write_snapshot(spark.range(1), str(tmp_path))
    (tmp_path / "snapshot=2").mkdir()
    pd.DataFrame({"id": [7]}).to_parquet(tmp_path / "snapshot=2" / "part.parquet")
    assert collect_rows(
        storage.read_latest_snapshot(spark, str(tmp_path), "id bigint")
    ) == [(0,)]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = Path(create_scratch_dir(spark, "test"))
    second = Path(create_scratch_dir(spark, "test"))
    assert first != second and first.is_dir()
    assert first.parent == Path(
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or second.parent
    )


def test_scratch_dir_requires_shared_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")
