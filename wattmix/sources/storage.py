"""Read and write Parquet tables on any Hadoop-compatible file system."""

import logging
import posixpath
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, lit
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Pin Spark's defaults so cluster-level overrides can't leave stale partitions or omit _SUCCESS.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class WriteResult:
    """The path, schema and row count of a written table."""

    spark: SparkSession
    path: str
    schema: StructType
    rows: int

    def read(self) -> DataFrame:
        """Read the table back, preserving the original column order."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(*map(quoted, self.schema.names))


@dataclass(frozen=True)
class PrepartitionedRows:
    """A DataFrame already clustered by partition column, which needs no shuffle before a write."""

    rows: DataFrame


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, possibly across file systems, overwriting the target if it exists."""
    delete_source, overwrite = False, True
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *get_fs_and_path(spark, source),
        *get_fs_and_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def move_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of one partitioned table into the matching partitions of another."""
    for file_path in glob_paths(spark, posixpath.join(source, "*=*", "part-*")):
        partition, file_name = file_path.split("/")[-2:]
        fs, partition_dir = get_fs_and_path(spark, posixpath.join(target, partition))
        fs.mkdirs(partition_dir)
        move_path(spark, file_path, posixpath.join(target, partition, file_name))


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether an unpartitioned table has a ``_SUCCESS`` marker."""
    return exists(spark, posixpath.join(path, "_SUCCESS"))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The always-false filter lets the optimizer prune joins with it."""
    return spark.createDataFrame([], schema).filter(lit(False))


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns of ``schema`` in order, or return an empty DataFrame if the table is missing."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(schema.names)


def _overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    df.write.options(**_STATIC_OVERWRITE_OPTIONS).parquet(
        path, "overwrite", partition_by
    )


def _write_empty_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    empty_df = create_empty_df(df.sparkSession, df.drop(column).schema)
    _overwrite_table(empty_df, posixpath.join(path, f"{column}={value}"))


def _replace_unpartitioned(df: DataFrame, path: str) -> None:
    """Stage the data in a sibling directory, then copy it to ``path``. A failed copy leaves it staged."""
    spark = df.sparkSession
    parent, name = posixpath.split(path.rstrip("/"))
    staging_dir = posixpath.join(
        parent, f"_draft-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, staging_dir)
    staged_data_path = posixpath.join(staging_dir, "rows")
    try:
        _overwrite_table(df, staged_data_path)
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    _overwrite_table(spark.read.schema(df.schema).parquet(staged_data_path), path)
    fs.delete(hadoop_path, True)


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> WriteResult:
    """Overwrite a table and log the row count observed during the write.

    An existing table is left intact until all new rows have been computed, so bad input can't
    destroy it. For a partitioned table, Spark swaps the partitions when the job commits.
    """
    spark = df.sparkSession
    observation = Observation()
    # Rebalance by partition column, otherwise every task would write a file to every partition.
    rebalanced_df = df.hint("rebalance", partition_by) if partition_by else df
    observed_df = rebalanced_df.observe(observation, count("*").alias("rows"))
    if not exists(spark, path):
        _overwrite_table(observed_df, path, partition_by)
    elif partition_by:
        written_partitions = _overwrite_dynamic_partitions(
            observed_df, path, partition_by
        )
        for value in list_partitions(spark, path, partition_by):
            if unquote(value) not in written_partitions:
                _write_empty_partition(df, path, partition_by, value)
    else:
        _replace_unpartitioned(observed_df, path)
    row_count = observation.get["rows"]
    if partition_by and not row_count:
        # Spark may not have written any files, and readers need one to infer the schema.
        _write_empty_partition(df, path, partition_by, _NULL_PARTITION)
    log.info("Wrote %d rows to %s", row_count, path)
    return WriteResult(spark, path, df.schema, row_count)


def list_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return a table's partition values exactly as they appear in the directory names."""
    partition_dirs = glob_paths(spark, posixpath.join(path, f"{column}=*"))
    return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Collection[str],
) -> DataFrame:
    """Read the requested date partitions that exist, without listing files in other partitions."""
    existing_values = sorted(set(values) & set(list_partitions(spark, path, column)))
    if not existing_values:
        return create_empty_df(spark, schema)
    partition_dirs = [
        posixpath.join(path, f"{column}={value}") for value in existing_values
    ]
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a date partition column, such as the year.

    Values are returned as strings because outliers like 0001-01-01 may not round-trip through Python.
    """
    return sorted(df.agg(collect_set(column).cast("array<string>")).first()[0])


def _overwrite_dynamic_partitions(
    rows: DataFrame, path: str, column: str, *subcolumns: str
) -> list[str]:
    observation = Observation()
    observed_df = rows.observe(
        observation,
        collect_set(column).cast("array<string>").alias("values"),
        count_if(isnull(column)).alias("nulls"),
    )
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=[column, *subcolumns])
    values = [value or _NULL_PARTITION for value in observation.get["values"]]
    return sorted(values) + ([_NULL_PARTITION] if observation.get["nulls"] else [])


def overwrite_partitions(
    rows: DataFrame | PrepartitionedRows, path: str, column: str, *subcolumns: str
) -> list[str]:
    """Dynamically overwrite the partitions present in ``rows`` and return their ``column`` values.

    Existing files are kept until the job commits, so ``rows`` may be derived from the target table
    and lost tasks can be retried.
    """
    rebalanced_df = (
        rows.rows
        if isinstance(rows, PrepartitionedRows)
        else rows.hint("rebalance", column)
    )
    return _overwrite_dynamic_partitions(rebalanced_df, path, column, *subcolumns)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Collection
) -> None:
    """Replace the contents of the given partitions with ``rows``, leaving all others untouched.

    Dynamic overwrite alone would skip partitions that receive no rows and leave stale data in them.
    """
    written_partitions = overwrite_partitions(rows, path, column)
    for value in set(map(str, values)) - set(written_partitions):
        if exists(rows.sparkSession, posixpath.join(path, f"{column}={value}")):
            _write_empty_partition(rows, path, column, value)
    log.info("Replaced %d partitions by %s in %s", len(values), column, path)


def append_if_absent(rows: DataFrame, path: str, key: str, partition_by: str) -> None:
    """Idempotently append one row for each key that is not already in the table.

    Rows with the same key must be exact duplicates. Only the affected partitions are read.
    """
    rows = rows.dropDuplicates([key]).persist()
    try:
        partition_filter = col(partition_by).isin(
            collect_partition_values(rows, partition_by)
        )
        existing_df = read_or_empty(rows.sparkSession, path, rows.schema).filter(
            partition_filter
        )
        new_df = rows.join(existing_df, key, "left_anti").hint(
            "rebalance", partition_by
        )
        new_df.write.parquet(path, mode="append", partitionBy=partition_by)
    finally:
        rows.unpersist()


def get_latest_complete_version(spark: SparkSession, path: str, counter: str) -> int:
    """Return the highest N for which ``<path>/<counter>=N`` has a ``_SUCCESS`` marker, or 0 if none."""
    markers = glob_paths(spark, posixpath.join(path, f"{counter}=*", "_SUCCESS"))
    return max(
        (int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers),
        default=0,
    )


def read_latest_snapshot(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table's latest complete snapshot, or return an empty DataFrame if there is none."""
    version = get_latest_complete_version(spark, path, "snapshot")
    return read_or_empty(spark, posixpath.join(path, f"snapshot={version}"), schema)


def write_snapshot(df: DataFrame, path: str) -> WriteResult:
    """Write the next snapshot to a new directory, so a failed write leaves the current one valid."""
    version = get_latest_complete_version(df.sparkSession, path, "snapshot") + 1
    return write_table(df, posixpath.join(path, f"snapshot={version}"))


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same rows, counting duplicates, on ``left``'s columns."""
    signed_df = left.withColumn("side", lit(1)).union(
        right.select(*left.columns, lit(-1))
    )
    return (
        signed_df.groupBy(left.columns)
        .agg(F.sum("side").alias("net"))
        .filter("net != 0")
        .isEmpty()
    )
