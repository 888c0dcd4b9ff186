"""Scratch storage that is shared by all executors and survives executor loss."""

import posixpath
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattmix.sources.storage import get_fs_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when the application exits.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    path = posixpath.join(
        _get_scratch_root(spark), f"wattmix-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts it only if it is small and can otherwise handle skew.
    """
    return _write_and_read(df, create_scratch_dir(df.sparkSession, label))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark deletes the shuffle files of completed jobs.

    Periodic GC only runs every 30 minutes, so a series of large jobs would accumulate their files.
    """
    spark._jvm.System.gc()


class ScratchWorkspace:
    """Context manager for a job's intermediate tables, whose directory is deleted on exit.

    Anything needed after the block must first be written elsewhere, e.g. with ``materialize``.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = create_scratch_dir(spark, label)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = get_fs_and_path(self._spark, self._folder)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is only valid inside the ``with`` block."""
        return _write_and_read(df, posixpath.join(self._folder, uuid.uuid4().hex))
