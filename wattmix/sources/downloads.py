"""Read directories of downloaded files into the input table schemas used by ingestion.

A file's ID is the hash of its path, so it is stable across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/feed=<feed>/year=<year>/*`` as ``feed_extracts``, one row per file."""
    return spark.read.load(folder, format="binaryFile").select(
        xxhash64("path").alias("extract_id"),
        col("feed").cast("string"),
        col("year").cast("int").alias("requested_year"),
        col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
    )


def read_register_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/published_on=<date>/*`` as ``capacity_files``, one row per file."""
    return spark.read.load(folder, format="binaryFile").select(
        xxhash64("path").alias("file_id"), col("published_on").cast("date"), "content"
    )
