"""CSV exports for BI tools that round-trip labels and numbers without loss."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.storage import copy_file, glob_paths

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(mart: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Overwrite ``path`` with a sorted CSV. A single task writes it, so use only for small marts."""
    spark = mart.sparkSession
    staging_dir = create_scratch_dir(spark, "export")
    mart.repartition(1).sortWithinPartitions(*sort_by).write.csv(
        staging_dir, "append", **_CSV_OPTIONS
    )
    (part_file,) = glob_paths(spark, posixpath.join(staging_dir, "part-*"))
    copy_file(spark, part_file, path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an exported CSV file with an explicit schema."""
    # Use a nullValue that no label contains, so "" stays an empty string and an unquoted empty field is null.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue="\0", mode="FAILFAST", **_CSV_OPTIONS
    )
