"""Select a monthly generation dataset from a prioritized list of paths."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, expr

from wattmix.sources.storage import exists

log = logging.getLogger(__name__)

MEASURE_COLUMNS = ("avg_mw", "gwh")

# Maps the Portuguese column names that monthly datasets may use to their English equivalents.
COLUMN_TRANSLATIONS = {
    "data": "period",
    "ano": "year",
    "mes": "month",
    "trimestre": "quarter",
    "fonte": "source",
    "subsistema": "subsystem",
    "geracao_mwmed": "avg_mw",
    "geracao_gwh": "gwh",
}

_NANOSECONDS_PER_DAY = 86_400 * 10**9


class SelectedDataset(NamedTuple):
    """The selected dataset and its 1-based position in the candidate list."""

    candidate: int
    path: str
    table: DataFrame


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a monthly Parquet dataset with an inferred schema and rename its columns to English."""
    df = spark.read.parquet(path).withColumnsRenamed(COLUMN_TRANSLATIONS)
    if ("period", "bigint") in df.dtypes:
        # Spark reads timestamps written by pandas as epoch nanoseconds.
        epoch_days = expr(f"period DIV {_NANOSECONDS_PER_DAY}").cast("int")
        df = df.withColumn("period", date_from_unix_date(epoch_days))
    return df


def read_first_available(
    spark: SparkSession, paths: Sequence[str], any_of_columns: Collection[str] = ()
) -> SelectedDataset:
    """Read the first dataset that exists and contains at least one of ``any_of_columns``, if given."""
    for position, path in enumerate(paths, start=1):
        if not exists(spark, path):
            continue
        df = read_dataset(spark, path)
        if not any_of_columns or set(any_of_columns) & set(df.columns):
            log.info("Reading candidate %d: %s", position, path)
            return SelectedDataset(position, path, df)
    column_hint = (
        f" with a column {' or '.join(any_of_columns)}" if any_of_columns else ""
    )
    raise FileNotFoundError(f"No dataset{column_hint} among: {', '.join(paths)}")
