"""Corpus table readers and column expressions shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, lit, struct, transform

from wattmix.sources.storage import quoted, table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# ASCII whitespace that separates words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """One column of ``<data_dir>/labels.parquet``, as ``doc_id`` and ``label``."""
    labels = spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", col(label_col).alias("label"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes deterministically to ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_row_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct named ``row``.

    This avoids name collisions with an operator's own columns. Unpack with ``select("row.*")``.
    """
    return struct(*map(quoted, df.drop(*excluded_cols).columns)).alias("row")
