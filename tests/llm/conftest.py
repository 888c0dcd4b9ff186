import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
)
from tests.support import make_arrow_table
from wattmix.llm import skew
from wattmix.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from wattmix.operators import lookups


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n != 11), int(n == 8)) for n in range(1, 13)]
    labels += [(None, 1, 1), (-5, None, None), (1, 1, 0), (99, 0, 1), (2**62, 7, -1)]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(EDGE_CASE_TEXTS)),
        data_dir / "documents.parquet",
    )
    pq.write_table(make_arrow_table(LABELS_SCHEMA, labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture
def crowded(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session with broadcast joins disabled and a low hot-key threshold."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
