"""Small synthetic test corpora and pure-Python reference implementations."""

import itertools
import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table
from wattmix.llm.corpus import DOCUMENTS_SCHEMA

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
VOCABULARY = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]

# Column names that operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row block salt key count size Score shard slot kept digest word cells length ids offset epoch
    position document found new pseudonyms fingerprint label hash window weight other_id sketch
    component_id a.b back`tick""".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    words = random.Random(seed).choices(VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


# Rows of (doc_id, text, lang, source) with unique ids.
EDGE_CASE_TEXTS = [
    (1, generate_text(1), "en", "web"),
    (2, generate_text(1), "de", "books"),
    (3, generate_text(1).replace(" ", " \t\r\n"), None, None),
    (4, generate_text(1).upper(), "en", ""),
    (5, None, "en", "web"),
    (6, "", None, "web"),
    (7, " \x0b\x0c\n", "en", "blank"),
    (8, " one ", "en", None),
    (9, "Éa\u00a0b\u2003c\x1cd\x00e 😀 \u212a 漢字\u0085 it's  \n\n x", "zh", "Web"),
    (10, generate_text(2, 120_000) + " MIT License", "en", "books"),
    (11, "x" * 20_000, "en", "web"),
    (-5, generate_text(3), "fr", "é"),
    (2**62, generate_text(4) + " Apache-License", "fr", "web"),
]
# The rows above, plus duplicate rows, duplicate ids and null ids.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    *[(12, generate_text(5), "en", "web")] * 3,
    (12, generate_text(6), "en", "web"),
    (None, generate_text(5), "en", "web"),
    (None, generate_text(7), "en", "web"),
    (None, None, None, None),
]


def make_document_rows(rows: list[tuple]) -> list[tuple]:
    """Build ``documents`` rows from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition ``documents`` DataFrame using ``make_document_rows``."""
    return table(spark, DOCUMENTS_SCHEMA, make_document_rows(rows)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the ``documents`` table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{Path(data_dir, 'documents.parquet')}'"
        )
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def shingles_of(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles. A text of one to four words is a single shingle."""
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets, or 0 if both are empty."""
    return len(left & right) / max(len(left | right), 1)


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) for every row by comparing all pairs."""
    shingle_sets = [(row[0], shingles_of(row[1])) for row in rows]
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets, 2
    ):
        if None not in (left_id, right_id) and not left_set.isdisjoint(right_set):
            if jaccard(left_set, right_set) >= 0.75:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets
    ]
