"""Detect license text in documents by n-gram matching with diagonal voting.

Each word n-gram of a document is hashed and joined to the template n-grams. A match votes for the
diagonal ``document position - template position``. Verbatim text puts all its votes on one
diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent one. Nearby
diagonals are therefore merged into a span, which is then verified against its template.
"""

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wattmix.llm.corpus import text_or_empty
from wattmix.llm.license_templates import TEMPLATES, LicenseTemplate
from wattmix.operators.lookups import broadcast_if_small
from wattmix.sources.scratch import materialize

NGRAM_SIZE = 3
MIN_SIMILARITY = 0.7

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine uses one lookup
# table for single characters but tests ranges sequentially, which is several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Allow one diagonal of drift per this many template words. Shorter templates must match exactly.
_WORDS_PER_DRIFT = 8


def _split_words(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _document_key() -> Column:
    """Build the document join key as a struct, so that its fields are compared null-safely."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def _explode_word_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) with its sliding ``window``."""
    shifted_words = [
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(NGRAM_SIZE)
    ]
    return df.select(
        "*", posexplode(arrays_zip(*shifted_words)).alias("place", "window")
    ).drop("words")


def _ngram_columns(size: int) -> list[Column]:
    return [col(f"window.w{offset}") for offset in range(size)]


def _ngram_text(sizes: Sequence[int]) -> Column:
    cases = [
        when(col("k") == size, concat_ws(" ", *_ngram_columns(size))) for size in sizes
    ]
    return coalesce(*cases)


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Index the template n-grams. A template shorter than ``NGRAM_SIZE`` words is one n-gram."""
    records = [
        {"template": idx, **template._asdict()}
        for idx, template in enumerate(templates)
    ]
    templates_df = spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)
    templates_df = templates_df.withColumn("words", _split_words(col("wording")))
    with_lengths = templates_df.withColumn("length", F.size("words"))
    with_lengths = with_lengths.withColumn("k", least("length", lit(NGRAM_SIZE)))
    sizes = range(1, NGRAM_SIZE + 1)
    hashes = array(*[xxhash64(*_ngram_columns(size)) for size in sizes])
    ngrams = _explode_word_windows(with_lengths).filter(
        col("place") + col("k") <= col("length")
    )
    index = ngrams.select(
        element_at(hashes, col("k")).alias("hash"),
        _ngram_text(sizes).alias("gram"),
        col("place").alias("template_place"),
        *["template", "label", "base", "length", "k"],
    )
    return materialize(index, "license-grams")


def _match_ngrams(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Find all template n-gram occurrences by joining on hash, then comparing the words."""
    sizes = sorted(index.agg(collect_set("k")).first()[0])
    windows = _explode_word_windows(
        docs.select(_document_key(), _split_words(text_or_empty()).alias("words"))
    )
    hashes = array(*[xxhash64(*_ngram_columns(size)) for size in sizes])
    candidates = windows.withColumn("hash", explode(hashes)).join(
        broadcast_if_small(index), "hash"
    )
    return candidates.filter(_ngram_text(sizes) == col("gram"))


def _count_covered_words(positions_col: str) -> Column:
    """Count the distinct word positions covered by the n-grams on all of a span's diagonals."""
    starts = flatten(collect_list(positions_col))
    word_positions = transform(
        starts, lambda start: sequence(start, start + col("k") - 1)
    )
    return F.size(array_distinct(flatten(word_positions)))


def _match_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    if not templates:
        raise ValueError("There must be at least one template")
    group_cols = ["document", "template", "label", "base", "length", "k"]
    matches = _match_ngrams(docs, _build_ngram_index(docs.sparkSession, templates))
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    diagonals = matches.groupBy(*group_cols, diagonal).agg(
        collect_set("place").alias("places"),
        collect_set("template_place").alias("template_places"),
    )

    max_drift = floor(col("length") / _WORDS_PER_DRIFT)
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_run = col("diagonal") - lag("diagonal").over(window) > max_drift
    runs = diagonals.withColumn("apart", is_new_run).withColumn(
        "run", count_if("apart").over(window)
    )
    spans = runs.groupBy(*group_cols, "run").agg(
        F.min(array_min("places")).cast("long").alias("start"),
        (F.max(array_max("places")) + col("k")).cast("long").alias("end"),
        least(
            _count_covered_words("places"), _count_covered_words("template_places")
        ).alias("matched"),
    )

    similarity = col("matched") / greatest("length", col("end") - col("start"))
    meets_threshold = similarity >= when(max_drift > 0, min_similarity).otherwise(1.0)
    return spans.filter(meets_threshold).withColumn("similarity", similarity)


def find_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``label``, ``base``, ``start``, ``end`` and ``similarity`` for each match.

    Positions are zero-based word offsets, and ``end`` is exclusive. ASCII case and punctuation are
    ignored. Similarity is the matched word count divided by the length of the template or span,
    whichever is longer. Templates under eight words require a similarity of 1. Spans from duplicate
    rows are deduplicated; null and empty texts produce none. Only n-gram matches are shuffled,
    never the document text.
    """
    spans = _match_spans(docs, templates, min_similarity)
    return spans.select(
        "document.doc_id", "label", "base", "start", "end", "similarity"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Aggregate the spans from ``find_spans`` into one summary per input row.

    The output has ``doc_id``, ``n_words``, the base span count (``n_base``), their minimum and
    maximum start (``first_word``, ``last_word``), their ``base_labels``, the ``labels`` of all
    spans, and the highest similarity (``score``). Labels are distinct, sorted and comma-separated.

    Texts without spans, including null and empty texts, get no labels, null starts and a score of
    0. Long texts are not truncated. Duplicate rows and rows with a null ID each get their own
    result. Other columns are ignored, and empty input produces empty output.
    """

    def collect_labels(label: Column) -> Column:
        return array_join(array_sort(collect_set(label)), ",")

    base_start = when(col("base"), col("start"))
    by_document = _match_spans(docs, templates, min_similarity).groupBy("document")
    summaries = by_document.agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_labels(when(col("base"), col("label"))).alias("base_labels"),
        collect_labels(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    keyed_docs = docs.select(_document_key(), "doc_id", word_count.alias("n_words"))
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (
        keyed_docs.join(summaries, "document", "left").drop("document").fillna(defaults)
    )
