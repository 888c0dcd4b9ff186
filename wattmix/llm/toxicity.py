"""Score toxicity with a text CNN and flag documents using per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from wattmix.llm import text_cnn
from wattmix.llm.batches import to_list_array, map_texts
from wattmix.llm.skew import join_lookup
from wattmix.llm.text_cnn import EMBEDDINGS_PER_WORD, TextCNN, hash_words
from wattmix.llm.training import SampleLimits, clean_labels, sample_examples
from wattmix.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def _embedding_indices(text: Column) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        words, indices = hash_words(texts)
        return to_list_array(
            indices[words.codes].ravel(), words.offsets * EMBEDDINGS_PER_WORD
        )

    return map_texts(hash_batch, text, "array<int>")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    epochs: int = 4,
    seed: int = 0,
) -> TextCNN:
    """Train on a sample of the documents whose ``doc_id`` has a ``label`` (1 toxic, 0 non-toxic).

    ``limits`` caps the sample size. The model takes 32 MB regardless of corpus size.
    """
    examples = sample_examples(docs, labels, _embedding_indices, limits)
    texts = [
        np.asarray(indices.values).reshape(-1, EMBEDDINGS_PER_WORD)
        for indices in examples.features
    ]
    return text_cnn.train(texts, examples.labels, epochs, seed)


def score_toxicity(docs: DataFrame, model: TextCNN) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed solely from each row's full text.

    One toxic passage is enough for a high score, regardless of text length. Null and empty texts
    get the low score of a padding-only input. Scoring is row-wise with no shuffle, so duplicate
    rows and other columns are preserved, and empty input yields no rows.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(vars(model))
    score = map_texts(
        lambda texts: pa.array(TextCNN(**broadcast_weights.value).score(texts)),
        col("text"),
        "double",
    )
    return docs.withColumn("score", score)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_per_class: int = 10
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that maximizes F1 over all its labelled documents.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to 0.5. Null languages
    and languages with fewer than ``min_per_class`` documents in either class are omitted.
    """
    labelled = (
        scored.select("doc_id", "lang", "score")
        .dropna()
        .join(clean_labels(labels), "doc_id")
    )
    histogram = labelled.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(F.sum("label").alias("toxic"), count("*").alias("rows"))
    is_flagged = col("step") >= col("cut")
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    confusion_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(when(is_flagged, col("toxic")).otherwise(0)).alias("caught"),
        F.sum(when(is_flagged, col("rows")).otherwise(0)).alias("flagged"),
        F.sum("toxic").alias("toxic"),
        F.sum("rows").alias("rows"),
    )
    has_enough_labels = least("toxic", col("rows") - col("toxic")) >= min_per_class
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    sort_key = struct(
        f1, -F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "cut"
    )
    best_threshold = max_by("cut", sort_key) / _THRESHOLD_STEPS
    return (
        confusion_counts.filter(has_enough_labels)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def flag_toxic(docs: DataFrame, labels: DataFrame, model: TextCNN) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each row.

    Scores come from ``score_toxicity``. The language only determines the threshold, which is
    calibrated on ``labels`` and defaults to 0.5 for uncalibrated languages.
    """
    scored = score_toxicity(docs, model).select("doc_id", "lang", "score")
    scored = materialize(scored, "toxicity-scores")
    thresholds = materialize(calibrate_thresholds(scored, labels), "thresholds")
    joined = join_lookup(scored, thresholds, "lang", spread_by="doc_id", how="left")
    joined = joined.fillna({"threshold": DEFAULT_THRESHOLD})
    is_flagged = col("score") >= col("threshold")
    return joined.select(*scored.columns, "threshold", is_flagged.alias("flagged"))
