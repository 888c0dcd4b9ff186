"""Draw a size-limited sample of labelled texts for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from wattmix.llm.corpus import text_or_empty
from wattmix.sources.scratch import ScratchWorkspace


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and characters to sample from each of the two classes."""

    documents: int = 3000
    characters: int = 30_000_000


@dataclass(frozen=True)
class TrainingExamples:
    """Sampled documents, each weighted by the number of labelled documents it represents."""

    features: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one ``label`` per ``doc_id``, preferring 1 over 0 and ignoring other values."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[Column], Column],
    limits: SampleLimits,
) -> TrainingExamples:
    """Sample whole labelled documents from each class, ordered by a hash of ``doc_id``.

    Features are computed in Spark. Duplicate ids yield one example, using the lexicographically
    greatest text.
    """
    sample_order = [xxhash64("doc_id"), col("doc_id")]
    with ScratchWorkspace(docs.sparkSession, "examples") as workspace:
        labelled = workspace.store(
            clean_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
        )
        class_counts = dict(labelled.groupBy("label").count().collect())
        negatives, positives = (
            labelled.filter(col("label") == label)
            .orderBy(sample_order)
            .limit(limits.documents)
            for label in (0, 1)
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        candidates = texts.join(
            broadcast(negatives.union(positives)), "doc_id"
        ).groupBy("doc_id", "label")
        candidates = workspace.store(candidates.agg(F.max("text").alias("text")))

        lengths = candidates.select(
            "doc_id", "label", length("text").alias("characters")
        )
        running_total = F.sum("characters").over(
            Window.partitionBy("label").orderBy(sample_order)
        )
        lengths = lengths.filter(col("characters") <= limits.characters).withColumn(
            "so_far", running_total
        )
        within_limit = broadcast(lengths.filter(col("so_far") <= limits.characters))
        features = featurize(col("text")).alias("features")
        sample = candidates.join(within_limit, "doc_id", "semi").select(
            "doc_id", "label", features
        )
        table = sample.toArrow().sort_by("doc_id")
    classes = table["label"].to_numpy()
    class_weights = [
        class_counts.get(label, 0) / max(np.sum(classes == label), 1)
        for label in (0, 1)
    ]
    return TrainingExamples(
        table["features"].combine_chunks(), classes, np.take(class_weights, classes)
    )
