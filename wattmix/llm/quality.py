"""Text quality scoring with a k-nearest-neighbours (k-NN) classifier in a latent semantic space.

Each text is a bag of hashed features: words, word shapes (``Aa,`` or ``A!!``) and counts of
repeated words and n-grams. A truncated SVD of the training examples' features defines the latent
space. The training vectors are broadcast, and documents are compared with all of them in blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattmix.llm.batches import DictionaryEncodedWords, hash_strings, map_texts
from wattmix.llm.shingles import ShingleSets
from wattmix.llm.training import SampleLimits, sample_examples
from wattmix.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_TERMS = 1024
_SHAPE_TERMS = 512
_REPEAT_TERMS = 2
_NUM_FEATURES = _WORD_TERMS + _SHAPE_TERMS + _REPEAT_TERMS
_WORD_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "9"),
)
_REPEAT_NGRAM_SIZE = 3
_BLOCK_ROWS = 256
# Weight votes by cosine similarity raised to this power, so the closest neighbours dominate.
_SIMILARITY_EXPONENT = 8


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized square roots of term counts. A text with no words gets a zero vector."""
    words = DictionaryEncodedWords.of(pc.ascii_split_whitespace(texts))
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    row_ids = words.owners

    def count_terms(hashes: np.ndarray, n_terms: int) -> np.ndarray:
        indices = (
            row_ids * n_terms
            + (hashes % np.uint64(n_terms)).astype(np.int64)[words.codes]
        )
        return np.bincount(indices, minlength=len(texts) * n_terms).reshape(
            len(texts), n_terms
        )

    is_repeated_word = (np.diff(words.codes) == 0) & (np.diff(row_ids) == 0)
    ngrams = ShingleSets.of(words, word_hashes, _REPEAT_NGRAM_SIZE)
    counts = np.column_stack(
        [
            count_terms(word_hashes, _WORD_TERMS),
            count_terms(shape_hashes, _SHAPE_TERMS),
            np.bincount(row_ids[1:][is_repeated_word], minlength=len(texts)),
            np.maximum(words.counts - (_REPEAT_NGRAM_SIZE - 1) - ngrams.sizes, 0),
        ]
    )
    return _l2_normalize(np.sqrt(counts, dtype=np.float32))


def _fit_latent_basis(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_FEATURES, dimensions + 10), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(vectors.T @ (vectors @ basis)).Q
    rotation = np.linalg.svd(vectors @ basis, full_matrices=False).Vh
    return basis @ rotation[:dimensions].T


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the latent ``basis`` and the examples' unit vectors, labels and weights."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    def _vote(self, block: np.ndarray) -> np.ndarray:
        cosines = block @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        similarities = (
            np.take_along_axis(cosines, nearest, axis=1).astype(float).clip(1e-6, 1)
        )
        votes = similarities**_SIMILARITY_EXPONENT * self.weights[nearest]
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted fraction of each text's nearest neighbours that have label 1."""
        features = term_vectors(texts)
        scores = np.full(len(texts), 0.5)
        if len(self.labels):
            latent = _l2_normalize(features @ self.basis)
            for start in range(0, len(texts), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                scores[block] = self._vote(latent[block])
        return scores * features.any(axis=1)


def _packed_term_vectors(text: Column) -> Column:
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in term_vectors(texts).astype("<f2")], pa.binary()
        )

    return map_texts(pack, text, "binary")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    dimensions: int = 64,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on a sample of the documents whose ``doc_id`` has a ``label`` (1 good, 0 bad).

    ``limits`` caps the sample size and therefore the model size, which is at most 2 MB by default.
    """
    examples = sample_examples(docs, labels, _packed_term_vectors, limits)
    packed = np.frombuffer(b"".join(examples.features.to_pylist()), "<f2")
    features = packed.astype(np.float32).reshape(-1, _NUM_FEATURES)
    basis = _fit_latent_basis(features, dimensions)
    return QualityModel(
        basis,
        _l2_normalize(features @ basis),
        examples.labels,
        examples.weights,
        neighbours,
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    return map_texts(
        lambda texts: pa.array(QualityModel(**model_bc.value).score(texts)),
        col("text"),
        "double",
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` between 0 and 1, computed only from the row's full text.

    Null, empty and blank texts score 0. If the model was fitted without labels, all other texts
    score 0.5. Rows are scored without a shuffle, so duplicate rows are preserved, other columns
    pass through and empty input gives empty output. Ties between equidistant neighbours are broken
    deterministically for a given model.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``min_score``, with all their columns."""
    return docs.filter(_score_column(docs, model) >= min_score)
