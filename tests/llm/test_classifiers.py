"""Test the quality and toxicity classifiers on held-out labels. Toxic terms are made-up words."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, when

from tests.conftest import sample_dir
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, table
from wattmix.llm import quality, queries, text_cnn, toxicity
from wattmix.llm.corpus import in_fold, read_documents, read_labels
from wattmix.llm.training import SampleLimits, sample_examples


def make_labels_df(spark, rows):
    return table(spark, "doc_id bigint, label int", list(rows))


@pytest.fixture(scope="module")
def insults(spark):
    rows = [
        (
            n,
            generate_text(n, 30)
            + " Zorkwit!" * (n % 4 == 0)
            + f" {generate_text(-n, 9)}",
        )
        for n in range(200)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    return toxicity.fit_toxicity(documents(spark, rows), labels)


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_f1"),
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_holdout_f1_meets_minimum(spark, query, label, rare, least_f1):
    data_dir = sample_dir("sf0.1")
    scored_df = query(spark, data_dir).join(
        read_labels(spark, data_dir, label), "doc_id", "left"
    )
    scored_pdf = scored_df.toPandas()
    assert (
        len(scored_pdf) == read_documents(spark, data_dir).count()
        and scored_pdf.score.between(0, 1).all()
    )
    holdout_pdf = scored_pdf[scored_pdf.held_out].dropna()
    y_pred = holdout_pdf.predicted == rare
    y_true = holdout_pdf.label == rare
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


@pytest.mark.parametrize(
    ("query", "holdout"),
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT),
    ],
    ids=["quality", "toxicity"],
)
def test_scores_are_independent_of_holdout_labels_language_and_source(
    spark, small_dir, tmp_path, query, holdout
):
    flipped_labels = {
        name: when(in_fold(*holdout), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumns(
        flipped_labels
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_documents(spark, small_dir).withColumns(
        {"lang": lit("x"), "source": lit("y")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    data_dirs = (small_dir, str(tmp_path))
    before, after = (
        query(spark, data_dir).orderBy("doc_id").toPandas() for data_dir in data_dirs
    )
    assert np.allclose(before.score, after.score, atol=1e-5)


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [(n, "x" * (10 if n < 90 else 100)) for n in [*range(100), 95, 95]]
    )
    labels = [(n, int(n >= 90)) for n in range(100)] + [
        (None, 1),
        (5, None),
        (6, 9),
        (500, 1),
    ]
    examples = sample_examples(
        docs, make_labels_df(spark, labels), length, SampleLimits(30, 500)
    )
    assert np.bincount(examples.labels).tolist() == [30, 5]
    assert np.bincount(examples.labels, examples.weights).tolist() == [90, 10]


def test_batched_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    texts = pa.array([generate_text(n, 20) for n in range(600)])
    basis = rng.standard_normal((quality.term_vectors(texts).shape[1], 8))
    vectors = rng.standard_normal((50, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = rng.integers(0, 2, 50)
    weights = rng.uniform(1, 3, 50)
    expected = []
    for latent in quality.term_vectors(texts) @ basis:
        cosines = vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[:5]
        expected.append(
            np.average(labels[nearest], weights=(cosines**8 * weights)[nearest])
        )
    model = quality.QualityModel(basis, vectors, labels, weights, neighbours=5)
    assert np.allclose(model.score(texts), expected)


def test_quality_scores_edge_case_rows_with_and_without_labels(spark, odd_docs):
    for labels, score in [([(1, 1), (12, 1), (5, 1)], 1.0), ([], 0.5)]:
        model = quality.fit_quality(odd_docs, make_labels_df(spark, labels))
        expected = [
            (row[0], score * bool((row[1] or "").strip())) for row in EDGE_CASE_ROWS
        ]
        assert_rows(
            quality.score_quality(odd_docs, model).select("doc_id", "score"), expected
        )


def test_log_loss_gradients_match_finite_differences():
    text = pa.array(["one two three four five six seven"])
    rng = np.random.default_rng(0)
    words, embedding_indices = text_cnn.hash_words(text)
    network = text_cnn.train(
        [embedding_indices[words.codes]], np.array([0]), epochs=1, seed=0
    )
    network.embeddings[embedding_indices] = rng.normal(
        0, 0.3, (*embedding_indices.shape, text_cnn.EMBEDDING_DIM)
    )
    params = list(vars(network).values())
    for weights in params[1:]:
        weights[:] = rng.normal(0, 0.3, weights.shape)
    active_rows, (row_grads, *weight_grads) = network.gradients(
        embedding_indices[words.codes], label=1
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, active_rows, row_grads)

    for weights, gradient in zip(params, [embedding_grads, *weight_grads]):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights[max_index] += step
            losses.append(-np.log(network.score(text)[0]))
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_index], rel=0.02
        )


def test_detects_toxic_word_and_variants_anywhere_in_long_text(insults):
    long_text = generate_text(7, 50_000)
    texts = [
        f"{long_text} zorkwit",
        f"ZORKWITS {long_text}",
        f"{long_text},zorkwit;{long_text}",
        long_text,
        "",
    ]
    assert (insults.score(pa.array(texts)) >= 0.5).tolist() == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_edge_case_rows_are_scored_but_not_flagged_toxic(spark, odd_docs, insults):
    flagged_df = toxicity.flag_toxic(
        odd_docs, make_labels_df(spark, [(1, 0), (None, 1)]), insults
    )
    expected = [(row[0], row[2], 0.5, False) for row in EDGE_CASE_ROWS]
    assert_rows(flagged_df.drop("score"), expected)


def test_calibrates_separating_threshold_per_language(spark):
    scores = {
        "high": (0.705, 0.9),
        "low": (0.1, 0.305),
        "plain": (0.1, 0.9),
        None: (0.7, 0.9),
    }
    cases = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 10
    cases += [("rare", 0.7, 0), ("rare", 0.9, 1)]
    rows = [(n, *case) for n, case in enumerate(cases)]
    scored_df = table(
        spark, "doc_id bigint, lang string, score double, label int", rows
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "label")
    )
    assert_rows(thresholds_df, [("high", 0.71), ("low", 0.3), ("plain", 0.5)])
