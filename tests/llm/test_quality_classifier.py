"""Tests for factorisation machine correctness and quality classifier accuracy on held-out data."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset, make_df
from wardflow.llm import quality_classifier, queries
from wardflow.llm.factorization_machine import FactorizationMachine, SparseRows, fit
from wardflow.llm.quality_classifier import train_quality_classifier
from wardflow.llm.quality_features import features

ROWS = SparseRows(
    np.array([0, 2, 3, 1, 2]), np.array([1, -0.5, 2, 1, 3]), np.array([0, 3, 3, 5])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.4, (4, 4))


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_linear_time_score_matches_pairwise_sum():
    def compute_logit(row: SparseRows) -> float:
        terms = PARAMETERS[row.indices] * row.values[:, None]
        return (
            0.3
            + terms[:, 0].sum()
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )

    logits = np.array(
        [compute_logit(ROWS.take(np.array([index]))) for index in range(3)]
    )
    actual = FactorizationMachine(0.3, PARAMETERS).probabilities(ROWS)
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_log_loss_gradient_matches_finite_differences():
    y_true = np.array([1, 0, 0])

    def log_loss(parameters):
        probabilities = FactorizationMachine(0, parameters).probabilities(ROWS)
        return -np.log(np.where(y_true, probabilities, 1 - probabilities)).sum()

    deltas = 1e-6 * np.eye(16).reshape(16, 4, 4)
    numerical_gradient = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-6
        for delta in deltas
    ]
    _, gradient = FactorizationMachine(0, PARAMETERS).gradient(ROWS, y_true)
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_xor_interaction():
    a, b = np.random.default_rng(0).integers(0, 2, (2, 400))
    rows = SparseRows(
        np.column_stack([a, 2 + b]).ravel(), np.ones(800), np.arange(0, 801, 2)
    )
    assert ((fit(rows, a ^ b, features=4).probabilities(rows) > 0.5) == a ^ b).all()


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    batch_features = features(texts, [])
    for index in range(len(texts)):
        unbatched = features(texts[index : index + 1], [])
        batched = batch_features.take(np.array([index]))
        assert unbatched.indices.tolist() == batched.indices.tolist()
        assert unbatched.values.tolist() == batched.values.tolist()


def test_classifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    true_labels = pq.read_table(samples / "sf0.01/labels.parquet").to_pandas()
    held_out = np.array(
        [crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels.doc_id]
    )
    true_labels.assign(quality=true_labels.quality ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.01/documents.parquet")

    scores = queries.quality_scores(spark, str(tmp_path)).toArrow().to_pandas()
    labelled_scores = true_labels.merge(scores, on="doc_id")
    assert (
        scores.score.between(0, 1).all()
        and labelled_scores.held_out.tolist() == held_out.tolist()
    )
    is_correct = (labelled_scores.predicted == labelled_scores.quality)[held_out]
    assert is_correct.groupby(labelled_scores.quality).mean().min() >= 0.9


def test_learns_from_metadata_and_caps_training_sample_size(spark, monkeypatch):
    sample_sizes = []

    def fit_spy(rows, y_true, *args, **kwargs):
        sample_sizes.append(len(y_true))
        return fit(rows, y_true, *args, **kwargs)

    monkeypatch.setattr(quality_classifier, "fit", fit_spy)
    docs = documents(spark, [(n, generate_text("same", 30)) for n in range(200)] * 2)
    labels_df = labels(spark, [(n, n % 2) for n in range(1000)])
    classifier = train_quality_classifier(
        docs, labels_df, [col("source")], max_examples=50
    )
    predictions = row_multiset(
        docs.select("source", (classifier.score() > 0.5).alias("good"))
    )
    assert sample_sizes == [50] and predictions == {
        ("web", False): 200,
        (None, True): 200,
    }


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    classifier = train_quality_classifier(
        docs, labels(spark, [(1, None), (None, 1), (99, 0)])
    )
    assert row_multiset(docs.select(classifier.score())) == {0.5: len(EDGE_CASE_ROWS)}
