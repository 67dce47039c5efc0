"""Tests for language identification: held-out accuracy, false positives and text without letters."""

from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import row_multiset
from wardflow.llm import queries
from wardflow.llm.language_id import train_language_filters


def trained(spark, labelled_texts, **options):
    languages, texts = zip(*labelled_texts)
    return train_language_filters(
        documents(spark, enumerate(texts), lang=languages), **options
    )


def predict_languages(spark, filters, texts) -> list[tuple]:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", filters.identify())
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_identifies_held_out_texts_without_label_leakage(spark, samples, tmp_path):
    docs = (
        pq.read_table(samples / "sf0.01/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    held_out = [crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.index]
    mislabelled_docs = docs.assign(
        lang=docs.lang.mask(held_out, "leaked")
    ).reset_index()
    mislabelled_docs.to_parquet(tmp_path / "documents.parquet")

    predictions = (
        queries.languages(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
    )
    predictions = predictions.loc[docs.index]
    assert (
        predictions.held_out.tolist() == held_out
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == docs.lang)[held_out].mean() >= 0.98


def test_scores_are_corrected_for_filter_false_positive_rate(spark, small_pieces):
    unknown_text = " ".join(
        "".join(Random(n).choices("абвгдежзиклмн", k=7)) for n in range(300)
    )
    corpus = [("crowded", generate_text(n, 60)) for n in range(12)] + [
        ("sparse", "αβγ δεζ")
    ]
    filters = trained(spark, corpus, slot_bits=14)
    assert filters.false_positive_rates[0] > 0.2 > 100 * filters.false_positive_rates[1]

    known_pred, unknown_pred, mixed_pred = predict_languages(
        spark,
        filters,
        [generate_text(0, 60), unknown_text, unknown_text + " αβγ" * 200],
    )
    assert known_pred == ("crowded", pytest.approx(1))
    assert unknown_pred[1] < 0.1
    # The Greek word has 13 n-grams and each Cyrillic word has 33.
    assert mixed_pred == (
        "sparse",
        pytest.approx(200 * 13 / (200 * 13 + 300 * 33), abs=0.001),
    )


def test_supports_more_than_64_languages(spark):
    corpus = [
        (f"l{n:02}", "".join(chr(0x4E00 + 5 * n + k) for k in range(5)))
        for n in range(70)
    ]
    filters = trained(spark, corpus, slot_bits=12)
    languages, texts = zip(*corpus)
    assert predict_languages(spark, filters, texts) == [
        (language, 1) for language in languages
    ]


def test_handles_ties_null_labels_and_texts_without_letters(spark):
    filters = trained(
        spark, [("b", "same"), ("a", "same"), (None, "other"), ("c", "123")]
    )
    assert filters.languages == ["a", "b"]
    texts = ["SAME!", "ж", None, "", "12 + 3 ́ 😀"]
    assert predict_languages(spark, filters, texts) == [
        ("a", 1),
        ("a", 0),
        *[("und", 0)] * 3,
    ]
    edge_case_predictions = documents(spark, EDGE_CASE_ROWS).select(
        filters.identify()["lang"]
    )
    assert row_multiset(edge_case_predictions) == Counter(
        und=4, a=len(EDGE_CASE_ROWS) - 4
    )


def test_language_is_undetermined_without_training_data(spark):
    filters = train_language_filters(documents(spark, []))
    assert predict_languages(spark, filters, ["some words"]) == [("und", 0)]
