"""Test the context tree weighting and unigram language models against reference implementations."""

from collections import Counter
from fractions import Fraction
from functools import cache
from math import factorial, log10, prod
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document_table,
    documents,
    split_words,
)
from tests.support import row_multiset, run_reference_sql
from wardflow.llm.lm_scoring import score_texts


def decisions(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context, bit) per bit. Context is most recent byte first."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[position - depth : position][::-1], bits[
                bit_index
            ]


@cache
def weighted(seen: tuple[tuple[bytes, str], ...]) -> Fraction:
    """Return the exact weighted probability of the bits observed at a context tree node."""
    kt_factors = (
        2 * k + 1 for n in Counter(bit for _, bit in seen).values() for k in range(n)
    )
    kt_estimate = Fraction(prod(kt_factors), 2 ** len(seen) * factorial(len(seen)))
    if not seen or not seen[0][0]:
        return kt_estimate
    child_probabilities = (
        weighted(
            tuple((context[1:], bit) for context, bit in seen if context[0] == byte)
        )
        for byte in {context[0] for context, _ in seen}
    )
    return (kt_estimate + prod(child_probabilities)) / 2


def compute_reference_code_length(
    training_texts: list, text: str | None, depth: int
) -> float:
    """Return the sum of the log10 probabilities of the bits in ``text``.

    A bit's probability is the ratio of its root's weighted probability with and without that bit.
    """
    trees = {}
    for prefix, context, bit in (
        d for training_text in training_texts for d in decisions(training_text, depth)
    ):
        trees[prefix] = (*trees.get(prefix, ()), (context, bit))
    return sum(
        log10(
            weighted((*trees.get(prefix, ()), (context, bit)))
            / weighted(trees.get(prefix, ()))
        )
        for prefix, context, bit in decisions(text, depth)
    )


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 0), (3, 10**6), (4, 20)])
def test_scores_match_reference_implementations(spark, small_pieces, depth, broadcast):
    rng = Random(depth)
    texts = [None, "", "É zz\x00"]
    texts += [
        " ".join(rng.choices(["ab", "Abc", "cab", "é\n"], k=n % 9)) for n in range(27)
    ]
    training_mask = [None, *(n % 4 != 2 for n in range(1, len(texts)))]
    docs = make_document_table(enumerate(texts), training=training_mask)
    scores = score_texts(spark.createDataFrame(docs), col("training"), depth, broadcast)
    actual = scores.toArrow().sort_by("doc_id")

    training_texts = [
        text for text, is_training in zip(texts, training_mask) if is_training
    ]
    expected = [
        compute_reference_code_length(training_texts, text, depth) for text in texts
    ]
    assert actual["score"].to_pylist() == pytest.approx(expected, rel=1e-9)
    unigram_scores = run_reference_sql("unigram_scores", documents=docs).sort_by(
        "doc_id"
    )
    for name in unigram_scores.column_names:
        assert actual[name].to_pylist() == pytest.approx(
            unigram_scores[name].to_pylist(), rel=1e-12
        )


def test_held_out_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, samples):
    texts = pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist()
    held_out = texts[:20]
    shuffled = ["".join(Random(0).sample(text, len(text))) for text in held_out]
    rows = enumerate(
        [*held_out, *shuffled, *(text for text in texts if text not in held_out)]
    )
    scores = score_texts(documents(spark, rows), col("doc_id") >= 40)
    bits_per_byte = scores.toArrow().sort_by("doc_id")["bits_per_byte"].to_numpy()
    assert (
        bits_per_byte[:20].mean() < 3.2
        and (bits_per_byte[20:40] > bits_per_byte[:20] + 1).all()
    )


def test_untrained_models_score_edge_case_rows_by_length(spark):
    scores = score_texts(
        documents(spark, EDGE_CASE_ROWS), lit(False), max_broadcast_tokens=1000
    )
    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "bits_per_byte",
    )
    assert row_multiset(scores, *columns) == Counter(
        (doc_id, len(split_words(text)) + 1, 0, 0, 0.0, 8.0)
        for doc_id, text in EDGE_CASE_ROWS
    )
