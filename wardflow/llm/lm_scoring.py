"""Text likelihood scoring with language models trained on the corpus itself.

The main model is byte-level context-tree weighting, which needs no vocabulary or tuning and works
for any language. A word unigram model with add-one smoothing serves as a baseline.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from wardflow.llm.context_tree import DEPTHS, byte_grams, with_code_lengths
from wardflow.llm.corpus import select_id_and_text
from wardflow.llm.text import Tokens
from wardflow.llm.token_tables import TokenValues, count_tokens, sum_by_document
from wardflow.storage.scratch import materialize


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    max_broadcast_tokens: int = 1_000_000,
) -> DataFrame:
    """Train on rows where ``training`` is true and score all rows, using ASCII-lowercased text.

    Returns ``doc_id``, ``training`` and the metrics of both models. The context-tree model, with
    ``depth`` bytes of context, gives ``score`` (the log10 probability of the text plus its
    end-of-sequence marker, EOS) and ``bits_per_byte`` (counting EOS as one byte). The unigram
    model, whose tokens are the words plus EOS, gives ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability).

    Null or empty texts consist of EOS only. Each row is counted and scored independently, even if
    its id is null or duplicated. With no training rows, each byte costs eight bits.
    ``max_broadcast_tokens`` limits how much of each model is broadcast and does not affect results.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes")
    texts = select_id_and_text(docs, coalesce(training, lit(False)).alias("training"))

    tokenize_ngrams = partial(_lower_case_grams, depth)
    ngrams_df = materialize(
        count_tokens(texts, tokenize_ngrams, "long"), free_shuffles=True
    )
    ngrams_df = materialize(with_code_lengths(ngrams_df, depth), free_shuffles=True)

    words_df = materialize(
        count_tokens(texts, _tokenize_with_eos, "string"), free_shuffles=True
    )
    in_vocab = col("trained") > 0
    train_tokens, vocab_size = words_df.agg(
        zeroifnull(F.sum("trained")), count_if(in_vocab)
    ).first()
    unigram_cols = {
        "n_tokens": lit(1.0),
        "n_known": in_vocab.cast("double"),
        "base_score": log10((col("trained") + 1) / (train_tokens + vocab_size + 1)),
    }

    doc_totals_df = sum_by_document(
        texts.withColumn("n_bytes", octet_length("text").cast("long") + 1),
        {
            "grams": TokenValues(
                tokenize_ngrams, ngrams_df, ["bits"], max_broadcast_tokens
            ),
            # A word uses about four times as much task memory as an n-gram.
            "words": TokenValues(
                _tokenize_with_eos,
                words_df.withColumns(unigram_cols),
                list(unigram_cols),
                max_broadcast_tokens // 4,
            ),
        },
    )
    return doc_totals_df.select(
        "doc_id",
        "training",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _lower_case_grams(depth: int, texts: pa.Array) -> Tokens:
    return byte_grams(depth, pc.ascii_lower(texts))


def _tokenize_with_eos(texts: pa.Array) -> Tokens:
    """Split texts into words and append EOS: the empty string, which cannot collide with a word."""
    words = Tokens.words(pc.ascii_lower(texts))
    return Tokens(
        pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )
