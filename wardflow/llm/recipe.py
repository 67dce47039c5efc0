"""Production settings for the corpus operators, shared by the named queries and the pipeline.

A corpus folder holds three Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``benchmark`` (item_id, text).
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, floor, least, length, log2

from wardflow.llm.corpus import in_fold, sanitized_text
from wardflow.llm.mixing import MixPlan, Mixer, source_order
from wardflow.llm.quality_classifier import QualityClassifier, train_quality_classifier
from wardflow.llm.token_shards import read_token_shards, write_token_shards
from wardflow.storage.scratch import create_scratch_folder

MIN_QUALITY = 0.3
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2

# Weights cycle over the sources in name order. The mix size is a multiple of the corpus size.
_SOURCE_WEIGHTS = (3, 1, 2)
_MIX_SIZE = 1.5
_MAX_EPOCHS = 2

_TOKENIZER = "word_bpe_49k.json"
_END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of ids held out from quality classifier training."""
    return in_fold(5, 0)


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the labels in ``data_dir``.

    Language and source are excluded from the features to avoid bias. The only metadata feature is
    the log2 bucket of the declared length, capped at the actual text length.
    """
    labels = table(spark, data_dir, "labels").where(~is_quality_holdout())
    length_bucket = floor(log2(least("n_chars", length(sanitized_text()))))
    return train_quality_classifier(
        table(spark, data_dir, "documents"), labels, [length_bucket]
    )


def plan_mix(mixer: Mixer) -> MixPlan:
    weights = dict(
        zip(sorted(mixer.source_sizes, key=source_order), cycle(_SOURCE_WEIGHTS))
    )
    return mixer.plan(weights, _MIX_SIZE * mixer.total_size, _MAX_EPOCHS)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and return a manifest with the CRC-32 of each document's token ids.

    ``output_dir`` defaults to a scratch folder that is deleted when the application exits.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    shard_dir = output_dir or create_scratch_folder(spark, "tokens").path
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER
    )
    write_token_shards(docs, shard_dir, tokenizer_path, _END_ID, by_word=True)
    tokens_df = read_token_shards(spark, shard_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
