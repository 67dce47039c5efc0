"""Document quality scoring with a factorization machine.

Word, structural and metadata features share one low-rank embedding space, so the model can learn
interactions, e.g. that repetition signals low quality in short texts but not in long ones. Spark
extracts features from a bounded sample of labelled documents, the model is fitted on that sample,
and scoring runs in a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    lit,
    row_number,
    xxhash64,
)

from wardflow.llm.arrays import (
    Batches,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
)
from wardflow.llm.corpus import select_id_and_text, sanitized_text
from wardflow.llm.factorization_machine import FactorizationMachine, SparseRows, fit
from wardflow.llm.quality_features import FEATURES, features
from wardflow.llm.text import iter_chunk_slices, iter_text_chunks

_EXAMPLE_SCHEMA = "doc_id long, label int, indices array<int>, values array<float>"


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorization machine and the metadata expressions used to train it."""

    machine: FactorizationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability of label 1 given a row's text and metadata, which may be null.

        Long texts are not truncated, empty texts are scored, and duplicate rows get the same score.
        """
        model = self.machine

        @arrow_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            feature_batches = (
                _extract_features(texts[chunk], metadata[chunk])
                for chunk in iter_chunk_slices(texts)
            )
            return pa.array(
                np.concatenate(
                    [model.probabilities(batch) for batch in feature_batches]
                )
            )

        return quality_score(sanitized_text(), _hashed(self.metadata))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
    rank: int = 8,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    At most ``max_examples`` documents are sampled by a seeded hash of their ids. Each ``metadata``
    expression is a categorical feature, with null as its own category. Null ids and labels are
    skipped. Examples are deduplicated by id, keeping the minimum label. With no training examples,
    every score is 0.5.
    """
    label = col("quality").cast("int").alias("label")
    sample_df = (
        labels.select(col("doc_id").cast("long"), label)
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_examples)
    )
    dedup_window = Window.partitionBy("doc_id").orderBy("indices", "values")
    examples = (
        select_id_and_text(docs, _hashed(metadata).alias("metadata"))
        .join(broadcast(sample_df), "doc_id")
        .mapInArrow(_build_examples, _EXAMPLE_SCHEMA)
        .withColumn("copy", row_number().over(dedup_window))
        .where(col("copy") == 1)
        .toArrow()
        .sort_by("doc_id")
    )
    indices, lengths = from_list_array(examples["indices"].combine_chunks())
    values, _ = from_list_array(examples["values"].combine_chunks())
    feature_rows = SparseRows(indices, values, lengths_to_offsets(lengths))
    model = fit(feature_rows, examples["label"].to_numpy(), FEATURES, rank, seed=seed)
    return QualityClassifier(model, metadata)


def _hashed(metadata: Sequence[Column]) -> Column:
    hashes = [
        xxhash64(lit(i), field.cast("string")) for i, field in enumerate(metadata)
    ]
    return array(*hashes).cast("array<long>")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    return features(texts, metadata.flatten().to_numpy().reshape(len(texts), -1).T)


def _build_examples(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        feature_rows = _extract_features(chunk["text"], chunk["metadata"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "label": chunk["label"],
                "indices": to_list_array(feature_rows.indices, feature_rows.offsets),
                "values": to_list_array(feature_rows.values, feature_rows.offsets),
            }
        )
