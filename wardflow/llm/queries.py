"""Named queries that each run one operator on a corpus folder and return one row per document."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from wardflow.llm import recipe
from wardflow.llm.corpus import WHITESPACE, in_fold
from wardflow.llm.decontamination import find_benchmark_matches, contamination_report
from wardflow.llm.exact_dedup import find_exact_duplicates
from wardflow.llm.language_id import train_language_filters
from wardflow.llm.lm_scoring import score_texts
from wardflow.llm.mixing import Mixer
from wardflow.llm.recipe import table
from wardflow.llm.secret_scan import find_secrets, secrets_by_document
from wardflow.llm.simhash_dedup import find_near_duplicates
from wardflow.llm.substring_dedup import remove_duplicate_substrings


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in duplicate 20-word spans and hash the remaining words, joined by spaces."""
    deduped_df = remove_duplicate_substrings(
        table(spark, data_dir, "documents"), window=20
    )
    # Match only whitespace that is not already a single space, to minimize replacements.
    whitespace_pattern = f"[{WHITESPACE}]{{2,}}|[{WHITESPACE.replace(' ', '')}]"
    normalized_text = trim(regexp_replace("text", whitespace_pattern, " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near match of a benchmark item."""
    docs = table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_benchmark_matches(docs, table(spark, data_dir, "benchmark"))
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all texts as token shards and read back each document's offset, length and checksum."""
    return recipe.export_tokens(table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    docs = table(spark, data_dir, "documents")
    groups_df = find_near_duplicates(
        docs, recipe.SIMHASH_SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secrets by kind and verdict per document, treated as a repository owned by its source.

    ``spans`` lists all findings as ``kind:start:end``; ``base_sha256`` hashes the base-rule spans.
    """

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    docs = table(spark, data_dir, "documents")
    return secrets_by_document(docs, find_secrets(docs)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(format_spans(F.filter("findings", lambda f: f["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "copied", "placeholder")
        ),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = table(spark, data_dir, "documents")
    is_holdout = in_fold(3, 1)
    filters = train_language_filters(docs.where(~is_holdout))
    predictions_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), filters.identify().alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the pipeline's threshold."""
    scored_df = table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.is_quality_holdout().alias("held_out"),
        recipe.quality_classifier(spark, data_dir).score().alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the document to keep in each group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood, holding out one of seven folds from training."""
    scores_df = score_texts(
        table(spark, data_dir, "documents"), training=~in_fold(7, 2)
    )
    return scores_df.select(
        "doc_id", (~col("training")).alias("held_out"), *scores_df.columns[2:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    mixer = Mixer(table(spark, data_dir, "documents"))
    plan = recipe.plan_mix(mixer)
    source_stats = pa.table(
        {
            "pattern": pa.array(
                [[source] for source in plan.targets], pa.list_(pa.string())
            ),
            "source_size": pa.array(
                map(mixer.source_sizes.get, plan.targets), pa.int64()
            ),
            "target": pa.array(plan.targets.values(), pa.float64()),
        }
    )
    decisions_df = mixer.decisions(plan).join(
        broadcast(spark.createDataFrame(source_stats)), "pattern"
    )
    sampled_size = col("size") * size("draws")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_size.alias("taken")
    )
