"""Column expressions and partition sizing helpers shared by the corpus operators."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

# Word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes rows unless both id and text are equal."""
    doc_id = col("doc_id").cast("long")
    key = struct(coalesce(doc_id, lit(0)), xxhash64(doc_id, sanitized_text()))
    # Match the materialized key type. A cast inside a join would hide its partitioning downstream.
    return key.cast("struct<id: long, hash: long>").alias("row_key")


def word_count() -> Column:
    return regexp_count(sanitized_text(), lit(f"[^{WHITESPACE}]+")).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string assigns a row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def partitions_for(spark: SparkSession, total_size: int, partition_size: int) -> int:
    """Return the partition count for a target size, at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(total_size / partition_size),
    )
