"""Small synthetic corpora for tests."""

import re
from hashlib import sha256
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Column names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = (
    "start key row row_key fingerprint group copy pattern rank size stops draws score label"
    " content range run training token count held_out metadata matches holder a.b `"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_text(seed: object, num_words: int) -> str:
    """Generate random words mixed with stop words. Texts from different seeds share no passages."""
    rng = Random(str(seed))

    def random_word() -> str:
        rare_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(["the", "of", "and", *[rare_word] * 6])

    return " ".join(random_word() for _ in range(num_words))


# (doc_id, text) pairs covering the edge cases that operators must handle.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "no\xa0break here\x1c\x00 ÉÀ é 😀 中文字 ΟΔΟΣ <|endoftext|> it's"),
    (6, f"  {generate_text('shared', 40)}\r\n"),
    (7, generate_text("shared", 40)),
    (7, generate_text("shared", 40)),
    (8, generate_text("one of two", 30)),
    (8, generate_text("other of two", 25)),
    (9, generate_text("long", 30_000)),
    (10, "x" * 20_000),
    (None, generate_text("shared", 40)),
    (None, generate_text("nameless", 30)),
    (None, None),
    (-(2**63), "least id"),
    (2**63 - 1, "greatest id"),
]


def make_document_table(rows, **columns) -> pa.Table:
    """Build a documents table from (doc_id, text) pairs, with nulls and ``COLLIDING_COLUMNS``."""
    rows = list(rows)
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([text and "en" for _, text in rows], pa.string()),
        "source": pa.array(
            [["web", None][(doc_id or 0) % 2] for doc_id, _ in rows], pa.string()
        ),
        "n_chars": pa.array(
            [len(text) if text else None for _, text in rows], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(
        COLLIDING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return pa.table({**base_columns, **extra_columns, **columns})


def documents(spark, rows, **columns) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows, **columns)).coalesce(3)


def write_corpus(corpus_dir: Path, rows, labels=(), benchmark=()) -> str:
    """Write a corpus directory from (doc_id, text), (doc_id, quality) and (item_id, text) pairs."""

    def make_table(records, **schema) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )

    tables = {
        "documents": make_document_table(rows),
        "labels": make_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": make_table(benchmark, item_id=pa.int64(), text=pa.string()),
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
