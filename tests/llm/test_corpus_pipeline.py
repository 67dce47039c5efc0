"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, split_words, write_corpus
from tests.support import row_multiset, settings, shared_folder_conf
from wardflow.llm.recipe import table
from wardflow.llm.token_shards import read_token_shards
from wardflow.storage.scratch import materialize

HIGH_QUALITY_DOCS = [(100 + n, generate_text(n, 60 + n)) for n in range(80)]
# Synthetic text that is deliberately corrupted.
LOW_QUALITY_DOCS = [
    (200 + n, generate_text(-n, 80).upper().replace(" ", "!! ")) for n in range(1, 31)
]
BENCHMARK_ITEM = generate_text("item", 30)
DUPLICATE_DOCS = [
    (300, HIGH_QUALITY_DOCS[0][1]),
    (301, HIGH_QUALITY_DOCS[1][1].capitalize().replace(" ", "  ", 3)),
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text('before', 30)} {BENCHMARK_ITEM} {generate_text('after', 30)}",
    )
]
LABELS = [
    (doc_id, int(doc_id < 200))
    for doc_id, _ in HIGH_QUALITY_DOCS[:60] + LOW_QUALITY_DOCS[:20]
]


def collect_docs_by_stage(spark, corpus_dir) -> list[Counter]:
    """Collect (doc_id, text) counts for the input and after each stage that returns documents."""
    docs = table(spark, corpus_dir, "documents")
    docs_by_stage = [row_multiset(docs, "doc_id", "text")]
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        docs_by_stage.append(row_multiset(docs, "doc_id", "text"))
    return docs_by_stage


def test_drops_expected_documents_at_each_stage_and_writes_mix(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        LABELS,
        [(1, BENCHMARK_ITEM)],
    )
    *filtered, mixed = collect_docs_by_stage(spark, corpus_dir)
    dropped = [before - after for before, after in pairwise(filtered)]
    assert dropped == [
        Counter(LOW_QUALITY_DOCS),
        Counter(DUPLICATE_DOCS),
        Counter(CONTAMINATED_DOCS),
    ]

    def count_words(rows: Counter) -> int:
        return sum(len(split_words(text)) for _, text in rows.elements())

    assert mixed <= Counter(2 * HIGH_QUALITY_DOCS)
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(Counter(HIGH_QUALITY_DOCS)), abs=140
    )

    shards_dir = str(tmp_path / "shards")
    scratch_dir = tmp_path / "scratch"
    with settings(spark, shared_folder_conf(str(scratch_dir))):
        written_ids = row_multiset(
            corpus_pipeline.run(spark, corpus_dir, shards_dir), "doc_id"
        )
    assert written_ids == Counter(doc_id for doc_id, _ in mixed.elements())
    assert written_ids == row_multiset(read_token_shards(spark, shards_dir), "doc_id")
    assert len(list(scratch_dir.iterdir())) <= 1


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(
        tmp_path,
        HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        LABELS,
        [(1, BENCHMARK_ITEM)],
    )
    stages = {name: Mock(wraps=stage) for name, stage in corpus_pipeline.STAGES}
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
    stages_dir = str(tmp_path / "stages")

    stages["source_mixing"].side_effect = OSError("stopped")
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run(spark, corpus_dir, stages_dir=stages_dir)
    stages["source_mixing"].side_effect = None
    resumed = row_multiset(
        corpus_pipeline.run(spark, corpus_dir, stages_dir=stages_dir)
    )
    assert [stage.call_count for stage in stages.values()] == [1, 1, 1, 2, 1]
    assert resumed == row_multiset(corpus_pipeline.run(spark, corpus_dir))

    (other_corpus_dir := tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError, match="another corpus"):
        corpus_pipeline.run(
            spark,
            write_corpus(other_corpus_dir, HIGH_QUALITY_DOCS),
            stages_dir=stages_dir,
        )


def test_stages_handle_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, EDGE_CASE_ROWS, benchmark=[(1, generate_text("shared", 40))]
    )
    assert [
        sum(row_counts.values())
        for row_counts in collect_docs_by_stage(spark, corpus_dir)[:-1]
    ] == [17, 17, 11, 10]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
