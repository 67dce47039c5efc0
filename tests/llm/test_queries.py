"""Test that each corpus query returns one row per document on edge-case and empty corpora."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import assert_same_rows, row_multiset, run_reference_sql
from wardflow.llm import queries

QUERIES = [
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.token_export,
    queries.simhash_groups,
    queries.secret_findings,
    queries.languages,
    queries.quality_scores,
    queries.exact_duplicate_groups,
    queries.language_model_scores,
    queries.source_mix,
]

LABELS = [(1, 0), (2, None), (None, 1), (7, 1), (7, 0), (9, 1)]
BENCHMARK_ITEMS = [(None, None), (1, generate_text("shared", 40))]
CORPORA = {
    "odd": (EDGE_CASE_ROWS, LABELS, BENCHMARK_ITEMS),
    "only_null": ([(1, None)], LABELS, BENCHMARK_ITEMS),
    "empty": ([], [], []),
}


@pytest.fixture(scope="module", params=CORPORA)
def corpus(request) -> tuple:
    return CORPORA[request.param]


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory) -> dict:
    """Return a completed future per query. Queries run concurrently to avoid idle cores."""
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), *corpus)

    def run_query(query):
        return query(spark, corpus_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_document(corpus, results, query):
    result = results[query].result()
    assert row_multiset(result, "doc_id") == Counter(doc_id for doc_id, _ in corpus[0])
    assert all(
        name.endswith("_id") or not result[name].null_count
        for name in result.column_names
    )


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.exact_duplicate_groups]
)
def test_query_matches_reference_sql(spark, samples, query):
    sample_dir = samples / "sf0.01"
    expected = run_reference_sql(
        query.__name__, documents=pq.read_table(sample_dir / "documents.parquet")
    )
    assert_same_rows(query(spark, str(sample_dir)), expected)
