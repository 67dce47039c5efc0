"""Tests that sort-based exact deduplication matches the reference SQL for any range bounds."""

from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_document_table, documents
from tests.support import assert_same_rows, row_multiset, run_reference_sql, settings
from wardflow.llm import exact_dedup
from wardflow.llm.exact_dedup import find_exact_duplicates


def make_skewed_rows() -> list[tuple]:
    """Generate texts with a long common prefix, about half of them in one duplicate group."""
    rng = Random(0)
    suffixes = [rng.choice(["hot", str(rng.randrange(150))]) for _ in range(600)]
    separators = [rng.choice(["", " ", "\r\n", "\x0b\t"]) for _ in suffixes]
    return [
        (100 + n, f"{'é' * 40}{sep}{suffix}")
        for n, (sep, suffix) in enumerate(zip(separators, suffixes))
    ]


@pytest.mark.parametrize("ranges", [1, 2, 23])
def test_matches_reference_sql_on_skewed_and_edge_case_rows(spark, ranges):
    rows = make_skewed_rows() + EDGE_CASE_ROWS
    with settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        actual = find_exact_duplicates(documents(spark, rows)).toArrow()
    assert_same_rows(
        actual,
        run_reference_sql(
            "exact_duplicate_groups", documents=make_document_table(rows)
        ),
    )


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (4, "a  b"),
        (3, "a\n\tb"),
        (2, "a\xa0b"),
        (5, "AB"),
        (6, None),
        (7, " "),
    ]
    actual = find_exact_duplicates(documents(spark, rows))
    assert set(row_multiset(actual, "doc_id", "keep_id", "group_size", "kept")) == {
        (1, 3, 3, False),
        (4, 3, 3, False),
        (3, 3, 3, True),
        (2, 2, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    }


def test_skewed_group_is_balanced_across_ranges_in_one_shuffle(spark, capsys):
    texts = exact_dedup._normalise_texts(
        documents(spark, make_skewed_rows()), " \r\n\x0b\t"
    )
    runs = exact_dedup._number_runs(
        exact_dedup._assign_ranges(texts, exact_dedup._compute_range_bounds(texts, 20))
    )
    runs.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert set(row_multiset(runs, "range").values()) == {30}
