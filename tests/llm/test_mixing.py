"""Tests for source mixing: target allocation, min-cost flow optimality and document sampling."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support import row_multiset, make_df
from wardflow.llm import queries
from wardflow.llm.flow import (
    STEPS_PER_EPOCH,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from wardflow.llm.mixing import Mixer


def test_redistributes_allocation_above_cap():
    caps = {"a": 10, "b": 55, None: 1000, "unwanted": 50}
    weights = {"a": 3, "b": 2, None: 1}
    assert allocate_capped_shares(120, weights, caps) == {
        "a": 10,
        "b": 55,
        None: 55,
        "unwanted": 0,
    }
    assert allocate_capped_shares(9999, weights, caps) == {**caps, "unwanted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    sizes = {pattern: rng.choice([0, 4, 4, 8]) for pattern in patterns}
    quotas = {source: rng.randrange(7) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def compute_objective(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if outflow - Counter(sizes) or inflow - Counter(quotas):
            return -1, 0
        unit_costs = (
            word_index * STEPS_PER_EPOCH // sizes[p]
            for p in outflow
            for word_index in range(outflow[p])
        )
        return sum(amounts), -sum(unit_costs)

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=1)
    optimum = max(
        map(
            compute_objective,
            product(*(range(min(quotas[s], sizes[p]) + 1) for p, s in arcs)),
        )
    )
    assert (
        compute_objective([flows[pattern][source] for pattern, source in arcs])
        == optimum
    )


def test_assigns_multi_source_documents_to_minimise_repeats(spark):
    memberships = [
        ["web"],
        ["web"],
        ["web", "books"],
        ["books", "web", "web"],
        [None],
        [],
        None,
    ]
    rows = [(n, memberships[n % 7], 1 + n % 10) for n in range(700)]

    def collect_draws(rows, seed):
        docs = make_df(spark, "doc_id long, tags array<string>, words long", rows)
        mixer = Mixer(docs, col("tags"), col("words"), seed)
        mix = mixer.plan({"web": 1, "books": 1, None: 1}, total=3000)
        return row_multiset(mixer.decisions(mix), "doc_id", "size", "draws")

    draws = collect_draws(rows, seed=0)
    sampled_words = Counter()
    for doc_id, size, sources in draws:
        assert set(sources) <= set(memberships[doc_id % 7] or ())
        assert len(sources) <= (2 if None in sources else 1)
        for source in sources:
            sampled_words[source] += size
    assert sampled_words == pytest.approx(
        {"web": 1000, "books": 1000, None: 1000}, abs=10
    )
    assert draws == collect_draws(rows[::-1], seed=0) != collect_draws(rows, seed=1)


def test_sampling_preserves_text_and_columns_of_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixer = Mixer(docs)
    sampled = mixer.draw(mixer.plan({"web": 1, None: 1}, total=10**9)).toArrow()
    assert sampled.column_names == docs.columns
    non_blank_rows = [
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if split_words(text)
    ]
    assert row_multiset(sampled, "doc_id", "text") == Counter(2 * non_blank_rows)


@pytest.mark.parametrize("doc_id", [None, 2])
def test_source_meets_target_with_duplicate_ids(spark, doc_id):
    mixer = Mixer(documents(spark, [(doc_id, f"document {n}") for n in range(200)]))
    sampled = row_multiset(mixer.draw(mixer.plan({"web": 1}, total=120)), "text")
    assert len(sampled) == sampled.total() == 60


@pytest.mark.parametrize(("doc_id", "total"), [(None, 240), (2, 840)])
def test_source_meets_target_with_mostly_duplicate_rows(spark, doc_id, total):
    rows = [(doc_id, "the same")] * 280 + [
        (4 + 2 * n, f"document {n}") for n in range(20)
    ]

    def collect_sample(num_partitions: int) -> Counter:
        mixer = Mixer(documents(spark, rows).repartition(num_partitions))
        mix = mixer.plan({"web": 1}, total)
        assert (
            mixer.decisions(mix).agg(F.sum(col("size") * F.size("draws"))).first()[0]
            == total
        )
        return row_multiset(mixer.draw(mix).toArrow(), "doc_id", "text")

    single_partition_sample = collect_sample(1)
    assert 2 * single_partition_sample.total() == total
    assert collect_sample(5) == single_partition_sample


def test_rejects_too_many_patterns(spark):
    with pytest.raises(ValueError, match="patterns"):
        Mixer(documents(spark, EDGE_CASE_ROWS), max_patterns=1)


def test_recipe_assigns_weights_in_source_name_order(spark, tmp_path):
    doc_counts = {"Z": 5, "a": 40, "é": 40, None: 35}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = documents(spark, [(n, "ten words " * 5) for n in range(120)], source=sources)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    sampled_words = Counter()
    for row in queries.source_mix(spark, str(tmp_path)).collect():
        assert row.size == 10 and row.taken in (0, 10, 20)
        sampled_words[
            sources[row.doc_id], row.source_size, round(row.target, 2)
        ] += row.taken
    assert sampled_words == {
        ("Z", 50, 100): 100,
        ("a", 400, 333.33): 330,
        ("é", 400, 666.67): 670,
        (None, 350, 700): 700,
    }
