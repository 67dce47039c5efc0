"""Tests comparing generic operators with brute-force results, with and without skew handling."""

from collections import Counter
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tests.support import at, row_multiset, make_df, settings
from wardflow.functions.clock import MINUTE
from wardflow.operators import ordered
from wardflow.operators.calendar import explode_periods
from wardflow.operators.history import as_of_join
from wardflow.operators.joins import semi_join, anti_join, materialized_lookup_join
from wardflow.operators.latest import distinct_with_max, get_latest_by_key
from wardflow.operators.skew import measure_grouping
from wardflow.storage.scratch import materialize

KEYS = ["hot"] * 8 + [None] * 4 + list("abcdefgh")


def nulls_first(value):
    return (value is not None, value)


def random_rows(count=120) -> list[tuple]:
    """Generate rows with a skewed key, a unique position and a value that is often null."""
    rng = Random(0)
    positions = rng.sample(range(count), count)
    return [
        (rng.choice(KEYS), p, rng.choice([None, rng.randrange(99)])) for p in positions
    ]


def group_by_key(rows) -> list[list[tuple]]:
    sorted_rows = sorted(rows, key=lambda row: (nulls_first(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=itemgetter(0))]


@pytest.fixture
def rows(spark):
    return make_df(spark, "key string, place long, value long", random_rows())


def test_get_latest_by_key_returns_whole_row_and_ranks_nulls_lowest(rows):
    expected = [
        max(g, key=lambda row: (nulls_first(row[2]), row[1]))
        for g in group_by_key(random_rows())
    ]
    assert row_multiset(get_latest_by_key(rows, ["key"], ["value"])) == Counter(
        expected
    )


def test_window_functions_work_across_slice_boundaries(rows, at_either_size):
    scanned = ordered.materialize_ordered_groups(rows, ["key"], ["place"]).scan(
        number=ordered.row_number(),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        known=ordered.last_non_null(col("value")),
        record=ordered.preceding_max("value"),
        size=ordered.group_size(),
    )
    expected = Counter()
    for group in group_by_key(random_rows()):
        values = [None, *(value for _, _, value in group), None]
        for n, row in enumerate(group, start=1):
            last_non_null = next((v for v in values[n::-1] if v is not None), None)
            preceding_max = max(values[:n], key=nulls_first)
            expected[
                *row,
                n,
                values[n - 1],
                values[n + 1],
                last_non_null,
                preceding_max,
                len(group),
            ] = 1
    assert row_multiset(scanned.rows()) == expected


def test_scan_skips_empty_slices_after_filter(rows, as_if_large):
    filtered_groups = ordered.materialize_ordered_groups(
        rows, ["key"], ["place"]
    ).where(~col("place").between(9, 110))
    scanned_df = filtered_groups.scan(after=ordered.lead("place")).rows()
    expected = Counter()
    for group in group_by_key(row for row in random_rows() if not 9 <= row[1] <= 110):
        positions = [position for _, position, _ in group]
        expected.update(zip(positions, [*positions[1:], None]))
    assert row_multiset(scanned_df, "place", "after") == expected


def test_skewed_key_is_detected_and_split_even_with_identical_rows(spark):
    key = when(col("id") % 3 > 0, xxhash64("id")).alias("key")
    skewed_df = materialize(
        spark.range(3_000_000, numPartitions=8).select(key, F.hash(key).alias("at"))
    )
    grouping = measure_grouping(skewed_df, ["key"])
    assert len(grouping.heavy_hashes) == 1
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sliced_df = ordered.order_groups(skewed_df, grouping, ["at"]).sliced
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy(*sliced_df.columns).count().collect()
    ]
    assert sum(slice_sizes) == 1_000_000
    assert max(slice_sizes) < 400_000


def test_as_of_join_matches_latest_effective_version(spark, rows, at_either_size):
    versions = [
        (key, time, f"{key}@{time}")
        for key in ("hot", "a", None)
        for time in (10, 11, 70)
    ]
    versions_df = make_df(
        spark, "key string, start long, label string", [*versions, ("hot", None, "?")]
    )
    joined_df = as_of_join(
        rows, versions_df, measure_grouping(rows, ["key"]), "value", "start"
    )

    def get_expected_label(key, time):
        candidates = [
            v
            for v in versions
            if None not in (key, time) and v[0] == key and v[1] <= time
        ]
        return candidates[-1][2] if candidates else None

    assert row_multiset(joined_df) == Counter(
        (*row, get_expected_label(row[0], row[2])) for row in random_rows()
    )


def test_lookup_join_neither_drops_nor_duplicates_rows(spark, rows, at_either_size):
    labels = {"hot": "H", "a": "A"}
    lookup_df = make_df(
        spark, "key string, label string", [*labels.items(), (None, "unmatched")]
    )
    joined_df = materialized_lookup_join(rows.union(rows), lookup_df, ["key"])
    assert row_multiset(joined_df) == {
        (*row, labels.get(row[0])): 2 for row in random_rows()
    }


def test_distinct_with_max_adds_per_key_maximum_to_distinct_rows(rows, at_either_size):
    grouping = measure_grouping(rows, ["key"])
    result_df = distinct_with_max(rows, grouping, ["value"], {"last": col("place")})
    assert row_multiset(result_df) == {
        (k, v, g[-1][1]): 1 for g in group_by_key(random_rows()) for k, _, v in g
    }


def test_semi_and_anti_joins_are_complementary_and_null_safe(
    spark, rows, at_either_size
):
    keys = {None, "a", "absent"}
    keys_df = make_df(spark, "key string", zip(keys))
    matched = row_multiset(semi_join(rows, keys_df), "key")
    unmatched = row_multiset(anti_join(rows, keys_df), "key")
    assert matched + unmatched == row_multiset(rows, "key")
    assert matched.keys() == {None, "a"} and not unmatched.keys() & keys


def test_explode_periods_emits_each_period_once_for_long_intervals(spark):
    intervals = [(at(0.5), at(9000)), (at(5), at(1)), (None, at())]
    intervals_df = make_df(spark, "first timestamp_ntz, last timestamp_ntz", intervals)
    minutes_df = explode_periods(
        intervals_df, col("first"), col("last"), MINUTE, "minute"
    )
    assert row_multiset(minutes_df, "minute") == Counter(at(n) for n in range(9001))
