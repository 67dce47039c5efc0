"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import awkward
from tests.support import row_multiset, run_reference_sql, read_snapshot, write_snapshot
from wardflow.quality.queries import approx_hot_keys
from wardflow.reports.queries import approx_distinct_patients, approx_wait_percentiles


@pytest.fixture(scope="module", params=["sample", "awkward"])
def snapshot(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), raw_ed_events=awkward.deliveries(10)
    )


def test_distinct_counts_are_within_five_percent(spark, snapshot):
    events_by_period = defaultdict(list)
    for row in run_reference_sql("stage_events", **read_snapshot(snapshot)).to_pylist():
        if None not in (row["source_system"], row["event_ts"]):
            day = row["event_ts"].date()
            for period in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ):
                events_by_period[row["source_system"], *period].append(row)

    estimates = row_multiset(approx_distinct_patients(spark, snapshot))
    assert Counter(row[:3] for row in estimates.elements()) == dict.fromkeys(
        events_by_period, 1
    )
    for *period, event_count, patient_count, attendance_count in estimates:
        events = events_by_period[*period]
        assert event_count == len(events)
        for estimate, column in (
            (patient_count, "patient_key"),
            (attendance_count, "attendance_id"),
        ):
            exact_count = len({row[column] for row in events} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, snapshot):
    values_by_group = defaultdict(list)
    for row in run_reference_sql(
        "attendance_outcomes", **read_snapshot(snapshot)
    ).to_pylist():
        for measure in ("triage", "review", "stay"):
            site = row["source_system"]
            minutes = row[f"{measure}_mins"]
            if None not in (site, minutes) and minutes >= 0:
                values_by_group[site, measure].append(minutes)
                values_by_group[None, measure].append(minutes)

    estimates = row_multiset(approx_wait_percentiles(spark, snapshot))
    assert Counter(row[:2] for row in estimates.elements()) == dict.fromkeys(
        values_by_group, 1
    )
    for site, measure, count, *percentiles in estimates:
        values = sorted(values_by_group[site, measure])
        assert count == len(values) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


def test_hot_keys_include_frequent_ids_and_exclude_rare_ids(spark, snapshot):
    raw_table = read_snapshot(snapshot)["raw_ed_events"]
    exact_counts = {
        (column, value): count
        for column in ("event_id", "attendance_id", "patient_id")
        for value, count in row_multiset(raw_table, column).items()
        if value is not None
    }
    estimates = {
        (column, value): count
        for column, value, count in row_multiset(approx_hot_keys(spark, snapshot))
    }
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * raw_table.num_rows
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key]
            >= 0.0025 * raw_table.num_rows
            >= abs(estimate - exact_counts[key])
        )
