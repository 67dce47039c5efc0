"""Test query results on sample, edge-case and empty snapshots."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.support import (
    LARGE_INPUT_CONF,
    row_multiset,
    read_snapshot,
    settings,
    write_snapshot,
)
from wardflow.cli import snapshot_queries

QUERIES = snapshot_queries()

# These are tested in their own modules, against brute-force results or for accuracy on later data.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_patients",
    "approx_hot_keys",
    "approx_wait_percentiles",
    "detect_feed_anomalies",
    "forecast_hourly_arrivals",
    "match_duplicate_patients",
    "predict_stay_minutes",
    "predict_ward_transfer",
}

# These publish to the same catalog names, so they must run serially.
PUBLISHING_QUERIES = {
    "attendance_keys",
    "build_marts",
    "catch_up_after_outage",
    "dim_patient",
    "fact_attendances",
    "fact_events",
    "landing_to_marts",
    "latest_arrival",
    "latest_discharge",
    "latest_review",
    "latest_triage",
    "stage_events",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def snapshot(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        yield str(samples / "sf0.001")
    elif request.param == "empty":
        yield write_snapshot(tmp_path_factory.mktemp("empty"))
    else:
        with settings(spark, LARGE_INPUT_CONF):
            yield write_snapshot(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="module")
def results(request, spark, snapshot):
    """Yield a future per selected query, running concurrently where safe to avoid idle cores."""

    def run_query(name):
        return QUERIES[name](spark, snapshot).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = sorted({test.callspec.params["name"] for test in selected_tests})
    with ThreadPoolExecutor(6) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            n: (serial_pool if n in PUBLISHING_QUERIES else parallel_pool).submit(
                run_query, n
            )
            for n in query_names
        }


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_reference_sql_returns_only_input_ids(snapshot, results, name):
    raw = read_snapshot(snapshot)["raw_ed_events"]
    result = results[name].result()
    assert raw.num_rows or not result.num_rows
    assert set(row_multiset(result).values()) <= {1}
    for column in {"attendance_id", "patient_id", "source_system"} & set(
        result.column_names
    ):
        input_ids = {(value or "").upper() for value in row_multiset(raw, column)}
        assert {
            (value or "").upper() for value in row_multiset(result, column)
        } <= input_ids | {""}
