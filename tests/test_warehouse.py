"""Tests for model publishing, data quality gates and end-to-end pipeline runs."""

from dataclasses import replace
from unittest.mock import Mock
from uuid import uuid4

import pytest

from tests.support import (
    RUN_TS,
    at,
    row_multiset,
    delivery,
    get_file_mtimes,
    make_df,
    write_landing_file,
    make_event_line,
    make_raw_df,
)
from wardflow.ingest.drills import fail_before_recording, fail_during_write
from wardflow.ingest.lake import Lake
from wardflow.operators.skew import measure_grouping
from wardflow.quality.checks import DECLARED_CHECKS, WARN, Check, has_errors, run_checks
from wardflow.quality.error_log import ErrorLog
from wardflow.schema import HOME
from wardflow.sources.files import LandingFolder
from wardflow.storage.scratch import create_scratch_folder
from wardflow.warehouse import queries
from wardflow.warehouse.build import PASSED, Warehouse, build_models, build_with_gates
from wardflow.warehouse.models import DIM_PATIENT, FACT_ATTENDANCES, FACT_EVENTS, MODELS
from wardflow.warehouse.run import run_once


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "ware house"), prefix=f"t{uuid4().hex}_")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def test_models_are_published_by_layer_with_descriptions_and_replaced_on_rebuild(
    spark, warehouse
):
    build_models(
        warehouse,
        make_raw_df(spark, [delivery("a"), delivery("b", attendance_id="A2")]),
    )
    build_models(warehouse, make_raw_df(spark, [delivery("c")]))
    for model in MODELS:
        table_name = f"{warehouse.catalog.prefix}{model.layer}.{model.name}"
        catalog_entry = spark.catalog.getTable(table_name)
        assert (catalog_entry.tableType == "VIEW") == (model.layer != "mart")
        assert catalog_entry.description == model.description
        assert spark.table(table_name).count() <= 1
        if model.layer == "mart":
            assert all(
                column.description for column in spark.catalog.listColumns(table_name)
            )
    assert row_multiset(warehouse.catalog.read(FACT_EVENTS), "event_id") == {"c": 1}


def test_build_samples_patients_once(spark, warehouse, as_if_large, monkeypatch):
    sampling_spy = Mock(wraps=measure_grouping)
    monkeypatch.setattr("wardflow.plans.patients.measure_grouping", sampling_spy)
    build_models(warehouse, make_raw_df(spark, [delivery(f"e{n}") for n in range(20)]))
    assert sampling_spy.call_count == 1
    assert warehouse.catalog.read(FACT_EVENTS).dropna(subset="patient_sk").count() == 20


def test_build_replaces_models_with_expired_files(spark, warehouse):
    raw_df = make_raw_df(spark, [delivery("a")])
    expired_folder = create_scratch_folder(spark, "warehouse")
    build_models(
        Warehouse.at(spark, expired_folder.path, warehouse.catalog.prefix), raw_df
    )
    expired_folder.discard()
    build_models(warehouse, raw_df)
    assert sum(warehouse.catalog.read(model).count() for model in MODELS) == 6


def test_named_query_does_not_overwrite_persistent_warehouse(spark, samples, warehouse):
    snapshot = str(samples / "sf0.001")
    prefix = warehouse.catalog.prefix
    scratch_warehouse = Warehouse.in_scratch(spark, prefix)
    queries.dim_patient(spark, snapshot, prefix=prefix)
    build_models(warehouse, make_raw_df(spark, [delivery("a")]))

    assert queries.dim_patient(spark, snapshot, prefix=prefix).count() > 1
    with pytest.raises(FileExistsError):
        build_models(scratch_warehouse, make_raw_df(spark, []))
    (path,) = warehouse.catalog.read(DIM_PATIENT).inputFiles()
    assert "/ware%20house/mart/dim_patient/" in path


def test_rebuild_applies_schema_and_description_changes(spark, samples, tmp_path):
    prefix = f"t{uuid4().hex}_"
    columns_df = queries.rebuild_changed_models(
        spark, str(samples / "sf0.001"), str(tmp_path), prefix
    )
    descriptions = {
        (r.model, r.column_name): r.description for r in columns_df.collect()
    }
    assert (
        all(descriptions.values())
        and ("fact_ed_events", "patient_name") not in descriptions
    )
    for milestone in ("review", "triage", "discharge"):
        description = descriptions[
            "fact_ed_attendances", f"arrival_to_{milestone}_mins"
        ]
        assert description == f"time in minutes between arrival and {milestone}"
    flags_df = spark.table(f"{prefix}mart.dim_patient").selectExpr(
        "is_current = isnull(to_dttm)"
    )
    assert row_multiset(flags_df).keys() == {True}


def test_check_error_skips_only_downstream_models_and_keeps_their_last_version(
    spark, warehouse
):
    def build_and_get_failures(*deliveries):
        statuses = build_with_gates(
            warehouse, make_raw_df(spark, deliveries), DECLARED_CHECKS, RUN_TS
        )
        return {name: status for name, status in statuses.items() if status != PASSED}

    warning_only_event = delivery("no arrival", HOME)
    assert build_and_get_failures(warning_only_event) == {}
    assert build_and_get_failures(
        delivery("a"), delivery("b", patient_name="Same Instant")
    ) == {
        DIM_PATIENT.name: "failed",
        FACT_EVENTS.name: "skipped",
        FACT_ATTENDANCES.name: "skipped",
    }
    assert row_multiset(warehouse.catalog.read(FACT_EVENTS), "event_id") == {
        "no arrival": 1
    }
    assert build_and_get_failures(delivery("a"), delivery("b", HOME, at(-1))) == {
        FACT_ATTENDANCES.name: "failed"
    }


def test_run_retries_each_stage_and_is_idempotent(spark, lake, warehouse, tmp_path):
    write_landing_file(
        tmp_path / "landing",
        "file",
        make_event_line("a"),
        make_event_line("b", event_type=HOME, event_ts=at(90)),
        "?",
    )
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    failing_lake = replace(
        lake,
        quarantine=fail_during_write(lake.quarantine),
        load_ledger=fail_before_recording(lake.load_ledger),
    )
    failing_fact = {
        FACT_EVENTS.name: fail_during_write(warehouse.tables[FACT_EVENTS.name])
    }
    failing_warehouse = replace(warehouse, tables={**warehouse.tables, **failing_fact})
    report = run_once(landing, failing_lake, failing_warehouse, RUN_TS)

    assert (
        row_multiset(report.test_results, "status") == {"pass": 35}
        and not report.tests_failed
    )
    assert row_multiset(
        warehouse.catalog.read(FACT_ATTENDANCES), "arrival_to_discharge_mins"
    ) == {90: 1}
    assert [
        table.read().count() for table in (lake.clean, lake.quarantine, lake.raw)
    ] == [2, 1, 2]
    assert {table.version().number for table in warehouse.tables.values()} == {1}

    mtimes_before = get_file_mtimes(tmp_path)
    run_once(landing, lake, warehouse, RUN_TS)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_run_compacts_only_loads_from_previous_days(spark, lake, warehouse, tmp_path):
    make_raw_df(spark, [delivery("adopted")]).write.parquet(str(tmp_path / "theirs"))
    lake.raw.adopt(str(tmp_path / "theirs"))
    for i, ingestion_ts in enumerate([RUN_TS, RUN_TS, at(), at(15), at(30)]):
        lake.raw.append(
            make_raw_df(spark, [delivery(f"e{i}", ingestion_ts=ingestion_ts)])
        )
    folders_before = lake.raw.version().folders
    rows_before = row_multiset(lake.raw.read())
    write_landing_file(tmp_path / "landing", "empty.json")
    run_once(LandingFolder(spark, str(tmp_path / "landing")), lake, warehouse, RUN_TS)

    *unaffected_folders, compacted_folder = lake.raw.version().folders
    assert unaffected_folders == folders_before[:3] and compacted_folder.endswith(
        "day=01"
    )
    assert row_multiset(spark.table(f"{warehouse.catalog.prefix}raw.ed")) == rows_before


def test_run_aborts_after_stage_fails_three_times(lake, warehouse, tmp_path):
    landing = Mock(**{"listing.side_effect": OSError("unreachable")})
    with pytest.raises(OSError, match="unreachable"):
        run_once(landing, lake, warehouse, RUN_TS)
    assert landing.listing.call_count == 3
    assert get_file_mtimes(tmp_path) == {}


def test_has_errors_reports_only_error_severity_failures(spark):
    models = {
        "events": make_raw_df(
            spark, [delivery(None), delivery(None), delivery("e", "ODD")]
        )
    }
    lenient_checks = [
        Check("events", "unique", "event_id"),
        Check("events", "not_null", "event_id", WARN),
    ]
    results_df = run_checks(models, lenient_checks, RUN_TS)
    assert set(row_multiset(results_df, "failures", "status")) == {
        (0, "pass"),
        (2, "warn"),
    }
    assert not has_errors(results_df)
    assert has_errors(run_checks(models, [Check("events", "known_event_type")], RUN_TS))


@pytest.mark.parametrize(
    "declaration", [("m", "no such test"), ("m", "unique", "c", "fatal")]
)
def test_unknown_check_or_severity_raises(declaration):
    with pytest.raises(ValueError):
        Check(*declaration)


def test_error_log_preserves_duplicates_and_is_idempotent(spark, tmp_path):
    error_log = ErrorLog(spark, str(tmp_path))
    error_log.record("kind", make_df(spark, "id string", [(None,), ("a",), ("a",)]))
    logged_df = error_log.record(
        "kind", make_df(spark, "id string", [(None,), ("a",), ("a",), ("b",)])
    )
    assert row_multiset(logged_df) == {None: 1, "a": 2, "b": 1}
