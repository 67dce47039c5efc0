"""End-to-end CLI tests that follow an operator's daily workflow."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    row_multiset,
    get_file_mtimes,
    write_landing_file,
    make_event_line,
)
from wardflow import cli
from wardflow.schema import ARRIVAL, RAW_EVENT, TRIAGE
from wardflow.streaming.attendances import OpenAttendances


@pytest.fixture
def wardflow(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "start_session", lambda settings: spark)
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


def test_bad_load_is_reported_blocked_from_gated_marts_and_rolled_back(
    spark, tmp_path, wardflow
):
    path_args = "--lake ~/lake --warehouse ~/warehouse"
    write_landing_file(tmp_path / "landing", "one", make_event_line("a"))
    assert (
        wardflow(
            f"run --landing ~/landing {path_args} --prefix cli_ --at 2026-04-30T10:00"
        )
        == 0
    )

    write_landing_file(
        tmp_path / "landing", "two", make_event_line("future", recorded_ts=at(days=999))
    )
    assert (
        wardflow(
            "convert --landing ~/landing --lake ~/lake --at 2026-04-30T12:00+01:00"
        )
        == 0
    )
    assert (
        wardflow("load --lake ~/lake --files run-day --at 2026-04-30T12:00+01:00") == 0
    )
    assert (
        wardflow(f"build {path_args} --prefix cli_ --gated --at 2026-05-01")
        == cli.EXIT_TESTS_FAILED
    )
    assert spark.table("cli_raw.ed").schema == RAW_EVENT
    assert row_multiset(spark.table("cli_raw.ed"), "event_id") == {"a": 1, "future": 1}
    assert row_multiset(spark.table("cli_mart.fact_ed_events"), "event_id") == {"a": 1}
    assert wardflow(f"check {path_args} --at 2026-05-01") == cli.EXIT_TESTS_FAILED

    time_range_args = "--start 2026-04-30T11:00 --end 2026-04-30T11:15"
    assert wardflow("refresh --lake ~/lake --marts ~/marts") == 0
    assert wardflow(f"roll-back --lake ~/lake --marts ~/marts {time_range_args}") == 0
    assert wardflow("compact --lake ~/lake") == 0
    assert wardflow(f"build {path_args} --prefix cli_") == 0
    assert wardflow(f"check {path_args} --at 2026-05-01") == 0

    assert wardflow("export --lake ~/lake --to ~/export") == 0
    assert row_multiset(spark.read.json(str(tmp_path / "export")), "event_id") == {
        "a": 1
    }
    assert wardflow("archive --landing ~/landing --lake ~/lake --to ~/archive") == 0
    assert sorted(path.name for path in get_file_mtimes(tmp_path / "archive")) == [
        "one",
        "two",
    ]


def test_runs_named_query_with_query_specific_options(samples, tmp_path, wardflow):
    options = f"--snapshot {samples}/sf0.001 --to ~/result --now 2030-01-01"
    assert wardflow(f"query source_freshness {options}") == 0
    assert (
        min(row_multiset(pq.read_table(tmp_path / "result"), "mins_since_load"))
        > 1_000_000
    )
    with pytest.raises(SystemExit):
        wardflow("query no_such_query --snapshot ~ --to ~")


def test_named_queries_run_on_live_lake_snapshot(tmp_path, wardflow):
    path_args = "--landing ~/landing --lake ~/lake"
    write_landing_file(tmp_path / "landing", "loaded", make_event_line("a"), "junk")
    assert wardflow(f"convert {path_args}") == wardflow("load --lake ~/lake") == 0
    write_landing_file(
        tmp_path / "landing",
        "only converted",
        make_event_line("b"),
        make_event_line("c"),
    )
    assert (
        wardflow(f"convert {path_args}")
        == wardflow(f"snapshot {path_args} --to ~/snapshot")
        == 0
    )
    assert wardflow("load --lake ~/lake") == 0

    for name in ("landed_event_reconciliation", "pending_files"):
        assert wardflow(f"query {name} --snapshot ~/snapshot --to ~/{name}") == 0
    reconciliation = pq.read_table(
        tmp_path / "landed_event_reconciliation"
    ).drop_columns("filepath")
    assert row_multiset(reconciliation) == {(1, 1, 0, 0): 1, (0, 0, 2, 0): 1}
    assert row_multiset(pq.read_table(tmp_path / "pending_files"), "stage") == {
        "load": 1
    }


def test_watch_updates_board_directly_from_landing_files(spark, tmp_path, wardflow):
    for name, event_type in (("one", ARRIVAL), ("two", TRIAGE)):
        write_landing_file(
            tmp_path / "landing",
            name,
            make_event_line(name, event_type=event_type),
            "junk",
        )
        assert wardflow("watch --table board --landing ~/landing --to ~/live") == 0
    board = OpenAttendances(spark, str(tmp_path / "live")).board.read()
    assert row_multiset(board, "phase", "attendances") == {("awaiting_review", 1): 1}


def test_convert_without_valid_data_returns_dedicated_exit_code(tmp_path, wardflow):
    convert_command = "convert --landing ~/landing --lake ~/lake --archive ~/archive"
    invalid_file = write_landing_file(tmp_path / "landing", "broken", "junk")
    assert wardflow(convert_command) == cli.EXIT_NO_VALID_DATA
    write_landing_file(tmp_path / "landing", "good", make_event_line("a"))
    assert wardflow(convert_command) == 0
    assert sorted(path.name for path in get_file_mtimes(tmp_path / "archive")) == [
        "broken",
        "good",
    ]
    assert invalid_file.exists()
