"""Tests for the convert, load, reprocess, archive and export jobs on the local filesystem."""

import gzip
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from tests import awkward
from tests.support import (
    RUN_TS,
    row_multiset,
    get_file_mtimes,
    make_df,
    write_landing_file,
    make_event_line,
    make_raw_df,
    settings,
)
from wardflow.functions.clock import timestamp_ntz_lit
from wardflow.ingest.archive import archive_files
from wardflow.ingest.export import write_event_lines
from wardflow.ingest.lake import Lake
from wardflow.ingest.load import load_run_day, load_stranded
from wardflow.ingest.validate import validate_lines
from wardflow.plans.staging import stage
from wardflow.schema import EVENT_FIELDS, LANDED_LINE, RAW_EVENT
from wardflow.sources.files import LandingFolder, number_lines
from wardflow.sources.restore import restore_files
from wardflow.storage.scratch import create_scratch_folder

TOMORROW = RUN_TS + timedelta(days=1)


def local(uri: str) -> Path:
    return Path(unquote(urlsplit(uri).path))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, inbox):
    return LandingFolder(spark, str(inbox))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


def test_read_preserves_line_numbers_in_split_and_compressed_files(
    inbox, landing, monkeypatch
):
    monkeypatch.setattr("wardflow.sources.files._BLOCK_BYTES", 97)
    monkeypatch.setattr("wardflow.sources.task_listing._CHUNK_BYTES", 40)
    lines = [str(number) * [1, 0, 2, 1, 60][number % 5] for number in range(20)]
    plain_file = write_landing_file(inbox, "big.json", *lines)
    plain_file.with_suffix(".gz").write_bytes(gzip.compress(plain_file.read_bytes()))
    plain_file.with_suffix(".unended").write_bytes(plain_file.read_bytes()[:-1])
    plain_file.with_name("not packed.gz").write_bytes(plain_file.read_bytes())
    numbered_lines = row_multiset(landing.read(landing.listing()), "line_no", "payload")
    assert numbered_lines == dict.fromkeys(enumerate(lines, start=1), 4)


def test_streaming_and_batch_reads_return_same_paths_and_line_numbers(
    spark, inbox, landing, tmp_path
):
    write_landing_file(inbox, "é + (1) 100%.json", *map(str, range(3000)))
    batches = []
    writer = landing.stream().writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(row_multiset(number_lines(batch_df)))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert batches == [row_multiset(landing.read(landing.listing()))]


def test_validate_lines_preserves_numeric_literals(spark):
    numbers = [
        "12345678901234567.0",
        "12345678901234568.0",
        "1e400",
        "-1.50",
        "-0",
        "007.5",
        "7",
    ]
    name = 'looks like "x": 1.50 \\'
    payloads = [
        make_event_line("?", patient_name=name).replace('"?"', number)
        for number in numbers
    ]
    parsed_df = validate_lines(make_df(spark, "payload string", zip(payloads)))
    expected = {(number, name): 1 for number in numbers if number != "007.5"} | {
        (None, None): 1
    }
    assert row_multiset(parsed_df, "event_id", "patient_name") == expected


def test_read_opens_only_selected_files(inbox, landing):
    write_landing_file(inbox, "would fail to unpack.gz").write_bytes(
        gzip.compress(b"cut short")[:12]
    )
    write_landing_file(inbox, "new.json", make_event_line("a"))
    assert landing.read(landing.listing().where("filepath LIKE '%.json'")).count() == 1


def test_empty_manifest_is_valid_json(lake):
    lake.manifest.describe(lake.converted_files().listing())
    assert json.loads(local(lake.manifest.location()).read_text()) == {"entries": []}


def test_archive_keeps_originals_and_never_overwrites(inbox, landing, tmp_path):
    originals = [
        write_landing_file(inbox, name, make_event_line(name), "")
        for name in ("new.json", "taken.json")
    ]
    existing_file = write_landing_file(
        tmp_path / "processed", "taken.json", "other content"
    )
    files_df = landing.located(landing.listing())
    for _ in range(2):
        report_df = archive_files(files_df, str(tmp_path), RUN_TS)
        assert row_multiset(report_df, "archived", "line_count") == {
            (True, 2): 1,
            (False, None): 1,
        }
    assert existing_file.with_name("new.json").read_bytes() == originals[0].read_bytes()
    assert existing_file.read_text() == "other content\n"
    assert all(path.exists() for path in originals)


def test_archive_removes_only_copied_files_from_scratch_folder(spark, tmp_path):
    scratch_folder = create_scratch_folder(spark, "landing")
    listing_df = make_df(
        spark, "filepath string", [("a/f",), ("b/f",), ("unconverted",)]
    )
    lines_df = make_df(spark, LANDED_LINE, [("a/f", 2, "second"), ("a/f", 1, "first")])
    files_df = restore_files(listing_df, lines_df, scratch_folder.path)
    archive_files(
        files_df.where("filepath != 'unconverted'"),
        str(tmp_path),
        RUN_TS,
        move_out_of=scratch_folder,
    )
    remaining_paths = {
        path for path, location, _ in row_multiset(files_df) if local(location).exists()
    }
    assert remaining_paths == {"b/f", "unconverted"}
    assert [path.read_text() for path in get_file_mtimes(tmp_path)] == [
        "first\nsecond\n"
    ]


def test_export_round_trip_preserves_events(spark, inbox, landing):
    staged_df = stage(make_raw_df(spark, awkward.deliveries(4)))
    write_event_lines(staged_df, str(inbox))
    assert row_multiset(stage(validate_lines(landing.lines()))) == row_multiset(
        staged_df
    )
    assert {
        tuple(json.loads(text)) for text in row_multiset(landing.lines(), "payload")
    } == {EVENT_FIELDS}
