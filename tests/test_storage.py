"""Tests for atomic table commits, writer progress tracking and preservation of external files."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    at,
    row_multiset,
    delivery,
    get_file_mtimes,
    make_df,
    make_raw_df,
    settings,
    shared_folder_conf,
)
from wardflow.schema import RAW_EVENT
from wardflow.session import run_concurrently
from wardflow.storage.ledger import Ledger
from wardflow.storage.scratch import materialize, create_scratch_folder, scratch_scope
from wardflow.storage.table import DailyTable, Table


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    failing_col = (
        when(col("id") == 7, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(spark.range(8, numPartitions=8).select(failing_col), {"batch": 1})
    reopened = Table(spark, str(tmp_path))
    assert row_multiset(reopened.read()) == {0: 1, 1: 1}
    assert not reopened.reached({"batch": 1})


def test_append_is_idempotent_for_replayed_batches(spark, tmp_path):
    for batch_id in (0, 1, 1, 0, 2):
        Table(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), {"batch": batch_id}
        )
    assert row_multiset(Table(spark, str(tmp_path)).read()) == {0: 1, 1: 1, 2: 1}


def test_superseded_version_stays_readable_until_expired(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    assert table.superseded_folders() == []
    table.replace(spark.range(2))
    previous_df = table.read()
    previous_folders = table.version().folders
    table.replace(previous_df.where("id = 0"))
    assert (previous_df.count(), table.read().count()) == (2, 1)
    assert table.superseded_folders() == previous_folders


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_delete_rewrites_only_affected_folders_and_preserves_external_files(
    spark, tmp_path
):
    external_dir = tmp_path / "their + 100% data"
    make_raw_df(spark, [delivery("a"), delivery(None)]).write.parquet(str(external_dir))
    mtimes_before = get_file_mtimes(external_dir)
    table = DailyTable(spark, str(tmp_path / "raw"), RAW_EVENT, "ingestion_ts")
    table.adopt(str(external_dir))
    table.append(make_raw_df(spark, [delivery("b")]))
    unaffected_folder = table.version().folders[-1]
    table.delete(col("event_id") == "a")
    assert row_multiset(table.read(), "event_id") == {None: 1, "b": 1}
    assert unaffected_folder in table.version().folders
    assert get_file_mtimes(external_dir) == mtimes_before


def test_compaction_writes_one_file_per_small_partition_and_reads_are_pruned(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), RAW_EVENT, "ingestion_ts")
    for hours in (0, 1, 2, 24):
        table.append(make_raw_df(spark, [delivery("e", ingestion_ts=at(hours=hours))]))
    rows_before = row_multiset(table.read())
    table.compact()
    compacted_version = table.version()
    table.compact()
    assert row_multiset(table.read()) == rows_before
    assert table.version() == compacted_version
    first_day_df = table.read_day(at().date())
    (path,) = first_day_df.inputFiles()
    assert "/year=2026/month=04/day=01/" in path and path.endswith(".snappy.parquet")
    assert first_day_df.count() == 3
    assert len(table.read_days(at(days=1).date()).inputFiles()) == 1


def test_only_recent_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardflow.storage.table._RECENT_FOLDERS", 2)
    table = Table(spark, str(tmp_path))
    folder_history = []
    for i in range(4):
        table.append(spark.range(i, i + 1))
        table.merge_recent("id")
        folder_history.append(table.version().folders)
    assert (
        list(map(len, folder_history)) == [1, 1, 2, 2]
        and folder_history[3][0] == folder_history[1][0]
    )
    assert row_multiset(table.read()) == dict.fromkeys(range(4), 1)


def test_scratch_uses_configured_folder_and_cleans_up_only_its_own_data(
    spark, tmp_path
):
    external_file = tmp_path / "another application's checkpoint"
    external_file.touch()
    with settings(spark, shared_folder_conf(str(tmp_path))), scratch_scope():
        materialized_dfs = run_concurrently(
            spark, [lambda: materialize(spark.range(3))] * 2
        )
        assert all(
            str(tmp_path) in path for df in materialized_dfs for path in df.inputFiles()
        )
    assert list(tmp_path.iterdir()) == [external_file]


def test_cluster_without_shared_folder_raises():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "rows")


def test_run_concurrently_waits_for_other_writes_before_raising(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: table.append(spark.range(3))])
    assert table.exists()


def test_ledger_allows_one_pending_batch_and_compacts_its_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wardflow.storage.table._RECENT_FOLDERS", 3)
    ledger = Ledger(spark, str(tmp_path), "job")
    for filepath in "abc":
        batch = ledger.claim(make_df(spark, "filepath string", [(filepath,)]), at())
        with pytest.raises(RuntimeError):
            ledger.claim(batch.files, at())
        ledger.record(batch)
    assert row_multiset(ledger.entries()) == dict.fromkeys("abc", 1)
    assert len(ledger.entries().inputFiles()) == 1 and ledger.unfinished() is None
