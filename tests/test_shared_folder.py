"""Tests for jobs whose shared folder is on a different file system from their input."""

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_snapshot,
    settings,
    shared_folder_conf,
)
from wardflow.cli import snapshot_queries


@pytest.fixture(scope="module")
def mounted(spark, tmp_path_factory):
    """Mount a local folder through ViewFS and configure it as the shared folder."""
    folder = tmp_path_factory.mktemp("mounted")
    mount_conf = {"fs.viewfs.mounttable.cluster.link./shared": folder.as_uri()}
    with settings(spark, mount_conf | shared_folder_conf("viewfs://cluster/shared")):
        yield folder


@pytest.mark.parametrize("name", ["landing_to_marts", "archive_landed_files"])
def test_query_writes_to_shared_folder(spark, samples, mounted, name):
    snapshot = samples / "sf0.001"
    paths_before = set(mounted.iterdir())
    result_df = snapshot_queries()[name](spark, str(snapshot))
    assert_same_rows(result_df, run_reference_sql(name, **read_snapshot(snapshot)))
    assert set(mounted.iterdir()) > paths_before
