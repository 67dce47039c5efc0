"""Orchestrate a scheduled pipeline run, from landing files to tested marts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame

from wardflow.ingest.convert import ConvertReport, convert_new_files
from wardflow.ingest.lake import Lake
from wardflow.ingest.load import LoadReport, load_backlog, load_run_day
from wardflow.quality.checks import DECLARED_CHECKS, has_errors, run_checks
from wardflow.sources.files import CombinedFiles, FileSource
from wardflow.warehouse.build import Warehouse, build_models

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RunReport:
    convert: ConvertReport
    load: LoadReport
    test_results: DataFrame
    tests_failed: bool


def run_once(
    landing: FileSource,
    lake: Lake,
    warehouse: Warehouse,
    run_ts: datetime,
    *,
    also_converted: Sequence[FileSource] = (),
    whole_backlog: bool = False,
    retries: int = 2,
) -> RunReport:
    """Convert, load, build and test. Data quality failures are reported but non-blocking.

    A failed stage is retried and resumes from its persisted state. Once retries are exhausted, the
    error propagates and later stages do not run. The load reads converted files from the lake and
    ``also_converted``, limited to the run date unless ``whole_backlog`` is set. Each day's first
    run compacts earlier days' loads, so the raw table and its view keep one directory per day.
    """

    def convert() -> ConvertReport:
        return convert_new_files(landing, lake, run_ts)

    def load() -> LoadReport:
        lake.raw.compact_through(run_ts.date() - timedelta(days=1))
        converted_files = CombinedFiles([lake.converted_files(), *also_converted])
        return (load_backlog if whole_backlog else load_run_day)(
            converted_files, lake, run_ts
        )

    def build() -> DataFrame:
        progress = {"raw_version": lake.raw.version().number}
        raw_df = lake.raw.read()
        warehouse.catalog.publish_raw(lake.raw)
        build_models(warehouse, raw_df, progress=progress)
        if not warehouse.test_results.reached(progress):
            results_df = run_checks(
                warehouse.tested_models(raw_df), DECLARED_CHECKS, run_ts
            )
            warehouse.test_results.replace(results_df, progress)
        return warehouse.test_results.read()

    convert_report = _run_with_retries(convert, retries)
    load_report = _run_with_retries(load, retries)
    results_df = _run_with_retries(build, retries)
    if tests_failed := has_errors(results_df):
        log.warning(
            "run at %s: data tests failed, see %s", run_ts, warehouse.test_results.path
        )
    return RunReport(convert_report, load_report, results_df, tests_failed)


def _run_with_retries(stage: Callable[[], Result], retries: int) -> Result:
    for attempt in range(1, retries + 1):
        try:
            return stage()
        except Exception as error:
            log.warning(
                "%s failed (%s); retry %d of %d",
                stage.__name__,
                error,
                attempt,
                retries,
            )
    return stage()
