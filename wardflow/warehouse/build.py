"""Rebuild and publish models, optionally gated by data quality checks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.skew import Grouping
from wardflow.plans.patients import measure_patient_grouping
from wardflow.quality.checks import ERROR, Check, has_errors, run_checks
from wardflow.session import run_concurrently
from wardflow.storage.filesystem import FileSystem
from wardflow.storage.scratch import create_scratch_folder, scratch_scope
from wardflow.storage.table import DenseTable, Progress, Table
from wardflow.warehouse.catalog import Catalog
from wardflow.warehouse.models import MODELS, RAW, STAGED_EVENTS, Model

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Warehouse:
    """Model tables under one root directory, with their catalog entries and test results."""

    tables: Mapping[str, Table]
    test_results: Table
    catalog: Catalog

    @classmethod
    def at(cls, spark: SparkSession, root: str, prefix: str = "") -> "Warehouse":
        stored_models = (model for model in MODELS if model.plan)
        return cls(
            tables={
                m.name: DenseTable(spark, f"{root}/{m.layer}/{m.name}")
                for m in stored_models
            },
            test_results=Table(spark, f"{root}/test_results"),
            catalog=Catalog(spark, FileSystem(spark, root).qualified(root), prefix),
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, prefix: str = "") -> "Warehouse":
        """Create an empty temporary warehouse scoped to the Spark application.

        Prepends ``trial_`` to its namespaces if they collide with a persistent warehouse's.
        """
        warehouse = cls.at(
            spark, create_scratch_folder(spark, "warehouse").path, prefix
        )
        catalog = replace(warehouse.catalog, temporary=True)
        while catalog.has_lasting_names():
            catalog = replace(catalog, prefix=f"trial_{catalog.prefix}")
        return replace(warehouse, catalog=catalog)

    def publish(self, model: Model) -> None:
        """Point a model's catalog entry at the current table version."""
        if model.select:
            self.catalog.publish_view(model, self.tables[STAGED_EVENTS.name])
        else:
            self.catalog.publish_table(model, self.tables[model.name])

    def tested_models(self, raw: DataFrame) -> dict[str, DataFrame]:
        """Return the raw and model DataFrames, keyed by the names that checks refer to."""
        model_dfs = {
            m.checked_as: self.tables[m.name].read() for m in MODELS if m.checked_as
        }
        return {RAW: raw, **model_dfs}


def build_models(
    warehouse: Warehouse,
    raw: DataFrame,
    models: Sequence[Model] = MODELS,
    progress: Progress | None = None,
) -> None:
    """Rebuild and publish ``models`` in dependency order, replacing any previous build.

    Tables that have reached ``progress`` are not rewritten, so an interrupted build can resume.
    """
    get_patient_grouping = _memoize_patient_grouping(warehouse)
    for group in _group_by_dependencies(models):
        tasks = [
            partial(_build_model, warehouse, raw, model, get_patient_grouping, progress)
            for model in group
        ]
        run_concurrently(raw.sparkSession, tasks)


def build_with_gates(
    warehouse: Warehouse, raw: DataFrame, checks: Sequence[Check], now: datetime
) -> dict[str, str]:
    """Build each model only if all upstream checks passed, and return the status per model.

    A skipped model keeps its previous version. Warnings never block the build.
    """

    def evaluate_checks(name: str | None, df: DataFrame) -> str:
        blocking_checks = [
            check for check in checks if check.model == name and check.severity == ERROR
        ]
        return (
            FAILED
            if blocking_checks
            and has_errors(run_checks({name: df}, blocking_checks, now))
            else PASSED
        )

    def build_and_validate(model: Model) -> str:
        if any(statuses[name] != PASSED for name in model.depends_on):
            return SKIPPED
        _build_model(warehouse, raw, model, get_patient_grouping)
        table = warehouse.tables.get(model.name)
        return evaluate_checks(model.checked_as, table.read()) if table else PASSED

    get_patient_grouping = _memoize_patient_grouping(warehouse)
    statuses = {RAW: evaluate_checks(RAW, raw)}
    for group in _group_by_dependencies(MODELS):
        results = run_concurrently(
            raw.sparkSession, [partial(build_and_validate, model) for model in group]
        )
        statuses.update(zip((model.name for model in group), results))
    return statuses


def _group_by_dependencies(models: Sequence[Model]) -> Iterator[list[Model]]:
    """Group consecutive models with the same input tables so they can be built concurrently."""
    return (list(group) for _, group in groupby(models, key=lambda model: model.reads))


def _memoize_patient_grouping(warehouse: Warehouse) -> Callable[[], Grouping]:
    """Return a callable that lazily samples staged events and caches the grouping across marts."""
    return cache(
        lambda: measure_patient_grouping(warehouse.tables[STAGED_EVENTS.name].read())
    )


@scratch_scope()
def _build_model(
    warehouse: Warehouse,
    raw: DataFrame,
    model: Model,
    patients: Callable[[], Grouping],
    progress: Progress | None = None,
) -> None:
    if model.plan and not warehouse.tables[model.name].reached(progress or {}):
        inputs = [
            raw if name == RAW else warehouse.tables[name].read()
            for name in model.reads
        ]
        plan_kwargs = (
            {"patients": patients()} if STAGED_EVENTS.name in model.reads else {}
        )
        warehouse.tables[model.name].replace(
            model.plan(*inputs, **plan_kwargs), progress
        )
    warehouse.publish(model)
