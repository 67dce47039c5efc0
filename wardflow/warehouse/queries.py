"""Run builds, refreshes and merges against a snapshot directory.

Output is written to scratch space unless ``warehouse_dir`` is set. ``prefix`` is prepended to the
target namespace names.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from wardflow.ingest.drills import fail_before_recording, fail_during_write
from wardflow.ingest.lake import Lake
from wardflow.plans.attendances import MILESTONE_TIMES, milestone_times
from wardflow.plans.facts import build_attendance_fact_from_raw, event_fact
from wardflow.plans.patients import (
    NAME_COLUMNS,
    measure_patient_grouping,
    patient_dimension,
)
from wardflow.plans.staging import stage, stage_without_names
from wardflow.quality.checks import (
    DECLARED_CHECKS,
    Check,
    downgrade_to_warnings,
    recorded_in_future,
)
from wardflow.session import run_concurrently
from wardflow.sources.snapshot import SNAPSHOT_TS, Snapshot, raw_events
from wardflow.storage.scratch import (
    materialize_if_needed,
    create_scratch_folder,
    scratch_scope,
)
from wardflow.warehouse import models, revisions
from wardflow.warehouse.build import SKIPPED, Warehouse, build_models, build_with_gates
from wardflow.warehouse.merge import merge_events, merge_milestones, roll_back_loads
from wardflow.warehouse.models import DIM_PATIENT, MODELS, RAW, STAGED_EVENTS, Model
from wardflow.warehouse.run import run_once

# Ingestion timestamps that split a snapshot's raw table into history and two incremental batches.
BATCH_STARTS = (datetime(2026, 4, 20), datetime(2026, 4, 27))


def stage_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return the staging model: the latest recorded version of every event."""
    return _publish_view(_open_warehouse(spark, warehouse_dir, prefix), data_dir)


def attendance_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return the distinct combinations of attendance, source system and patient."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_view(warehouse, data_dir, models.ATTENDANCE_KEYS)


def latest_arrival(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return each attendance's most recently recorded arrival time."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_view(warehouse, data_dir, models.LATEST_ARRIVAL)


def latest_triage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return each attendance's most recently recorded triage time."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_view(warehouse, data_dir, models.LATEST_TRIAGE)


def latest_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return each attendance's most recently recorded clinical review time."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_view(warehouse, data_dir, models.LATEST_REVIEW)


def latest_discharge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return each attendance's most recently recorded time of discharge home."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_view(warehouse, data_dir, models.LATEST_DISCHARGE)


@scratch_scope()
def dim_patient(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return the patient dimension: each patient's SCD Type 2 name history."""
    names_df = materialize_if_needed(
        stage(raw_events(spark, data_dir)).select(*NAME_COLUMNS)
    )
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_mart(warehouse, DIM_PATIENT, patient_dimension(names_df))


@scratch_scope()
def fact_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return the event fact table: every event with its patient version."""
    staged_df = materialize_if_needed(stage(raw_events(spark, data_dir)))
    grouping = measure_patient_grouping(staged_df)
    fact_df = event_fact(
        staged_df,
        materialize_if_needed(patient_dimension(staged_df, patients=grouping)),
        grouping,
    )
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_mart(warehouse, models.FACT_EVENTS, fact_df)


@scratch_scope()
def fact_attendances(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Publish and return the attendance fact table: milestones, wait times and patient version."""
    fact_df = build_attendance_fact_from_raw(raw_events(spark, data_dir))
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    return _publish_mart(warehouse, models.FACT_ATTENDANCES, fact_df)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Build and publish all nine models; return each one's layer, materialization and row count."""
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    build_models(warehouse, raw_events(spark, data_dir))
    count_dfs = (
        _add_labels(
            _count_rows(warehouse, model),
            model=model.name,
            layer=model.layer,
            materialized=model.materialized,
        )
        for model in MODELS
    )
    return reduce(DataFrame.unionByName, count_dfs)


def rebuild_changed_models(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prefix: str = "release_",
) -> DataFrame:
    """Publish the draft models, then overwrite them with the release models.

    Returns each mart column's name, type and description from the catalog, plus its non-null count.
    """
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    for revision in (revisions.DRAFT_MODELS, revisions.RELEASE_MODELS):
        build_models(warehouse, raw_events(spark, data_dir), revision)
    marts = (
        model for model in revisions.RELEASE_MODELS if model.materialized == "table"
    )
    return reduce(
        DataFrame.unionByName, (_describe_columns(warehouse, mart) for mart in marts)
    )


def gated_build(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TS,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run a gated build under three policies in separate namespaces and report model statuses.

    'all' uses the unfiltered raw table. 'screened' drops rows with a null in a tested column or a
    future recorded timestamp. 'lenient' additionally downgrades uniqueness checks to warnings.
    """
    raw = raw_events(spark, data_dir)
    required_columns = [
        check.column_name for check in DECLARED_CHECKS if check.model == RAW
    ]
    valid_df = raw.dropna(subset=required_columns).where(~recorded_in_future(now))
    policies = {
        "all": (raw, DECLARED_CHECKS),
        "screened": (valid_df, DECLARED_CHECKS),
        "lenient": (valid_df, downgrade_to_warnings(DECLARED_CHECKS, "unique")),
    }
    tasks = []
    for run, policy in policies.items():
        warehouse = _open_warehouse(
            spark, warehouse_dir and f"{warehouse_dir}/{run}", f"{prefix}{run}_"
        )
        tasks.append(partial(_run_gated_build, run, warehouse, *policy, now))
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks))


def landing_to_marts(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_TS,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run the pipeline once, from landing files to tested marts; return the attendance facts."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    run_once(
        snapshot.landing(),
        lake,
        warehouse,
        run_ts,
        also_converted=[snapshot.converted()],
    )
    return warehouse.catalog.read(models.FACT_ATTENDANCES)


def catch_up_after_outage(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = SNAPSHOT_TS,
    warehouse_dir: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Process the full backlog with one injected failure per stage; return the event facts."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.continuing(snapshot)
    warehouse = _open_warehouse(spark, warehouse_dir, prefix)
    failing_lake = replace(
        lake,
        convert_ledger=fail_before_recording(lake.convert_ledger),
        raw=fail_during_write(lake.raw),
    )
    failing_dimension = {
        DIM_PATIENT.name: fail_during_write(warehouse.tables[DIM_PATIENT.name])
    }
    run_once(
        snapshot.landing(),
        failing_lake,
        replace(warehouse, tables={**warehouse.tables, **failing_dimension}),
        run_ts,
        also_converted=[snapshot.converted()],
        whole_backlog=True,
    )
    return warehouse.catalog.read(models.FACT_EVENTS)


def _open_warehouse(spark: SparkSession, root: str | None, prefix: str) -> Warehouse:
    return (
        Warehouse.at(spark, root, prefix)
        if root
        else Warehouse.in_scratch(spark, prefix)
    )


def _publish_view(
    warehouse: Warehouse, data_dir: str, *downstream_models: Model
) -> DataFrame:
    models_to_build = (STAGED_EVENTS, *downstream_models)
    build_models(
        warehouse, raw_events(warehouse.catalog.spark, data_dir), models_to_build
    )
    return warehouse.catalog.read(models_to_build[-1])


def _publish_mart(warehouse: Warehouse, model: Model, df: DataFrame) -> DataFrame:
    warehouse.tables[model.name].replace(df)
    warehouse.publish(model)
    return warehouse.catalog.read(model)


def _describe_columns(warehouse: Warehouse, model: Model) -> DataFrame:
    column_structs = (
        struct(
            lit(model.name).alias("model"),
            lit(column.name).alias("column_name"),
            lit(position).cast("long").alias("position"),
            lit(column.dataType).alias("data_type"),
            lit(column.description).alias("description"),
            count(column.name).alias("filled_rows"),
        )
        for position, column in enumerate(warehouse.catalog.columns(model), start=1)
    )
    stats_df = warehouse.catalog.read(model).agg(
        array(*column_structs).alias("columns")
    )
    return stats_df.select(inline("columns"))


def _run_gated_build(
    run: str,
    warehouse: Warehouse,
    raw: DataFrame,
    checks: Sequence[Check],
    now: datetime,
) -> DataFrame:
    statuses = build_with_gates(warehouse, raw, checks, now)
    null_count_df = raw.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
    report_dfs = (
        _add_labels(
            (
                null_count_df
                if statuses[model.name] == SKIPPED
                else _count_rows(warehouse, model)
            ),
            run=run,
            model=model.name,
            status=statuses[model.name],
        )
        for model in MODELS
    )
    return reduce(DataFrame.unionByName, report_dfs)


def _count_rows(warehouse: Warehouse, model: Model) -> DataFrame:
    return warehouse.catalog.read(model).agg(count("*").alias("row_count"))


def _add_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")
