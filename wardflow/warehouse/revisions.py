"""Draft and release mart definitions, used to test deploying changes over an existing build."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from wardflow.operators.skew import Grouping
from wardflow.plans.patients import patient_dimension, with_patient_version
from wardflow.warehouse.models import (
    DIM_PATIENT,
    FACT_ATTENDANCES,
    FACT_EVENTS,
    MODELS,
    Model,
)

_STEPS = ("review", "triage", "discharge")


def _override_models(*overrides: Model) -> list[Model]:
    by_name = {model.name: model for model in overrides}
    return [by_name.get(model.name, model) for model in MODELS]


def _override_wait_descriptions(*labels: str) -> Model:
    descriptions = {
        f"arrival_to_{milestone}_mins": f"time in minutes between arrival and {label}"
        for milestone, label in zip(_STEPS, labels)
    }
    return replace(FACT_ATTENDANCES, column_descriptions=descriptions)


def _build_events_with_names(
    staged: DataFrame, dimension: DataFrame, patients: Grouping
) -> DataFrame:
    return with_patient_version(staged, dimension, "event_ts", patients=patients)


def _build_dimension_with_current_flag(
    staged: DataFrame, patients: Grouping
) -> DataFrame:
    dimension = patient_dimension(staged, patients=patients)
    return dimension.withColumn("is_current", isnull("to_dttm"))


# Exposes patient names in the event facts and describes all three wait times as time to review.
DRAFT_MODELS = _override_models(
    replace(FACT_EVENTS, plan=_build_events_with_names),
    _override_wait_descriptions("review", "review", "review"),
)

# Fixes both draft issues and flags each patient's current version.
RELEASE_MODELS = _override_models(
    replace(
        DIM_PATIENT,
        plan=_build_dimension_with_current_flag,
        column_descriptions={"is_current": "Whether the version has not ended."},
    ),
    _override_wait_descriptions(*_STEPS),
)
