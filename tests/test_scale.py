"""Query plan tests for scalability: shuffle counts, column pruning and skew handling."""

import re

import pytest

from tests.support import at, delivery, make_raw_df, settings
from wardflow.operators.skew import HEAVY_KEY_ROWS
from wardflow.plans import queries as plans
from wardflow.plans.facts import attendance_rollup, event_fact
from wardflow.plans.patients import patient_dimension, with_patient_version
from wardflow.plans.staging import stage
from wardflow.reports import queries as reports
from wardflow.sources.snapshot import raw_events
from wardflow.storage.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def staged(spark, samples):
    return materialize(stage(raw_events(spark, str(samples / "sf0.001"))))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("model", [patient_dimension, attendance_rollup])
def test_model_uses_one_shuffle_and_no_join(plan_of, staged, model):
    plan = plan_of(model(staged))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_event_fact_uses_one_shuffle_and_no_join(plan_of, staged):
    plan = plan_of(event_fact(staged, materialize(patient_dimension(staged))))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_crowding_at_arrival_avoids_self_join(spark, samples, plan_of):
    assert "Join" not in plan_of(
        reports.crowding_at_arrival(spark, str(samples / "sf0.001"))
    )


def test_outcomes_use_partial_aggregation_and_column_pruning(spark, samples, plan_of):
    outcomes_df = plans.attendance_outcomes(spark, str(samples / "sf0.001"))
    plan = plan_of(outcomes_df)
    assert (
        count_shuffles(plan)
        == len(re.findall(r"Exchange .*\n.*partial_max", plan))
        == 2
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(outcomes_df, "formatted"))
    assert "patient_name" not in read_schema and "source_filename" not in read_schema


def test_audit_shares_file_scans_across_as_of_times(spark, samples, plan_of):
    def count_scans(num_timestamps: int) -> int:
        as_of_times = [at(days=day) for day in range(num_timestamps)]
        audit_df = plans.attendances_as_known_at(
            spark, str(samples / "sf0.001"), as_of_times
        )
        return plan_of(audit_df).count("FileScan")

    assert count_scans(12) == count_scans(1)


def test_skewed_dimension_key_is_split_even_for_single_event(spark, plan_of):
    name_changes = [
        delivery(f"e{n}", event_ts=at(n), patient_name=f"name {n}") for n in range(50)
    ]
    dimension_df = materialize(
        patient_dimension(stage(make_raw_df(spark, name_changes)))
    )
    with settings(spark, {HEAVY_KEY_ROWS: "10"}):
        enriched_df = with_patient_version(
            stage(make_raw_df(spark, name_changes[:1])), dimension_df, "event_ts"
        )
    assert "_slice" in plan_of(enriched_df)
