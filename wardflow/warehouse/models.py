"""Definitions and catalog descriptions for the nine models, in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wardflow.plans.facts import attendance_fact, event_fact
from wardflow.plans.patients import patient_dimension
from wardflow.plans.staging import stage_stored
from wardflow.schema import ARRIVAL, HOME, REVIEW, TRIAGE

RAW = "raw"


@dataclass(frozen=True)
class Model:
    """A table built by applying ``plan`` to the ``reads`` inputs, or a view defined by ``select``.

    Staging is both: every downstream model reads it, so it is materialized once and exposed as a
    view. The ``{staged}`` placeholder in ``select`` refers to that materialized data. In a gated
    build, a model is only built once everything in ``depends_on`` has passed. A plan that reads
    the staged events also receives patient key skew information as ``patients``.
    """

    name: str
    layer: str
    description: str
    depends_on: Sequence[str]
    reads: Sequence[str]
    plan: Callable[..., DataFrame] | None = None
    select: str | None = None
    checked_as: str | None = None
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    def describe(self, column: str) -> str:
        """Return the model-specific column description, falling back to the shared default."""
        return self.column_descriptions.get(column) or COLUMN_DESCRIPTIONS[column]

    @property
    def materialized(self) -> str:
        return "view" if self.select else "table"


STAGED_EVENTS = Model(
    "stg_ed_events",
    "staging",
    "The most recently recorded version of every event, in standard letter case.",
    depends_on=[RAW],
    plan=stage_stored,
    reads=[RAW],
    select="SELECT * FROM {staged}",
    checked_as="stage_events",
)

ATTENDANCE_KEYS = Model(
    "int_fact_ed_events_as_attendances",
    "intermediate",
    "Each combination of attendance, system and patient that the events name.",
    depends_on=[STAGED_EVENTS.name],
    reads=[STAGED_EVENTS.name],
    select="SELECT DISTINCT attendance_id, source_system, patient_key FROM {staged}",
)


def _define_milestone_model(milestone: str, event_type: str) -> Model:
    return Model(
        f"int_fact_ed_events_max_{milestone}",
        "intermediate",
        f"The time of the most recently recorded {event_type} of each attendance.",
        depends_on=[STAGED_EVENTS.name],
        reads=[STAGED_EVENTS.name],
        select=(
            f"SELECT attendance_id, max(struct(recorded_ts, event_ts)).event_ts AS {milestone}_ts "
            f"FROM {{staged}} WHERE event_type = '{event_type}' GROUP BY attendance_id"
        ),
    )


LATEST_ARRIVAL = _define_milestone_model("arrival", ARRIVAL)
LATEST_TRIAGE = _define_milestone_model("triage", TRIAGE)
LATEST_REVIEW = _define_milestone_model("clinic_review", REVIEW)
LATEST_DISCHARGE = _define_milestone_model("discharge", HOME)

INTERMEDIATE = (
    ATTENDANCE_KEYS,
    LATEST_ARRIVAL,
    LATEST_TRIAGE,
    LATEST_REVIEW,
    LATEST_DISCHARGE,
)

DIM_PATIENT = Model(
    "dim_patient",
    "mart",
    "One row per period in which a patient was known under one name.",
    depends_on=[STAGED_EVENTS.name],
    plan=patient_dimension,
    reads=[STAGED_EVENTS.name],
    checked_as="dim_patient",
)

FACT_EVENTS = Model(
    "fact_ed_events",
    "mart",
    "One row per event, with the patient version that was valid when it happened.",
    depends_on=[STAGED_EVENTS.name, DIM_PATIENT.name],
    plan=event_fact,
    reads=[STAGED_EVENTS.name, DIM_PATIENT.name],
    checked_as="fact_events",
)

# Covers the five intermediate views, but computes all four milestones in one pass over staging.
FACT_ATTENDANCES = Model(
    "fact_ed_attendances",
    "mart",
    "One row per attendance, system and patient, with the latest recorded milestones and waits.",
    depends_on=[*(model.name for model in INTERMEDIATE), DIM_PATIENT.name],
    plan=attendance_fact,
    reads=[STAGED_EVENTS.name, DIM_PATIENT.name],
    checked_as="fact_attendances",
)

MODELS = (STAGED_EVENTS, *INTERMEDIATE, DIM_PATIENT, FACT_EVENTS, FACT_ATTENDANCES)

COLUMN_DESCRIPTIONS = {
    "event_id": "Names one event; its redeliveries and corrections share it.",
    "attendance_id": "Names one visit to the emergency department.",
    "patient_key": "The id that the sender uses for the patient.",
    "patient_sk": "Key of one version of a patient; joins the facts to dim_patient.",
    "patient_name": "The name during this version, in lower case.",
    "from_dttm": "When the version began (UTC).",
    "to_dttm": "One millisecond before the next version began (UTC); null for the current one.",
    "event_type": "The step of care that the event reports, in upper case.",
    "event_ts": "When the event happened (UTC).",
    "recorded_ts": "When the sender entered the event (UTC); the latest entry counts.",
    "source_system": "The sender, one per hospital site, in upper case.",
    "arrival_ts": "When the patient arrived (UTC).",
    "triage_ts": "When triage was completed (UTC).",
    "review_ts": "When the clinical review began (UTC).",
    "discharge_ts": "When the patient was discharged home (UTC).",
    "arrival_to_triage_mins": "Minute boundaries crossed from arrival to triage.",
    "arrival_to_review_mins": "Minute boundaries crossed from arrival to review.",
    "arrival_to_discharge_mins": "Minute boundaries crossed from arrival to discharge.",
}
