"""Record linkage queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.linkage.amendments import find_amendment_roots
from wardflow.linkage.duplicates import find_probable_duplicates
from wardflow.linkage.identity import build_identity_clusters, rekey_by_person
from wardflow.plans.queries import attendance_outcomes
from wardflow.plans.staging import stage_stored
from wardflow.reports.patients import link_attendances
from wardflow.sources.snapshot import Snapshot, raw_events


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that corrections link, directly or transitively."""
    return build_identity_clusters(raw_events(spark, data_dir))


def match_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of probable duplicate patient ids that no correction links yet."""
    raw = raw_events(spark, data_dir)
    return find_probable_duplicates(stage_stored(raw), build_identity_clusters(raw))


def reattendances_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reattendances across a person's linked ids, so returns under a new id are included."""
    clusters = build_identity_clusters(raw_events(spark, data_dir))
    attendances = rekey_by_person(attendance_outcomes(spark, data_dir), clusters)
    return link_attendances(attendances).withColumnRenamed("patient_key", "cluster_id")


def amendment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each landed amendment back to its original event."""
    return find_amendment_roots(Snapshot(spark, data_dir).table("landing_lines"))
