"""Identity resolution: cluster the patient ids that corrections link to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardflow.operators.graph import connected_components
from wardflow.operators.joins import materialized_lookup_join
from wardflow.operators.screen import candidates
from wardflow.schema import UNIDENTIFIED_PATIENT
from wardflow.storage.scratch import materialize_if_needed


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Return each identified ``patient_id`` with its ``cluster_id`` and ``cluster_size``.

    Two ids are linked if the same event of the same attendance was delivered under both.
    ``cluster_id`` is the smallest patient id in the cluster.
    """
    identified = raw.where(col("patient_id") != UNIDENTIFIED_PATIENT)
    clusters = connected_components(_build_correction_edges(identified))
    patient_ids = identified.select("patient_id").distinct()
    return patient_ids.join(clusters, col("patient_id") == col("node"), "left").select(
        "patient_id",
        coalesce("component", "patient_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def rekey_by_person(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each ``patient_key`` with its cluster id, or null if it has no cluster."""
    cluster_lookup = clusters.select(
        col("patient_id").alias("patient_key"), "cluster_id"
    )
    joined = materialized_lookup_join(df, cluster_lookup, ["patient_key"])
    return joined.withColumn("patient_key", col("cluster_id")).select(*df.columns)


def _build_correction_edges(raw: DataFrame) -> DataFrame:
    """Link each patient id of a re-keyed event to that event's smallest patient id.

    This gives the same connected components as linking all pairs.
    """
    event_keys = ["event_id", "attendance_id"]
    deliveries = raw.dropna(subset=event_keys).select(*event_keys, "patient_id")
    rekeyed = materialize_if_needed(
        deliveries.groupBy(*event_keys)
        .agg(
            F.min("patient_id").alias("least_id"),
            F.max("patient_id").alias("greatest_id"),
        )
        .where(col("least_id") != col("greatest_id"))
    )
    corrected = candidates(deliveries, rekeyed.select(event_keys)).join(
        rekeyed, event_keys
    )
    edges = corrected.select("least_id", "patient_id")
    return edges.where(col("least_id") != col("patient_id")).distinct()
