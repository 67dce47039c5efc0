"""Exact graph traversals whose iteration count is logarithmic in the path length.

Each iteration is materialized. This truncates the lineage and gives joins plain scans on both
sides, which adaptive query execution (AQE) can broadcast when small and split when skewed.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wardflow.operators.task_components import first_reachable
from wardflow.storage.scratch import materialize, materialize_if_needed


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns each ``node``, its ``component`` (the smallest node id in it) and the component ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is labelled with its
    lowest-ranked neighbour under a new pseudo-random ordering, and nodes with the same label are
    merged. In expectation, the graph shrinks by a constant factor per iteration regardless of its
    topology. This implementation also propagates labels transitively along the edges within a task,
    avoiding the many iterations that high-degree nodes and the last few edges would need.
    """
    graph = materialize(edges.toDF("a", "b"))
    label_mappings = []
    for seed in count():
        label_mappings.append(materialize(_compute_labels(graph, seed)))
        graph = materialize(_contract(graph, label_mappings[-1]))
        if graph.isEmpty():
            break

    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        joined_df = label_mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined_df.select("node", coalesce("final", "label").alias("label"))
    labels = materialize_if_needed(labels)
    components = materialize_if_needed(
        labels.groupBy("label").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
    )
    return labels.join(components, "label").drop("label")


def _compute_labels(graph: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("node")).alias(
            name
        )
        for name in ("a", "b")
    ]
    ranked_edges = graph.select(endpoints)
    output_schema = ranked_edges.select("a.node", col("a").alias("first")).schema
    candidates = ranked_edges.mapInArrow(first_reachable, output_schema)
    return candidates.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled_edges = graph.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    return (
        relabelled_edges.where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root, given a two-column table of each ``node`` and its single ``parent``.

    Adds ``root``, the first ancestor without a parent, and ``depth``, the number of edges to it.
    Both are null if the path leads to a cycle. Uses pointer jumping, which doubles the distance
    covered on each iteration.
    """
    unresolved_df = materialize(edges.toDF("node", "parent")).withColumns(
        {"root": col("parent"), "depth": lit(1).cast("long"), "done": lit(False)}
    )
    resolved_dfs = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df)
        ancestors = all_nodes.drop("parent").toDF(
            "root", "next_root", "next_depth", "next_done"
        )
        updated_df = unresolved_df.join(ancestors, "root", "left").select(
            "node",
            "parent",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            coalesce("next_done", lit(True)).alias("done"),
        )
        updated_df = materialize(updated_df)
        resolved_count, total_count = updated_df.agg(
            count_if("done"), F.count("*")
        ).first()
        resolved_dfs.append(updated_df.where("done"))
        unresolved_df = updated_df.where(~col("done"))
        # A chain has a node at every depth, so if an iteration resolves none, only cycles remain.
        if resolved_count in (0, total_count):
            break

    cyclic_df = unresolved_df.withColumns({"root": lit(None), "depth": lit(None)})
    return reduce(DataFrame.unionByName, [*resolved_dfs, cyclic_df]).drop("done")
