"""Connected components by randomised contraction, implemented with DataFrame operations.

Each round labels every node with the lowest-hash node within two hops, then merges nodes that share a
label. This shrinks any graph by a constant factor on average and collapses a star or clique to one node,
so the number of rounds is logarithmic in the length of the longest path.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node that has an edge to another node.

    `edges` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Each component is labelled deterministically with one of its nodes.

    Each step is materialized to shared storage, so losing an executor costs at most one step. Edges of
    high-degree nodes are aggregated before the shuffle, and every join is between materialized tables,
    which lets adaptive query execution split skewed keys across tasks.
    """
    graph = _normalize_edges(edges)
    labels_by_round = []
    while not graph.isEmpty():
        labels = _find_representatives(graph, seed=len(labels_by_round))
        labels_by_round.append(labels)
        graph = _normalize_edges(
            graph.join(labels.toDF("a", "new_a"), "a")
            .join(labels.toDF("b", "new_b"), "b")
            .select("new_a", "new_b")
        )
    if not labels_by_round:
        return graph.toDF("node", "component")
    return materialize(
        reduce(_relabel_components, reversed(labels_by_round)), "components"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize(
        valid_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _find_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Set each node's `component` to the lowest-hash node within two hops."""

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        representative = F.min_by("component", F.xxhash64("component", F.lit(seed)))
        return materialize(
            candidates.groupBy("node").agg(representative.alias("component")), "leaders"
        )

    directed_edges = graph.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    one_hop_labels = select_min_hash_label(
        directed_edges.select(
            "node", F.explode(F.array("node", "neighbour")).alias("component")
        )
    )
    return select_min_hash_label(
        directed_edges.join(
            one_hop_labels.withColumnRenamed("node", "neighbour"), "neighbour"
        )
    )


def _relabel_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "renamed"), "component", "left")
    return joined.select("node", F.coalesce("renamed", "component").alias("component"))
