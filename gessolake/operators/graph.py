"""Connected components and PageRank, implemented with iterative joins and aggregations.

Undirected edges are represented as rows ``(a, b)`` of node ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from gessolake.operators.skew import (
    SALT,
    hot_key_condition,
    lookup_join,
    replicate_hot_keys,
    add_salt,
)
from gessolake.workspace import (
    cached,
    materialise,
    partitions_for,
    materialise_if_large,
)

CHECKPOINT_INTERVAL = 5


def build_star_edges(
    members: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Connect nodes that share a key to their minimum node id, giving n - 1 edges for n nodes."""
    hubs = (
        members.groupBy(*keys)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_greatest"))
        .filter(col("b") != col("_greatest"))
        .select(*keys, "b")
    )
    edges = lookup_join(members, materialise_if_large(hubs), keys).select(
        col(node_col).alias("a"), "b"
    )
    return edges.filter(col("a") != col("b"))


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative of its component, in column ``name``.

    In each iteration, every node takes the label of the first-ranked node among itself and its
    neighbours, and nodes with the same label are contracted. The ranking is re-randomised each
    time, so the graph shrinks by a constant factor regardless of topology: even a path graph needs
    only a logarithmic number of iterations
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    edges = _materialise_edges(edges)
    while not edges.isEmpty():
        mapping = materialise_if_large(_choose_labels(edges, len(mappings)))
        edges = _materialise_edges(
            _relabel(_relabel(edges, "a", mapping), "b", mapping, profile=edges)
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "name")
    for previous_mapping in reversed(mappings):
        labels = materialise(_relabel(previous_mapping, "name", labels))
    return labels


def assign_clusters(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the minimum id and size of each node's connected component to distinct ``nodes``."""
    labels = label_connected_components(edges)
    components = labels.groupBy("name").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = (
        lookup_join(labels, components, "name")
        .drop("name")
        .withColumnRenamed("node", node_col)
    )
    return nodes.join(assignments, node_col, "left").withColumns(
        {
            "cluster_id": coalesce("cluster_id", node_col),
            "cluster_size": coalesce("cluster_size", lit(1)),
        }
    )


def _materialise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialise(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _choose_labels(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", explode("ends").alias("name"))
    # The first iteration orders by id, which contracts each star from build_star_edges in one step.
    ordering = xxhash64("name", lit(iteration)) if iteration else col("name")
    return candidates.groupBy("node").agg(min_by("name", ordering).alias("name"))


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    joined = lookup_join(
        df, mapping.toDF(column, "_new"), column, "left", profile=profile
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def bipartite_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over distinct undirected edges ``(left, right, weight)``.

    Returns ``is_left``, ``node`` and ``score``, with scores summing to 1. Edges are partitioned and
    sorted once, so each iteration shuffles only scores. To handle skew, a hot node's edges are
    salted across partitions and its score is replicated to each.
    """
    node_keys = ["is_left", "node"]
    edges = materialise(edges)
    directed_edges = (
        edges.select(lit(True), "left", "right", "weight")
        .union(edges.select(lit(False), "right", "left", "weight"))
        .toDF(*node_keys, "to", "weight")
    )
    out_weights = materialise(
        directed_edges.groupBy(*node_keys).agg(F.sum("weight").alias("total"))
    )
    uniform_score = 1 / max(out_weights.count(), 1)
    transitions = lookup_join(directed_edges, out_weights, node_keys).select(
        *node_keys, "to", (col("weight") / col("total")).alias("share")
    )

    is_hot = hot_key_condition(directed_edges, node_keys)
    keys = node_keys if is_hot is None else [*node_keys, SALT]
    transitions = (
        transitions if is_hot is None else add_salt(transitions, is_hot, ["to"])
    )
    scores = out_weights.select(*node_keys, lit(uniform_score).alias("score"))
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    transitions = transitions.repartition(
        partitions_for(directed_edges), *keys
    ).sortWithinPartitions(*keys)
    with cached(transitions):
        for iteration in range(1, iterations + 1):
            source_scores = (
                scores if is_hot is None else replicate_hot_keys(scores, is_hot)
            )
            scores = (
                transitions.join(source_scores.hint("merge"), keys)
                .groupBy((~col("is_left")).alias("is_left"), col("to").alias("node"))
                .agg(new_score.alias("score"))
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialise(scores)
    return scores
