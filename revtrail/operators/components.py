"""Connected components of an undirected graph.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020). Each pass merges every node into its neighbour with the lowest hash, which shrinks any graph by a
constant factor in expectation. The expected number of passes is therefore logarithmic, and the total work linear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from revtrail.operators.combine import join_group_aggregate
from revtrail.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its smallest node."""
    edges = edges.toDF("a", "b")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage(_find_merge_targets(edges, salt=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    # Compose the mappings in reverse, starting from the smallest, so that each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        target_labels = labels.toDF("target", "final")
        labels = mapping.join(target_labels, "target", "left").select(
            "node", coalesce("final", "target").alias("target")
        )
    labels = stage(labels)
    component_ids = labels.groupBy("target").agg(F.min("node").alias("component"))
    return join_group_aggregate(labels, component_ids, ["target"], "inner").select(
        "node", "component"
    )


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(name, lit(salt)).alias("rank"), col(name).alias("id"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.rank").alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace edge endpoints with their merge targets, dropping self-loops and duplicate edges."""
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    non_loops = remapped.where(col("new_a") != col("new_b"))
    return non_loops.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
