"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (SoCC 2014). Neither step increases the edge count,
and after logarithmically many iterations each component is a star rooted at its smallest node. Each step is an
aggregation and a join, so adjacency lists are never collected and a high-degree node is split like any skewed join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from revtrail.llm.execution import materialize
from revtrail.operators.combine import join_group_aggregate


def star_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its smallest node.

    The smallest nodes themselves are omitted. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").where(col("a") != col("b"))
    edges = materialize(
        valid_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. A node missing from ``components`` maps to itself."""
    lookup = components.toDF("_node", "_component")
    joined = df.join(lookup, col(node_col) == col("_node"), "left")
    return joined.withColumn(output_col, coalesce("_component", node_col)).drop(
        *lookup.columns
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_group_aggregate(edges, min_neighbours, ["low"]).select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_group_aggregate(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("smallest")),
        ["high"],
        "inner",
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
