"""Connected components of an arbitrary graph, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations is roughly logarithmic in the graph diameter, and the edge count never grows.
Neighbourhoods are reduced by aggregation, so even a node with a third of all edges does not cause
a skew bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two non-null columns, the endpoints of an undirected edge. Root nodes have
    no output row of their own.
    """
    src, dst = input_edges.columns
    edges = materialise(
        input_edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_dimension(edges, _min_neighbours(edges), ["high"], "inner")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.sum("is_high").alias("down")
    )
    return degrees.where((F.col("down") > 0) & (F.col("edges") > 1)).isEmpty()
