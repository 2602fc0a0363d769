"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows with the logarithm of the longest path. Each
step is an aggregation and a skew-resistant join, so no task holds a component or an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from wardlens.functions.aggregates import varies
from wardlens.operators.joins import Join, choose_join_strategy, salted_join
from wardlens.runtime.workspace import materialize


def link_by_shared_keys(memberships: DataFrame, node_col: str, key: str) -> DataFrame:
    """Connect nodes that share a key, with an edge from each to the smallest node for that key."""
    members = materialize(memberships.select(col(node_col).alias("high"), key))
    hubs = members.groupBy(key).agg(
        F.min("high").alias("low"), varies("high").alias("is_shared")
    )
    shared_keys = hubs.filter("is_shared").drop("is_shared")
    return salted_join(members, shared_keys, on=[key], how="inner").select(
        "high", "low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node in a two-column edge list.

    The root of a component is its smallest node.
    """
    edges = materialize(_canonicalize_edges(edges, *edges.columns))
    join = choose_join_strategy(edges)
    while not _has_converged(edges):
        edges = materialize(_large_star(edges, join))
        edges = materialize(_small_star(edges, join))
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return edges.filter(col(src) != col(dst)).select(*endpoints).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join(edges, min_neighbours, on=["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join(edges, _get_min_neighbours(edges), on=["high"])
    member = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined.withColumn("member", member), "member", "lowest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    high_nodes = edges.select(col("high").alias("node"), lit(True).alias("is_high"))
    endpoints = high_nodes.union(edges.select("low", lit(False)))
    is_unconverged = (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    return endpoints.groupBy("node").agg(is_unconverged).filter("unsettled").isEmpty()
