"""Distributed connected components, computed without collecting the graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from staygrade.llm.frames import MAX_BROADCAST_KEYS, join_groups
from staygrade.sources.scratch import materialize


def connected_components(
    pairs_df: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id, component_id``, mapping each non-root node to its component's smallest id.

    ``pairs_df`` is an undirected edge list with two id columns. In each iteration, a node picks its
    smallest neighbour as its parent, shortcuts to its grandparent, and rewires its other edges to
    the parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components"). The number of iterations is polylogarithmic in the size of the largest
    component, and each iteration is materialized.

    Edges are partitioned by their larger endpoint only, so the centre of a large star is not a hot
    key in that shuffle. The join on the smaller endpoint is salted once more than
    ``broadcast_keys`` nodes have a parent.
    """
    edges_df = _with_parents(pairs_df)
    while True:
        is_parent_edge = col("low") == col("parent")
        parents_df = edges_df.filter(is_parent_edge).selectExpr(
            "high AS low", "parent AS above"
        )
        joined_df = join_groups(
            edges_df, parents_df, ["low"], "high", broadcast_keys, "left"
        )
        if joined_df.filter(~is_parent_edge | col("above").isNotNull()).isEmpty():
            return edges_df.selectExpr("high AS doc_id", "low AS component_id")
        endpoint = when(is_parent_edge, col("high")).otherwise(col("parent"))
        edges_df = _with_parents(joined_df.select(endpoint, coalesce("above", "low")))


def _with_parents(pairs_df: DataFrame) -> DataFrame:
    edges_df = (
        pairs_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    return materialize(
        edges_df.withColumn("parent", F.min("low").over(Window.partitionBy("high")))
    )
