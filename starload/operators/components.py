"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, long chains shrink geometrically, and a node's neighbours are only aggregated to
their minimum, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from starload.operators.joins import salted_join
from starload.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of `edges`, each from a `node` to a smaller `parent`.

    Returns one row per node, with `parent` set to the smallest node in its component. These root
    nodes have no row of their own.
    """
    edges = materialize(edges.select("node", "parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges, grandparents, ["parent"], "left")
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its smallest parent."""
    source_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined_df = salted_join(edges, _min_parents(edges), ["node"])
    return joined_df.select(
        source_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "member"))
    degrees = endpoints.groupBy("member").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
