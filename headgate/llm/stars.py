"""Connected components for graphs that are already close to a star forest.

Uses the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A
star of any size needs no iterations, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.operators.keys import skew_safe_join
from headgate.storage.scratch import materialize


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node in its component, given `(node, parent)` edges with `parent < node`.

    The smallest node itself has no output row.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its parent's smallest parent, if there is one."""
    joined = skew_safe_join(
        edges, _min_parents(edges).toDF("parent", "least"), ["parent"], "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("edges > 1 AND is_child = 1").count() == 0
