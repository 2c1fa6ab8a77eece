"""Connected components by randomised contraction.

Implements Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration maps
every node to the node with the lowest hash among itself and its neighbours. This shrinks every component by a
constant factor in expectation and never adds edges, so even a path of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headgate.operators.keys import skew_safe_join
from headgate.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node linked to another by the undirected `(left, right)` edges.

    The component id is one of its nodes; the choice is arbitrary but deterministic.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_build_contraction_map(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
        )

    # Compose the mappings in reverse, smallest first, so each iteration's nodes are processed only once.
    components = edges.select(
        F.col("left").alias("node"), F.col("right").alias("component")
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(normalized.filter(F.col("left") != F.col("right")).distinct())


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), side).alias("rank"), F.col(side).alias("node"))
        for side in ("left", "right")
    ]
    return (
        edges.select(
            F.least(*endpoints).alias("target"),
            F.explode(F.array("left", "right")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("target")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in `col_name` using `mapping`, leaving unmapped nodes unchanged."""
    joined = skew_safe_join(df, mapping.toDF(col_name, "_moved_to"), [col_name], "left")
    return joined.withColumn(col_name, F.coalesce("_moved_to", col_name)).drop(
        "_moved_to"
    )
