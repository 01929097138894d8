"""Connected components of an undirected graph using iterative contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.plans.joins import build_hot_key_predicate, salted_lookup_join
from moodline.plans.workspace import Scratch, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by its smallest node.

    Each iteration points every node at its smallest neighbour and contracts each resulting tree to its root.
    A node is merged within two iterations, so the iteration count is logarithmic in the number of nodes,
    regardless of graph diameter. Neighbours are aggregated rather than collected into lists, and joins on
    the root of a giant component are salted.

    Intermediate results are written as tables and deleted once the next one is written. A checkpoint would
    retain its plan's size estimate, which every self-join squares until planning alone takes minutes.
    """
    with Scratch() as scratch:
        edges = scratch.keep(_normalize_edges(input_edges))
        root_mappings = []
        while not root_mappings or not edges.isEmpty():
            root_mappings.append(roots := _find_roots(edges, scratch))
            previous_edges, edges = edges, scratch.keep(
                _normalize_edges(_relabel(edges, ["a", "b"], roots))
            )
            scratch.free(previous_edges)
        components = root_mappings.pop()
        for mapping in reversed(root_mappings):
            components = scratch.keep(_relabel(mapping, ["root"], components))
        return materialize(components.withColumnRenamed("root", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge so that `a` < `b`, dropping self-loops and duplicates."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()


def _find_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Set each node's parent to the minimum of itself and its neighbours, then find roots by pointer jumping."""
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a")
    parents = scratch.keep(endpoints.groupBy("node").agg(F.min("a").alias("root")))
    while True:
        pointers = parents.select("node", "root", F.col("root").alias("before"))
        previous_parents = parents
        parents = scratch.keep(_relabel(pointers, ["root"], pointers))
        scratch.free(previous_parents)
        if parents.filter(F.col("root") != F.col("before")).isEmpty():
            return parents.select("node", "root")


def _relabel(
    materialized_df: DataFrame, node_cols: list[str], roots: DataFrame
) -> DataFrame:
    """Replace the nodes in `node_cols` of a materialized DataFrame with their roots."""
    result = materialized_df
    for node_col in node_cols:
        root_lookup = roots.select(
            F.col("node").alias(node_col), F.col("root").alias("_root")
        )
        is_hot = build_hot_key_predicate(materialized_df, [node_col])
        joined = salted_lookup_join(
            result,
            root_lookup,
            [node_col],
            is_hot=is_hot,
            spread=F.struct(*materialized_df.columns),
        )
        result = joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
            *materialized_df.columns
        )
    return result
