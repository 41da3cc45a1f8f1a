"""Distributed connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.tables import build_lookup
from prodrome.sources.scratch import checkpoint_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every node connected to another node in a two-column edge list.

    Each iteration labels every node with the first-ranked node among itself and its neighbours, then contracts
    nodes that share a label. The graph shrinks geometrically, and the neighbours of high-degree nodes are
    aggregated map-side before the shuffle. Each component is labelled with the id of one of its nodes.
    """
    edges_df = edges_df.toDF("id", "other")
    label_dfs = []
    while True:
        canonical_df = edges_df.select(
            F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")
        )
        edges_df, metrics = checkpoint_with_metrics(
            canonical_df.where("id != other").distinct(), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        symmetric_df = edges_df.union(edges_df.select("other", "id"))
        min_priority = F.min(
            F.least(
                _node_priority("id", len(label_dfs)),
                _node_priority("other", len(label_dfs)),
            )
        )
        label_lookup = build_lookup(
            symmetric_df.groupBy("id").agg(min_priority["node"].alias("component")),
            "id",
        )
        label_dfs.append(label_lookup.table)
        for _ in range(2):
            edges_df = label_lookup.join(edges_df).select(
                F.col("other").alias("id"), F.col("component").alias("other")
            )

    components_df = label_dfs.pop() if label_dfs else edges_df.toDF("id", "component")
    for label_df in reversed(label_dfs):
        lookup = build_lookup(components_df.toDF("component", "merged"), "component")
        components_df = lookup.join(label_df, "left").select(
            "id", F.coalesce("merged", "component").alias("component")
        )
    return components_df


def _node_priority(node_col: str, iteration: int) -> Column:
    """Rank nodes by id at first, which contracts stars centred on their lowest id, then by a per-iteration hash."""
    sort_key = F.xxhash64(node_col, F.lit(iteration)) if iteration else F.lit(0)
    return F.struct(sort_key.alias("order"), F.col(node_col).alias("node"))
