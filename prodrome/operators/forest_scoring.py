"""Score a long-format feature table with a stored forest using hard majority voting."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.functions.ensembles import majority_vote
from prodrome.functions.trees import Node, forest_votes
from prodrome.operators.encoding import FeatureSpace
from prodrome.operators.features import FEATURE_COLUMNS, FEATURE_KEY
from prodrome.operators.joins import Lookup
from prodrome.operators.ordering import index_distinct_rows
from prodrome.sources.scratch import pin, checkpoint_with_metrics

# Forests up to this size are embedded in the query plan. Larger ones are traversed with joins.
MAX_EMBEDDED_NODES = 200_000

_IS_SPLIT_SQL = "event_source IS NOT NULL AND feature IS NOT NULL AND threshold IS NOT NULL AND NOT isnan(threshold)"
_DICTIONARY_SCHEMA = "event_source string, feature string, feature_index int"


def score_with_forest(
    features: DataFrame,
    forest_nodes: DataFrame,
    max_embedded_nodes: int = MAX_EMBEDDED_NODES,
) -> DataFrame:
    """Return the ``votes`` for class 1, the number of ``trees`` and the ``prediction`` for each patient.

    Missing features default to 0. A traversal that reaches a missing or incomplete node casts no vote,
    but its tree still counts towards the total.
    """
    tree_indices, num_trees = index_distinct_rows(
        forest_nodes.select("tree_id"), "tree_no"
    )
    valid_nodes = forest_nodes.where(
        f"node_no >= 1 AND (vote IS NOT NULL OR {_IS_SPLIT_SQL})"
    )
    node_rows = valid_nodes.limit(max_embedded_nodes + 1).collect()
    if len(node_rows) <= max_embedded_nodes:
        votes = _traverse_embedded_trees(features, node_rows)
    else:
        votes = _traverse_with_joins(
            features, valid_nodes.join(tree_indices, "tree_id"), num_trees
        )
    return votes.select(
        "patient_id",
        "votes",
        F.lit(num_trees).alias("trees"),
        majority_vote(F.col("votes"), num_trees).alias("prediction"),
    )


def _traverse_embedded_trees(features: DataFrame, node_rows: list[Row]) -> DataFrame:
    """Encode the features used in splits as one row per patient, and evaluate all trees on that row."""
    split_features = sorted(
        {(row.event_source, row.feature) for row in node_rows if row.vote is None}
    )
    feature_to_index = {name: index for index, name in enumerate(split_features)}
    entries = [
        {"event_source": source, "feature": feature, "feature_index": index}
        for (source, feature), index in feature_to_index.items()
    ]
    nodes = [
        Node(
            row.tree_id,
            row.node_no,
            feature_to_index.get((row.event_source, row.feature)),
            row.threshold,
            row.vote,
        )
        for row in node_rows
    ]
    space = FeatureSpace(
        create_literal_df(features.sparkSession, entries, _DICTIONARY_SCHEMA),
        len(entries),
    )
    votes = forest_votes(nodes, F.col("feature_indices"), F.col("feature_values"))
    return space.encode(features).withColumn("votes", votes)


def _traverse_with_joins(
    features: DataFrame, indexed_nodes: DataFrame, num_trees: int
) -> DataFrame:
    """Traverse every tree for every patient with iterative joins, descending one level per iteration."""
    features = pin(features.select(FEATURE_COLUMNS))
    node_lookup = Lookup(indexed_nodes, ["tree_no", "node_no"])
    patients = features.select("patient_id").distinct()
    frontier = patients.selectExpr(
        "patient_id",
        f"explode(sequence(0L, {num_trees - 1})) AS tree_no",
        "1L AS node_no",
    )
    votes = patients.withColumn("vote", F.lit(0))
    while True:
        current_nodes, metrics = checkpoint_with_metrics(
            node_lookup.join(frontier), unfinished=F.count_if(F.isnull("vote"))
        )
        votes = votes.unionByName(
            current_nodes.where("vote = 1").select("patient_id", "vote")
        )
        if not metrics["unfinished"]:
            return votes.groupBy("patient_id").agg(
                F.sum("vote").cast("int").alias("votes")
            )
        child_expr = "try_add(try_multiply(node_no, 2), int(coalesce(feature_value, 0) > threshold)) AS node_no"
        split_nodes = current_nodes.where("vote IS NULL").join(
            features, FEATURE_KEY, "left"
        )
        frontier = split_nodes.selectExpr("patient_id", "tree_no", child_expr)
