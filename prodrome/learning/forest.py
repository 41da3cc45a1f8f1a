"""A hard-voting random forest. MLlib's random forest averages the trees' probabilities instead."""

import re
from collections.abc import Iterator

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.functions.ensembles import majority_vote
from prodrome.functions.trees import Node, forest_votes
from prodrome.functions.vectors import vector_entries
from prodrome.learning.base import (
    BinaryModel,
    ClassifierColumns,
    Outputs,
    Stage,
    declare_param,
)
from prodrome.operators.features import FEATURE_NAME
from prodrome.settings import DEFAULT_SEED

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_DEBUG_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\d+)"
)


class VotingForestModel(BinaryModel):
    """Predicts by majority vote. The raw prediction and probability are both ``[1 - p, p]`` for predicted class p."""

    nodes = declare_param("nodes", "the nodes of all trees", TypeConverters.identity)

    def getNodes(self) -> list[Node]:
        return [Node(*node) for node in self.getOrDefault(self.nodes)]

    def _evidence(self, features: Column) -> Column:
        return forest_votes(self.getNodes(), *vector_entries(features))

    def _outputs(self, ensemble_output: Column) -> Outputs:
        prediction = majority_vote(
            ensemble_output, len({node.tree_id for node in self.getNodes()})
        ).cast("double")
        return Outputs((1.0 - prediction, prediction), prediction, prediction)

    def table(self, feature_dictionary_df: DataFrame) -> DataFrame:
        """Return the forest's nodes with feature names, in the schema that ``score_with_forest`` expects."""
        nodes_df = create_literal_df(
            feature_dictionary_df.sparkSession,
            (node._asdict() for node in self.getNodes()),
            "tree_id bigint, node_no bigint, feature_index int, threshold double, vote int",
        )
        named_nodes_df = nodes_df.join(feature_dictionary_df, "feature_index", "left")
        return named_nodes_df.select(
            "tree_id", "node_no", *FEATURE_NAME, "threshold", "vote"
        )


class VotingForest(Stage, Estimator, ClassifierColumns, HasSeed):
    """Train MLlib trees with Gini impurity, each on its own bootstrap sample. All features are treated as continuous."""

    numTrees = declare_param("numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = declare_param(
        "maxDepth", "most splits between the root and a leaf", TypeConverters.toInt
    )
    maxBins = declare_param("maxBins", "most bins per feature", TypeConverters.toInt)
    featureSubsetStrategy = declare_param(
        "featureSubsetStrategy",
        "features tried per node: auto, all, sqrt, log2, onethird, a share or a count",
        TypeConverters.toString,
    )
    defaults = {
        "numTrees": 3,
        "maxDepth": 10,
        "maxBins": 32,
        "featureSubsetStrategy": "auto",
        "seed": DEFAULT_SEED,
    }

    def _fit(self, dataset: DataFrame) -> VotingForestModel:
        train_df = dataset.select(
            F.col(self.getFeaturesCol()).alias(
                "features", metadata={"continuous": True}
            ),
            F.col(self.getLabelCol()).alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        forest = RandomForestClassifier(
            **{name: self.getOrDefault(name) for name in self.defaults}
        ).fit(train_df)
        return self._copyValues(
            VotingForestModel(nodes=list(_parse_forest_nodes(forest)))
        )


def _parse_forest_nodes(forest: RandomForestClassificationModel) -> Iterator[Node]:
    """Parse and number the nodes in ``toDebugString``, the only view of the trees that MLlib exposes to Python.

    The trees are listed one after another, each in pre-order: node, left subtree, right subtree.
    """
    tree_id, stack = -1, []
    for match in _DEBUG_NODE_PATTERN.finditer(forest.toDebugString):
        if not stack:
            tree_id, stack = tree_id + 1, [1]
        node_no = stack.pop()
        if match["vote"]:
            yield Node(tree_id, node_no, vote=int(match["vote"]))
        else:
            yield Node(
                tree_id, node_no, int(match["feature"]), float(match["threshold"])
            )
            stack += [2 * node_no + 1, 2 * node_no]
