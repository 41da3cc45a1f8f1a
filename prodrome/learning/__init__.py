"""Spark ML stages for labelled vectors. They support ``Pipeline``, ``CrossValidator`` and ML persistence."""

from prodrome.learning.descent import GradientDescentLogistic
from prodrome.learning.forest import VotingForest, VotingForestModel
from prodrome.learning.logistic import (
    BaggedLogisticRegression,
    LogisticEnsembleModel,
    plain_logistic,
)
from prodrome.learning.stages import FeatureRange, FeatureSubset, TopFeatures
from prodrome.learning.training_set import TrainingSet
from prodrome.learning.validation import Search, evaluate, grid_search, out_of_fold

__all__ = [
    "BaggedLogisticRegression",
    "FeatureRange",
    "FeatureSubset",
    "GradientDescentLogistic",
    "LogisticEnsembleModel",
    "Search",
    "TopFeatures",
    "TrainingSet",
    "VotingForest",
    "VotingForestModel",
    "evaluate",
    "grid_search",
    "out_of_fold",
    "plain_logistic",
]
