"""Logistic regression trained by batch gradient descent, the baseline in the basic classifier comparison."""

import math
import sys

from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasMaxIter, HasStepSize
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.functions.numeric import mean, sigmoid
from prodrome.functions.vectors import dot, vector_entries, vector_size
from prodrome.learning.base import ClassifierColumns, Stage
from prodrome.learning.logistic import LogisticEnsembleModel


class GradientDescentLogistic(
    Stage, Estimator, ClassifierColumns, HasMaxIter, HasStepSize
):
    """Run exactly ``maxIter`` full-batch steps from zero weights, with learning rate ``stepSize / sqrt(t)`` at step t.

    There is no intercept, feature scaling or regularization. Each step runs one aggregation over the dataset,
    which should be materialized or cached, and collects one aggregate per feature to the driver.
    """

    defaults = {"maxIter": 20, "stepSize": 1.0}

    def _fit(self, dataset: DataFrame) -> LogisticEnsembleModel:
        features_col = self.getFeaturesCol()
        num_rows, num_features = dataset.agg(
            F.count("*"), F.max(vector_size(features_col))
        ).first()
        indices, values = vector_entries(features_col)
        train_df = dataset.select(
            F.col(self.getLabelCol()).alias("label"),
            indices.alias("i"),
            values.alias("x"),
        )
        residual = sigmoid(dot(F.col("i"), F.col("x"), F.col("weights"))) - F.col(
            "label"
        )

        weights = [0.0] * (num_features or 0)
        for step in range(1, self.getMaxIter() + 1):
            gradient_df = (
                train_df.withColumn("weights", typed_literal(weights, "array<double>"))
                .withColumn("residual", residual)
                .selectExpr("residual", "inline(arrays_zip(i, x))")
                .groupBy("i")
                .agg(mean(F.expr("residual * x")).alias("mean"), F.count("*"))
            )
            for index, mean_grad, num_active in gradient_df.collect():
                new_weight = (
                    weights[index]
                    - self.getStepSize()
                    / math.sqrt(step)
                    * (num_active / num_rows)
                    * mean_grad
                )
                weights[index] = max(
                    -sys.float_info.max, min(new_weight, sys.float_info.max)
                )
        return self._copyValues(
            LogisticEnsembleModel(weights=[weights], sampleSizes=[num_rows])
        )
