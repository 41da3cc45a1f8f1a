"""Bagged logistic regression."""

import logging
from collections.abc import Iterable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasMaxIter,
    HasParallelism,
    HasRegParam,
    HasSeed,
    HasThreshold,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.concurrency import map_concurrently
from prodrome.functions.constants import typed_literal
from prodrome.functions.ensembles import (
    binarize,
    count_votes,
    majority_vote,
    mean_margin,
    mean_probability,
)
from prodrome.functions.numeric import sigmoid
from prodrome.functions.vectors import dot, vector_entries, vector_size
from prodrome.learning.base import (
    BinaryModel,
    ClassifierColumns,
    Outputs,
    Stage,
    declare_param,
)
from prodrome.operators.features import FEATURE_NAME
from prodrome.operators.sampling import DEFAULT_BAGS, draw_bootstrap_samples
from prodrome.settings import DEFAULT_SEED

MEAN_MARGIN, MEAN_PROBABILITY, MAJORITY_VOTE = RULES = (
    "mean_margin",
    "mean_probability",
    "majority_vote",
)

logger = logging.getLogger(__name__)


class LogisticEnsembleModel(BinaryModel, HasThreshold):
    """Ensemble of one or more logistic models without an intercept. The raw prediction is ``[0, mean margin]``.

    ``rule`` controls how the bags are combined. If unset, it is inferred from the first enabled output
    column: ``mean_margin`` for the raw prediction, ``mean_probability`` for the probability, and
    ``majority_vote`` if only the prediction is enabled.
    """

    weights = declare_param(
        "weights", "per bag, one weight per feature index", TypeConverters.identity
    )
    sampleSizes = declare_param(
        "sampleSizes", "per bag, the rows it was fitted to", TypeConverters.toListInt
    )
    rule = declare_param("rule", f"one of {', '.join(RULES)}", TypeConverters.toString)

    def getWeights(self) -> list[list[float]]:
        return self.getOrDefault(self.weights)

    def getSampleSizes(self) -> list[int]:
        return self.getOrDefault(self.sampleSizes)

    def getRule(self) -> str:
        if self.isSet(self.rule):
            return self.getOrDefault(self.rule)
        if self.getRawPredictionCol():
            return MEAN_MARGIN
        return MEAN_PROBABILITY if self.getProbabilityCol() else MAJORITY_VOTE

    def _weight_matrix(self) -> Column:
        return typed_literal(self.getWeights(), "array<array<double>>")

    def _evidence(self, features: Column) -> Column:
        indices, values = vector_entries(features)
        return F.transform(
            self._weight_matrix(), lambda weights: dot(indices, values, weights)
        )

    def _outputs(self, margins: Column) -> Outputs:
        rule = self.getRule()
        threshold = self.getThreshold()
        num_bags = len(self.getWeights())
        if rule not in RULES:
            raise ValueError(
                f"Unknown rule {rule!r}; choose one of {', '.join(RULES)}."
            )
        avg_margin = mean_margin(margins)
        raw_prediction = (F.lit(0.0), avg_margin)
        if rule == MAJORITY_VOTE:
            votes = count_votes(margins, threshold)
            return Outputs(
                raw_prediction, votes / num_bags, majority_vote(votes, num_bags)
            )
        probability = (
            sigmoid(avg_margin) if rule == MEAN_MARGIN else mean_probability(margins)
        )
        return Outputs(raw_prediction, probability, binarize(probability, threshold))

    def table(self, dictionary_df: DataFrame) -> DataFrame:
        """Return the weights by bag and feature name, in the schema that ``StoredEnsemble`` reads."""
        bag_id = F.col("bag_id")
        bag_ids = typed_literal(list(range(len(self.getWeights()))), "array<bigint>")
        return dictionary_df.withColumn("bag_id", F.explode(bag_ids)).select(
            bag_id,
            *FEATURE_NAME,
            F.coalesce(
                F.get(self._weight_matrix()[bag_id], "feature_index"), F.lit(0.0)
            ).alias("weight"),
        )


class BaggedLogisticRegression(
    Stage,
    Estimator,
    ClassifierColumns,
    HasRegParam,
    HasMaxIter,
    HasThreshold,
    HasSeed,
    HasParallelism,
):
    """Fit one regularised logistic model per bootstrap sample using MLlib's L-BFGS.

    No intercept is fitted. The L2 penalty applies to the weights of standardised features; the returned
    weights apply to unscaled values. A patient sampled twice becomes two rows rather than one row of
    weight 2, since row weights would change the feature standard deviations.
    """

    numBags = declare_param(
        "numBags", "number of models in the ensemble", TypeConverters.toInt
    )
    bootstrap = declare_param(
        "bootstrap", "whether a bag resamples the rows", TypeConverters.toBoolean
    )
    idCol = declare_param(
        "idCol",
        "column that identifies a row in the bootstrap draw",
        TypeConverters.toString,
    )
    defaults = {
        "numBags": DEFAULT_BAGS,
        "bootstrap": True,
        "idCol": "patient_id",
        "regParam": 0.1,
        "maxIter": 100,
        "seed": DEFAULT_SEED,
        "parallelism": 5,
    }

    def _draws(self, dataset: DataFrame, bag_ids: Iterable[int]) -> DataFrame:
        if self.getOrDefault(self.bootstrap):
            return draw_bootstrap_samples(
                dataset, bag_ids, self.getSeed(), self.getOrDefault(self.idCol)
            )
        return dataset.withColumn("bag_id", F.explode(F.lit(list(bag_ids)))).withColumn(
            "copies", F.lit(1)
        )

    def _fit(self, dataset: DataFrame) -> LogisticEnsembleModel:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        bag_ids = range(self.getOrDefault(self.numBags))
        shape_aggs = F.sum("copies").alias("size"), F.max(
            vector_size(features_col)
        ).alias("width")
        bag_shapes = sorted(
            self._draws(dataset, bag_ids).groupBy("bag_id").agg(*shape_aggs).collect()
        )
        if not bag_shapes:
            raise ValueError("Logistic regression needs at least one row and one bag.")
        sample_sizes = [shape.size for shape in bag_shapes]
        logger.info("Fitting logistic models to samples of %s rows", sample_sizes)

        def fit_bag(bag_id: int) -> list[float]:
            if not sample_sizes[bag_id]:
                return [0.0] * bag_shapes[bag_id].width
            sample_df = self._draws(dataset, [bag_id]).selectExpr(
                "*", "explode(array_repeat(0, copies))"
            )
            estimator = LogisticRegression(
                featuresCol=features_col,
                labelCol=label_col,
                regParam=self.getRegParam(),
                maxIter=self.getMaxIter(),
                fitIntercept=False,
                family="binomial",
            )
            # Every iteration runs one short task per partition, so more partitions than cores only add overhead.
            sample_df = sample_df.coalesce(
                dataset.sparkSession.sparkContext.defaultParallelism
            )
            return estimator.fit(sample_df).coefficients.toArray().tolist()

        weights = map_concurrently(
            dataset.sparkSession, fit_bag, bag_ids, self.getParallelism()
        )
        return self._copyValues(
            LogisticEnsembleModel(weights=weights, sampleSizes=sample_sizes)
        )


def plain_logistic(**params) -> BaggedLogisticRegression:
    """Create an estimator with bagging disabled, which fits a single model on all rows without resampling."""
    return BaggedLogisticRegression(numBags=1, bootstrap=False, **params)
