"""Score a long-format feature table with a stored ensemble of logistic regression models.

Features are joined to their weights by name, so scoring needs neither feature vectors nor the
training run's feature dictionary, and supports any number of features and bags.
"""

import warnings
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.ensembles import binarize, majority_vote
from prodrome.functions.numeric import (
    finite_or_zero,
    mean,
    clamp_to_finite,
    sigmoid,
    sum_of_products,
)
from prodrome.operators.cohort import history_label
from prodrome.operators.features import (
    FEATURE_NAME,
    join_feature_lookup,
    build_feature_lookup,
)
from prodrome.operators.joins import Lookup
from prodrome.operators.summaries import total
from prodrome.settings import DEFAULT_THRESHOLD
from prodrome.sources.scratch import measure

INTERCEPT = "intercept"


def get_feature_weights(bag_weights: DataFrame) -> DataFrame:
    """Return the feature weights of a stored ensemble, excluding intercepts."""
    return bag_weights.where(F.col("event_source") != INTERCEPT)


def _margin(intercept: Column) -> Column:
    return clamp_to_finite(
        sum_of_products(F.col("feature_value"), F.col("weight")) + intercept
    ).alias("margin")


class StoredEnsemble:
    """An ensemble of logistic regression models stored as ``bag_id, event_source, feature, weight`` rows.

    Each bag's intercept has the event source ``intercept``. Non-finite and missing weights are
    treated as 0. An ensemble with no bags produces no scores.
    """

    def __init__(self, bag_weights: DataFrame):
        weights = bag_weights.withColumn("weight", finite_or_zero(F.col("weight")))
        intercept = sum_of_products(
            F.col("weight"), (F.col("event_source") == INTERCEPT).cast("double")
        )
        self._weights = get_feature_weights(weights)
        self._intercepts = weights.groupBy("bag_id").agg(intercept.alias("intercept"))
        summary = measure(
            self._intercepts, bags=F.count("*"), intercept=mean(F.col("intercept"))
        )
        self.bags = summary["bags"]
        self._mean_intercept = summary["intercept"] or 0.0

    @cached_property
    def _mean_weights(self) -> Lookup:
        mean_weight = mean(F.col("weight")) * (F.count("*") / max(self.bags, 1))
        return build_feature_lookup(
            self._weights.groupBy(FEATURE_NAME).agg(mean_weight.alias("weight"))
        )

    def mean_margins(self, features: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the mean ``margin`` per patient. Margins are linear, so weights are averaged across bags first."""
        patients = (
            self._mean_weights.join(features, "left")
            .where(F.lit(self.bags > 0))
            .groupBy("patient_id")
        )
        return patients.agg(_margin(F.lit(self._mean_intercept)), *extra_aggs)

    def _over_bags(
        self, features: DataFrame, threshold: float, labelled: bool = False
    ) -> DataFrame:
        """Return each patient's mean ``margin``, mean ``probability`` and ``votes`` across bags, and their ``label``.

        The join only yields rows for bags with a weight for one of the patient's features. Unmatched bags contribute
        just their intercepts, computed as the contribution of all intercepts minus that of the matched bags. Features
        are grouped by patient first, so the per-feature, per-bag terms of a broadcast model are never shuffled.
        Unlike repartitioning, grouping preserves the partitioning of input that is already partitioned by patient.
        """
        bag_entries = F.collect_list(F.struct("bag_id", "intercept", "weight")).alias(
            "bags"
        )
        weights = (
            self._weights.join(self._intercepts, "bag_id")
            .groupBy(FEATURE_NAME)
            .agg(bag_entries)
        )
        label = history_label() if labelled else F.lit(None).cast("int").alias("label")
        feature_list = F.collect_list(F.struct(*FEATURE_NAME, "feature_value")).alias(
            "record"
        )
        patients = features.groupBy("patient_id").agg(feature_list, label)
        weighted = join_feature_lookup(
            patients.select("patient_id", "label", F.inline("record")), weights
        )
        terms = weighted.where(F.lit(self.bags > 0)).select("*", F.inline_outer("bags"))
        bag_margins = terms.groupBy("patient_id", "label", "bag_id", "intercept").agg(
            _margin(F.col("intercept"))
        )

        num_bags = max(self.bags, 1)
        transforms = {
            "margin": lambda margin: margin / num_bags,
            "probability": sigmoid,
            "votes": lambda margin: binarize(sigmoid(margin), threshold),
        }
        intercept_aggs = {
            name: total(transform(F.col("intercept")))
            for name, transform in transforms.items()
        }
        intercept_totals = measure(self._intercepts, **intercept_aggs)
        sums = {}
        for name, transform in transforms.items():
            unmatched = F.when(
                F.count("bag_id") < num_bags,
                intercept_totals[name] - intercept_aggs[name],
            ).otherwise(0)
            sums[name] = (
                total(F.when(F.isnotnull("bag_id"), transform(F.col("margin"))))
                + unmatched
            )
        return bag_margins.groupBy("patient_id").agg(
            clamp_to_finite(sums["margin"]).alias("margin"),
            F.least(
                F.greatest(sums["probability"] / num_bags, F.lit(0.0)), F.lit(1.0)
            ).alias("probability"),
            sums["votes"].cast("int").alias("votes"),
            F.max("label").alias("label"),
        )

    def by_mean_margin(
        self,
        features: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        margin_col: str | None = "margin",
        probability_col: str | None = "probability",
        prediction_col: str | None = "prediction",
    ) -> DataFrame:
        """Predict from the sigmoid of the mean margin. This is the default scoring rule.

        Output columns with an empty or ``None`` name are omitted. If all are omitted, warn and return the input.
        """
        probability = sigmoid("margin")
        outputs = [
            (margin_col, F.col("margin")),
            (probability_col, probability),
            (prediction_col, binarize(probability, threshold)),
        ]
        selected_cols = [column.alias(name) for name, column in outputs if name]
        if not selected_cols:
            warnings.warn(
                "Nothing was scored, since every output column is switched off.",
                stacklevel=2,
            )
            return features
        return self.mean_margins(features).select("patient_id", *selected_cols)

    def by_mean_probability(
        self, features: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Predict from the mean probability across bags, so that a single outlier bag can't dominate."""
        patients = self._over_bags(features, threshold).select(
            "patient_id", "probability"
        )
        return patients.withColumn(
            "prediction", binarize(F.col("probability"), threshold)
        )

    def by_majority_vote(
        self, features: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Predict 1 when more than half of the bags individually predict 1."""
        patients = self._over_bags(features, threshold).select(
            "patient_id", "votes", F.lit(self.bags).alias("bags")
        )
        return patients.withColumn(
            "prediction", majority_vote(F.col("votes"), self.bags)
        )

    def by_all_rules(
        self, history_features: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return each labelled patient's ``label`` and the predictions of all three scoring rules."""
        patients = self._over_bags(history_features, threshold, labelled=True).where(
            "label IS NOT NULL"
        )
        return patients.select(
            "patient_id",
            "label",
            binarize(sigmoid("margin"), threshold).alias("by_margin"),
            binarize(F.col("probability"), threshold).alias("by_probability"),
            majority_vote(F.col("votes"), self.bags).alias("by_vote"),
        )

    def rule_agreement(
        self, history_features: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Count labelled patients by their label and the predictions of all three scoring rules."""
        predictions = self.by_all_rules(history_features, threshold).drop("patient_id")
        return predictions.groupBy(predictions.columns).agg(
            F.count("*").alias("patients")
        )

    def highest_risks(self, history_features: DataFrame, top_n: int = 100) -> DataFrame:
        """Return the ``top_n`` controls with the highest mean margin, ranked from 1.

        Margins are compared at six decimal places so that floating-point summation order can't affect the ranking.
        """
        controls = self.mean_margins(history_features, history_label()).where(
            "label = 0"
        )
        sort_cols = ["negated_margin", "patient_id"]
        top_controls = (
            controls.withColumn("negated_margin", 0.0 - F.round("margin", 6))
            .orderBy(sort_cols)
            .limit(top_n)
        )
        ranking = top_controls.agg(
            F.sort_array(F.collect_list(F.struct(*sort_cols, "margin"))).alias(
                "ranking"
            )
        )
        return ranking.select(
            F.posexplode("ranking").alias("position", "patient")
        ).select(
            "patient.patient_id",
            (F.col("position") + 1).alias("risk_rank"),
            "patient.margin",
            sigmoid("patient.margin").alias("probability"),
        )
