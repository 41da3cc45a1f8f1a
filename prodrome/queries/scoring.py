"""Score every patient with the stored models, ``bag_weights`` and ``forest_nodes``."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import metrics
from prodrome.operators.forest_scoring import score_with_forest
from prodrome.operators.scoring import StoredEnsemble
from prodrome.queries.inputs import load_history_features
from prodrome.sources.exports import read_table
from prodrome.sources.layouts import BAG_WEIGHTS, FOREST_NODES
from prodrome.sources.scratch import pin


def _load_ensemble(spark: SparkSession, data_dir: str) -> StoredEnsemble:
    return StoredEnsemble(read_table(spark, data_dir, BAG_WEIGHTS))


def score_mean_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient with the ensemble's default rule: the sigmoid of the mean margin."""
    return _load_ensemble(spark, data_dir).by_mean_margin(
        load_history_features(spark, data_dir)
    )


def score_mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient by averaging the bagged models' probabilities."""
    return _load_ensemble(spark, data_dir).by_mean_probability(
        load_history_features(spark, data_dir)
    )


def score_majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each patient by majority vote of the bagged models."""
    return _load_ensemble(spark, data_dir).by_majority_vote(
        load_history_features(spark, data_dir)
    )


def score_forest_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each patient by majority vote of the forest's trees."""
    return score_with_forest(
        load_history_features(spark, data_dir),
        read_table(spark, data_dir, FOREST_NODES),
    )


def ensemble_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the ensemble's three aggregation rules disagree, for cases and for controls."""
    return _load_ensemble(spark, data_dir).rule_agreement(
        load_history_features(spark, data_dir)
    )


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest and each ensemble aggregation rule against the current patient labels."""
    features = pin(load_history_features(spark, data_dir))
    forest_predictions = score_with_forest(
        features, read_table(spark, data_dir, FOREST_NODES)
    )
    predictions = _load_ensemble(spark, data_dir).by_all_rules(features)
    predictions = predictions.join(
        forest_predictions.selectExpr("patient_id", "prediction AS forest"),
        "patient_id",
    )
    counts = metrics.compute_confusion_counts_per_model(
        predictions, ["by_margin", "by_probability", "by_vote", "forest"]
    )
    return metrics.build_quality_report(counts)


def highest_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 patients without heart failure, ranked by ensemble risk score."""
    return _load_ensemble(spark, data_dir).highest_risks(
        load_history_features(spark, data_dir)
    )
