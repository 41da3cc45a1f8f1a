"""Fit, tune and compare models on the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.functions.constants import typed_literal
from prodrome.learning import (
    BaggedLogisticRegression,
    GradientDescentLogistic,
    TrainingSet,
    VotingForest,
    out_of_fold,
    plain_logistic,
)
from prodrome.operators import sampling
from prodrome.operators.features import FEATURE_NAME
from prodrome.plans import comparisons, training
from prodrome.plans.backtest import backtest
from prodrome.plans.joint_search import run_joint_search
from prodrome.queries import inputs
from prodrome.queries.jobs import INITIAL_LOAD_CUTOFF
from prodrome.reporting import log_summary
from prodrome.sources.scratch import scratch_path


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression model and return its weights by feature name."""
    return training.train(
        inputs.load_dataset(spark, data_dir), plain_logistic()
    ).table.select(*FEATURE_NAME, "weight")


def gradient_descent_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after 20 iterations of plain gradient descent on unscaled features."""
    dataset = inputs.load_dataset(spark, data_dir)
    model = GradientDescentLogistic().fit(TrainingSet.of(dataset.patients).rows)
    return model.table(dataset.space.dictionary).select(*FEATURE_NAME, "weight")


def bagged_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ensemble of ten logistic models, each on its own bootstrap sample."""
    dataset = inputs.load_dataset(spark, data_dir)
    model, weights = training.run_training(
        dataset, BaggedLogisticRegression(), scratch_path(spark, "bag-weights")
    )
    sample_sizes = typed_literal(
        model.getSampleSizes() if model else [], "array<bigint>"
    )
    return weights.withColumn("sample_size", sample_sizes[weights.bag_id])


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a majority-vote random forest with nine trees."""
    dataset = inputs.load_dataset(spark, data_dir)
    return training.run_training(
        dataset, VotingForest(numTrees=9), scratch_path(spark, "forest-nodes")
    ).table


def _build_balanced_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.of(
        sampling.case_control_split(
            inputs.load_dataset(spark, data_dir).patients
        ).where("in_train")
    )


def bagged_logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bagged model's cross-validated AUROC for each candidate regularisation strength."""
    search = training.tune_logistic(_build_balanced_training_set(spark, data_dir))
    return search.table.withColumnRenamed("regParam", "penalty").drop("numBags")


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's cross-validated AUROC for each candidate number of trees."""
    search = training.tune_forest(_build_balanced_training_set(spark, data_dir))
    return search.table.withColumnRenamed("numTrees", "trees")


def joint_feature_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUROC from a joint search over feature count and each model's hyperparameter."""
    report = run_joint_search(inputs.load_dataset(spark, data_dir).patients).report
    log_summary("Refitted models", report["quality"])
    log_summary("ROC points", report["roc_points"])
    return report["search"].drop("bags")


def prospective_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data received before 2014, score the controls as of that cutoff, and flag those who became cases."""
    report = backtest(inputs.load_exports(spark, data_dir), INITIAL_LOAD_CUTOFF)
    log_summary("Against the later labels", report["quality"])
    return report["patients"]


def out_of_fold_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled patient's out-of-fold risk score from logistic regression."""
    return out_of_fold(
        plain_logistic(), TrainingSet.of(inputs.load_dataset(spark, data_dir).patients)
    )


def basic_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of gradient descent and of forests with 3 and 9 trees on a balanced split."""
    return comparisons.compare_classifiers(
        inputs.load_dataset(spark, data_dir).patients
    )["errors"]


def single_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained on diagnoses, labs, medications or BMI alone with one trained on all sources."""
    return comparisons.compare_sources(inputs.load_dataset(spark, data_dir))


def prediction_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how model performance changes when predicting heart failure one year ahead."""
    return comparisons.compare_gaps(inputs.load_reusable_events(spark, data_dir))
