"""Split and resample the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import sampling
from prodrome.queries import inputs
from prodrome.reporting import log_summary
from prodrome.sources.scratch import pin


def case_control_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study's balanced training set and large test set, sampling controls independently for each."""
    return sampling.case_control_split(inputs.members(spark, data_dir))


def case_control_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts for the study's split, including the controls that appear in both sets."""
    return sampling.subset_sizes(case_control_split(spark, data_dir))


def disjoint_case_control_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients into a balanced training set and a disjoint test set."""
    return sampling.explode_subsets(
        sampling.case_control_split(inputs.members(spark, data_dir), disjoint=True)
    )


def balanced_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two class-balanced sets in which no training case shares a feature vector with a test case."""
    return sampling.balanced_test_split(
        inputs.load_dataset(spark, data_dir).patients
    ).drop("features")


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60/40 train/test split that preserves the natural class imbalance."""
    return sampling.explode_subsets(
        sampling.holdout_split(inputs.members(spark, data_dir))
    )


def stratified_bootstrap_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw ten bootstrap samples stratified by class, and log the sample and dataset sizes."""
    patients = pin(inputs.members(spark, data_dir))
    log_summary("Bag", sampling.compute_bag_sizes(patients).orderBy("bag_id"))
    return sampling.bootstrap_bags(patients)


def bootstrap_bag_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts for the dataset and each of its ten bootstrap samples."""
    return sampling.compute_bag_sizes(inputs.members(spark, data_dir))


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of three cross-validation folds."""
    return sampling.with_folds(inputs.members(spark, data_dir))
