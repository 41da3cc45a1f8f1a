"""Queries for patient features and their indices, vectors and distributions."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import cohort, features, loading
from prodrome.operators.encoding import VECTOR_COLUMNS, FeatureSpace
from prodrome.operators.features import FEATURE_COLUMNS
from prodrome.operators.scoring import get_feature_weights
from prodrome.queries import inputs
from prodrome.sources.exports import read_table
from prodrome.sources.layouts import (
    BAG_WEIGHTS,
    CANDIDATE_FEATURES,
    LABS,
    MEDICATIONS,
    VITALS,
)
from prodrome.sources.scratch import pin


def _aggregate_full_history(events: DataFrame) -> DataFrame:
    return features.aggregate(events).select("patient_id", "feature", "feature_value")


def _aggregate_full_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    patient_ids = inputs.export(spark, data_dir, name).select("patient_id")
    event_log = loading.EventLog(
        inputs.events(spark, data_dir, name).where, patient_ids
    )
    return features.aggregate_full_records(event_log).select(
        "patient_id", "feature", "feature_value"
    )


def diagnosis_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per patient and code, with no history cutoff."""
    return _aggregate_full_history(inputs.load_diagnoses(spark, data_dir))


def medication_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescription fills per patient and medication, with no history cutoff."""
    return _aggregate_full_export(spark, data_dir, MEDICATIONS)


def lab_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean result per patient and lab test, with no history cutoff."""
    return _aggregate_full_export(spark, data_dir, LABS)


def vital_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's mean vital signs, with no history cutoff."""
    return features.vital_means(
        loading.vital_signs(inputs.export(spark, data_dir, VITALS))
    )


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's pre-cutoff history from all four sources into a long-format feature table."""
    return inputs.load_history_features(spark, data_dir).select(FEATURE_COLUMNS)


def candidate_list_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter patient features by each manually curated candidate list."""
    candidates = read_table(spark, data_dir, CANDIDATE_FEATURES)
    return features.filter_by_candidate_lists(
        patient_features(spark, data_dir), candidates
    )


def five_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from the last five years of each patient's pre-cutoff history."""
    return features.history_features(
        inputs.load_event_log(spark, data_dir), days=5 * 365
    ).select(FEATURE_COLUMNS)


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature to its index in feature vectors and model weights."""
    return FeatureSpace.of(
        cohort.get_history(inputs.load_reusable_events(spark, data_dir))
    ).dictionary


def patient_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each patient's features as a sparse vector, including unlabelled patients."""
    feature_values = pin(patient_features(spark, data_dir))
    return (
        FeatureSpace.of(feature_values)
        .encode(feature_values)
        .select("patient_id", *VECTOR_COLUMNS)
    )


def model_aligned_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode patients in the stored ensemble's feature space, counting the features unknown to the model."""
    space = FeatureSpace.of(
        get_feature_weights(read_table(spark, data_dir, BAG_WEIGHTS))
    )
    return space.encode(inputs.load_history_features(spark, data_dir))


def feature_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's share of the feature space and its feature name overlap with other sources."""
    return features.source_profile(inputs.load_history_features(spark, data_dir))


def feature_class_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between cases and controls, to detect strong predictors, bias and leakage."""
    return features.compare_classes(inputs.load_history_features(spark, data_dir))


def approx_feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 approximate quantile bins per feature, the candidate split points for a forest."""
    return features.compute_bin_edges(inputs.load_history_features(spark, data_dir))
