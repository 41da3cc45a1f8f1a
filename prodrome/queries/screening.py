"""Evaluate external screening tools against the patients' heart-failure labels."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import cohort, metrics
from prodrome.queries import inputs
from prodrome.sources.exports import read_table
from prodrome.sources.layouts import SCREENING_SCORES

_GROUP_COLUMNS = ["tool"]


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = cohort.label_patients(inputs.load_diagnoses(spark, data_dir))
    return metrics.join_scores_with_labels(
        read_table(spark, data_dir, SCREENING_SCORES), labels
    )


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _load_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    )


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_labels_by_score(
        _load_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each tool."""
    return metrics.build_confusion_matrix(
        _load_confusion_counts(spark, data_dir), _GROUP_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, error rate, TPR, FPR and AUROC for each tool's binary predictions."""
    rates = metrics.with_rates(_load_confusion_counts(spark, data_dir))
    return rates.select(
        *_GROUP_COLUMNS, "pairs", "accuracy", "error_rate", "tpr", "fpr", "auroc"
    )


def prediction_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROC points for each tool's binary predictions, in the format used by study reports."""
    return metrics.compute_prediction_roc_points(
        _load_confusion_counts(spark, data_dir), _GROUP_COLUMNS
    )


def misclassified_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tool's false negatives and false positives."""
    return metrics.get_misclassifications(
        _load_labelled_scores(spark, data_dir)
    ).select(*_GROUP_COLUMNS, "patient_id", "score", "mistake", "onset_time")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tool's trade-off between false negatives and false positives across thresholds."""
    return metrics.sweep_thresholds(
        _load_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each tool."""
    return metrics.roc_curve(_load_score_counts(spark, data_dir), _GROUP_COLUMNS)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's ROC curve, downsampled for plotting."""
    return metrics.compute_downsampled_roc_curve(
        _load_labelled_scores(spark, data_dir), _GROUP_COLUMNS
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each tool's ROC curve."""
    return metrics.area_under_roc(_load_score_counts(spark, data_dir), _GROUP_COLUMNS)
