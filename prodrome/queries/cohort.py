"""Cohort queries: diagnosis summaries, case/control labels and pre-cutoff patient history."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import cohort, loading, overview
from prodrome.queries import inputs
from prodrome.settings import DEFAULT_GAP_MS, YEAR_GAP_MS


def heart_disease_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize diagnosis and patient counts, overall and for heart disease, and the time range covered."""
    return overview.heart_overview(inputs.load_diagnoses(spark, data_dir))


def heart_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per heart disease code, to help choose a prediction target."""
    return overview.heart_codes(inputs.load_diagnoses(spark, data_dir))


def patient_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's diagnoses, overall and for heart disease codes."""
    return overview.count_diagnoses_per_patient(inputs.load_diagnoses(spark, data_dir))


def onset_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of each case's first heart-failure diagnosis."""
    return cohort.get_onsets(inputs.load_diagnoses(spark, data_dir))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every diagnosed patient as a heart-failure case (1) or a control (0)."""
    return cohort.label_patients(inputs.load_diagnoses(spark, data_dir)).select(
        "patient_id", "label"
    )


def history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from all four sources that remain after applying the pre-onset history cutoff."""
    exports = inputs.load_exports(spark, data_dir)
    events = loading.build_reusable_events(
        {
            source: loading.typed_table(exports, source)
            for source in loading.EVENT_SOURCES
        }
    )
    return cohort.get_history(events).select(loading.EVENT_COLUMNS)


def history_cut_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and patients per source that remain after applying the history cutoff."""
    return cohort.profile_cutoff(inputs.load_reusable_events(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each patient is included in the dataset, with the exclusion reason if not."""
    return cohort.attrition(inputs.load_reusable_events(spark, data_dir))


def prediction_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the case history retained with no gap before onset, the default gap and a one-year gap."""
    return cohort.gap_sweep(
        inputs.load_reusable_events(spark, data_dir), [0, DEFAULT_GAP_MS, YEAR_GAP_MS]
    )


def target_code_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases, usable cases and controls that each heart disease code would have as the target."""
    return cohort.target_feasibility(inputs.events(spark, data_dir))


def approx_source_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of patients, features and feature rows per source, to size a run."""
    return overview.estimate_cardinalities(inputs.events(spark, data_dir))
