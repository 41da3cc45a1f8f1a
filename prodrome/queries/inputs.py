"""Shared helpers that load query inputs from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import cohort, features, loading
from prodrome.plans.dataset import Dataset, build_dataset
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.layouts import CODES, export_names, visit_export_names

DIAGNOSIS_EXPORTS = (*visit_export_names(), CODES)


def load_exports(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read and validate the named exports (all by default)."""
    return loading.validate_exports(
        read_exports(spark, data_dir, names or export_names(), ExportFormat.PARQUET)
    )


def export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_exports(spark, data_dir, name)[name]


def events(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Load pre-aggregated events from the named exports (all by default), with no history cutoff."""
    return loading.events(
        loading.load_preaggregated_tables(load_exports(spark, data_dir, *names))
    )


def load_reusable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events with no history cutoff, for queries that first scan them to find onsets."""
    return loading.build_reusable_events(
        loading.load_preaggregated_tables(load_exports(spark, data_dir))
    )


def load_event_log(spark: SparkSession, data_dir: str) -> loading.EventLog:
    return loading.EventLog.of_exports(load_exports(spark, data_dir))


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, *DIAGNOSIS_EXPORTS)


def load_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.history_features(load_event_log(spark, data_dir))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's patients and labels without the cost of building their feature vectors."""
    return cohort.members(events(spark, data_dir))


def load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return build_dataset(load_event_log(spark, data_dir))
