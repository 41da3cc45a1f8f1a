"""Streaming jobs that run until every file in the data directory has been processed."""

from pyspark.sql import DataFrame, SparkSession

from prodrome import streaming
from prodrome.operators.overview import compute_monthly_totals
from prodrome.sources.exports import ExportFormat
from prodrome.sources.layouts import BAG_WEIGHTS
from prodrome.sources.scratch import scratch_path


def _create_landing(spark: SparkSession, data_dir: str) -> streaming.Landing:
    return streaming.Landing(spark, data_dir, ExportFormat.PARQUET)


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labs, medication fills and vital signs into one event table, and return its monthly control totals."""
    return compute_monthly_totals(
        streaming.append_events(
            _create_landing(spark, data_dir), scratch_path(spark, "events")
        )
    )


def stream_onset_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heart-failure onset table from the visit and diagnosis code streams."""
    return streaming.maintain_onsets(
        _create_landing(spark, data_dir), scratch_path(spark, "onsets")
    ).read()


def stream_lab_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per patient and lab test from the lab result stream."""
    return streaming.maintain_lab_means(
        _create_landing(spark, data_dir), scratch_path(spark, "lab-means")
    ).read()


def stream_monthly_heart_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heart diagnoses per month and code from the diagnosis code stream."""
    output_dir = scratch_path(spark, "heart-codes")
    return streaming.maintain_monthly_heart_codes(
        _create_landing(spark, data_dir), output_dir
    ).read()


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each patient's risk score with the stored ensemble as lab results and medication fills arrive."""
    model_path = ExportFormat.PARQUET.path(data_dir, BAG_WEIGHTS)
    return streaming.maintain_risks(
        _create_landing(spark, data_dir), model_path, scratch_path(spark, "risks")
    ).read()
