"""Typed views and data quality audits of the exports."""

from pyspark.sql import DataFrame, SparkSession

from prodrome.operators import audits, loading, repair
from prodrome.queries import inputs
from prodrome.sources.exports import read_table
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import (
    CODES,
    EXPORT_LINES,
    LABS,
    MEDICATIONS,
    VITALS,
    visit_export_names,
)
from prodrome.sources.scratch import scratch_path


def load_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prescription fills that have a patient id and a valid date."""
    return loading.medications(inputs.export(spark, data_dir, MEDICATIONS))


def load_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lab results that have a patient id and a valid date; unparseable values default to 0."""
    return loading.lab_results(inputs.export(spark, data_dir, LABS))


def load_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid vital sign records, converted to metres and kilograms and with body-mass index added."""
    return loading.vital_signs(inputs.export(spark, data_dir, VITALS))


def load_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of inpatient and outpatient visits."""
    return loading.load_visits(
        inputs.load_exports(spark, data_dir, *visit_export_names())
    )


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load diagnosis codes joined to the patient id and timestamp of their visit."""
    return loading.typed_table(
        inputs.load_exports(spark, data_dir, *inputs.DIAGNOSIS_EXPORTS),
        loading.DIAGNOSIS,
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows with their full raw content, and list them with their rejection reason."""
    folder = JobFolder(spark, scratch_path(spark, "validation"))
    return folder.table(
        "quarantine", lambda: loading.quarantine(inputs.load_exports(spark, data_dir))
    ).drop("raw_row")


def unknown_unit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognized height and weight units, whose values load as zero, and how much data each affects."""
    return audits.audit_unknown_units(inputs.export(spark, data_dir, VITALS))


def lab_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much treating unparseable results as zero biases the mean of each lab test."""
    return audits.audit_unparseable_lab_values(inputs.export(spark, data_dir, LABS))


def encounter_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the encounter ids whose diagnoses are dropped or duplicated when visits are joined to codes."""
    exports = inputs.load_exports(spark, data_dir, *inputs.DIAGNOSIS_EXPORTS)
    return audits.audit_encounter_links(
        loading.load_visits(exports), loading.load_diagnosis_codes(exports[CODES])
    )


def export_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw encounter files with their table names and malformed record counts."""
    return repair.build_file_catalog(read_table(spark, data_dir, EXPORT_LINES))
