"""End-to-end batch jobs. Jobs that read CSV first convert the Parquet tables to CSV exports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.operators import cohort, features, loading
from prodrome.operators.encoding import vectors_to_arrays
from prodrome.operators.repair import is_outpatient_file, assemble_unrepaired_records
from prodrome.plans.dataset import run_dataset
from prodrome.plans.ingest import run_ingest
from prodrome.plans.refresh import run_refresh
from prodrome.plans.repair import repair_in_place, run_diagnosis_recovery, run_repair
from prodrome.plans.study import Report, StudySettings, run_list_studies, run_study
from prodrome.queries import inputs
from prodrome.sources.exports import ExportFormat, read_exports, write_csv_exports
from prodrome.sources.layouts import (
    CANDIDATE_FEATURES,
    EXPORT_LINES,
    INPATIENT,
    OUTPATIENT,
    export_names,
)
from prodrome.sources.scratch import pin, scratch_path
from prodrome.sources.text_exports import read_lines, write_as_one_export

INITIAL_LOAD_CUTOFF = datetime(2014, 1, 1, tzinfo=timezone.utc)
_LIST_STUDY_SCHEMA = (
    "list_name string, model string, subset string, features bigint, cases bigint, controls bigint, chosen double, "
    "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, tpr double, fpr double, auroc double"
)


def _convert_to_csv(spark: SparkSession, data_dir: str, outpatient: bool) -> str:
    tables = read_exports(
        spark, data_dir, export_names(outpatient), ExportFormat.PARQUET
    )
    csv_dir = scratch_path(spark, "exports")
    write_csv_exports(spark, tables, csv_dir)
    return csv_dir


def _export_lines_path(data_dir: str) -> str:
    return ExportFormat.PARQUET.path(data_dir, EXPORT_LINES)


def _run_study_quality(
    spark: SparkSession,
    data_dir: str,
    settings: StudySettings,
    broken: str | None = None,
) -> DataFrame:
    csv_dir = _convert_to_csv(spark, data_dir, settings.outpatient)
    return run_study(
        spark, csv_dir, scratch_path(spark, "study"), settings, broken_exports=broken
    )["quality"]


def heart_failure_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test metrics for tuned bagged logistic and random forest models, using inpatient visits."""
    return _run_study_quality(spark, data_dir, StudySettings())


def heart_failure_study_outpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study including outpatient visits, which add diagnoses, shift onset dates and enlarge the cohort."""
    return _run_study_quality(spark, data_dir, StudySettings(outpatient=True))


def heart_failure_study_unbagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study with plain instead of bagged logistic regression."""
    return _run_study_quality(spark, data_dir, StudySettings(bagging=False))


def repair_and_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the malformed encounter exports, load them with all intact exports, and run the study."""
    return _run_study_quality(
        spark, data_dir, StudySettings(outpatient=True), _export_lines_path(data_dir)
    )


def _quality_with_sizes(report: Report, size: DataFrame) -> DataFrame:
    """Return a study's quality metrics, preceded by the single value in ``size`` and the case and control counts."""
    sizes = (
        size.first().asDict()
        | report["subset_sizes"].where("subset = 'all'").drop("subset").first().asDict()
    )
    count_columns = [
        F.lit(count).cast("bigint").alias(name) for name, count in sizes.items()
    ]
    return report["quality"].select(
        "model", "subset", *count_columns, *report["quality"].columns[2:]
    )


def repair_in_place_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on a directory whose encounter exports are all malformed, after repairing them in place."""
    csv_dir = scratch_path(spark, "exports")
    settings = StudySettings()
    malformed_filters = {
        INPATIENT: ~is_outpatient_file(),
        OUTPATIENT: is_outpatient_file(),
    }
    intact_names = [name for name in export_names() if name not in malformed_filters]
    write_csv_exports(
        spark,
        read_exports(spark, data_dir, intact_names, ExportFormat.PARQUET),
        csv_dir,
    )
    records = pin(
        assemble_unrepaired_records(read_lines(spark, _export_lines_path(data_dir)))
    )
    for name, predicate in malformed_filters.items():
        write_as_one_export(
            records.where(predicate), ExportFormat.CSV.path(csv_dir, name)
        )

    repair_in_place(spark, csv_dir)
    report = run_study(spark, csv_dir, scratch_path(spark, "study"), settings)
    diagnosis_counts = report["row_counts"].where(
        F.col("event_source") == loading.DIAGNOSIS
    )
    return _quality_with_sizes(
        report, diagnosis_counts.selectExpr("loaded_rows AS diagnoses")
    )


def candidate_list_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full study per curated feature list and report how well each list predicts heart failure."""
    lists_path = ExportFormat.PARQUET.path(data_dir, CANDIDATE_FEATURES)
    output_dir = scratch_path(spark, "list-studies")
    reports = run_list_studies(
        spark,
        data_dir,
        lists_path,
        output_dir,
        StudySettings(outpatient=True),
        ExportFormat.PARQUET,
    )
    result = create_literal_df(spark, [], _LIST_STUDY_SCHEMA)
    for name, report in reports.items():
        quality = _quality_with_sizes(
            report, report["feature_sources"].selectExpr("sum(features) AS features")
        )
        result = result.unionByName(quality.withColumn("list_name", F.lit(name)))
    return result


def study_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the default study's rejected, loaded and retained rows per event source, without training models."""
    exports = inputs.load_exports(spark, data_dir, *export_names(outpatient=False))
    rejected_counts = (
        loading.quarantine(exports)
        .groupBy(loading.rejected_event_source())
        .agg(F.count("*").alias("rejected"))
    )
    counts = cohort.profile_cutoff(
        loading.build_reusable_events(loading.load_preaggregated_tables(exports))
    )
    counts = counts.join(rejected_counts, "event_source", "left").fillna(0)
    return counts.select("event_source", "rejected", "loaded_rows", "kept_rows")


def ingest_clinical_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into typed tables and a quarantine table, and summarise the output."""
    csv_dir = _convert_to_csv(spark, data_dir, outpatient=True)
    return run_ingest(spark, csv_dir, scratch_path(spark, "ingest")).account()


def repair_encounter_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble split encounter records, write them as text, and list the output."""
    return run_repair(
        spark, _export_lines_path(data_dir), scratch_path(spark, "repair")
    )


def diagnoses_from_broken_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dated diagnoses for visits that appear only in the unrepaired exports."""
    output_dir = scratch_path(spark, "recovery")
    return run_diagnosis_recovery(
        spark, _export_lines_path(data_dir), data_dir, output_dir, ExportFormat.PARQUET
    )


def labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled dataset and return each patient's label and sparse feature vector."""
    dataset = run_dataset(
        spark, data_dir, scratch_path(spark, "dataset"), stored_as=ExportFormat.PARQUET
    )
    return vectors_to_arrays(dataset.patients)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for data received before 2014, merge in the remaining data, and compare the two versions."""
    output_dir = scratch_path(spark, "refresh")
    initial_features = run_refresh(
        spark, data_dir, output_dir, INITIAL_LOAD_CUTOFF
    ).read()
    return features.diff_features(
        initial_features, run_refresh(spark, data_dir, output_dir).read()
    )
