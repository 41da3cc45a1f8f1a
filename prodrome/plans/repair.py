"""Repair malformed encounter exports and recover their diagnoses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.operators import loading
from prodrome.operators.joins import lookup_join
from prodrome.operators.repair import (
    with_running_line_count,
    reassemble_records,
    parse_and_validate_records,
)
from prodrome.sources.exports import ExportFormat, read_exports, repair_location
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import CODES, visit_export_names
from prodrome.sources.scratch import pin
from prodrome.sources.text_exports import (
    export_label,
    read_lines,
    read_packed_records,
    read_record_lines,
    write_packed_records,
    write_records,
)

_TEXT, _INDEX = "repaired", "repaired_index"


def repair(folder: JobFolder, lines: DataFrame, packed: bool = False) -> DataFrame:
    """Write the repaired exports and return their records as ``file_path, record_no, record_text``.

    The ``repaired`` stage holds the text, either in one folder per export or ``packed`` into shared files.
    ``repaired_index`` stores each export's source file and whether it starts with a header (record 0).
    """
    if folder.has(_INDEX):
        return read_repaired(folder, packed)
    records = pin(reassemble_records(lines))
    file_index = records.groupBy("file_path").agg(
        F.min("record_no").alias("first_record")
    )
    write = write_packed_records if packed else write_records
    folder.stage(_TEXT, lambda path: write(records, path))
    folder.table(
        _INDEX, lambda: file_index.withColumn("export", export_label("file_path"))
    )
    return records


def read_repaired(folder: JobFolder, packed: bool = False) -> DataFrame:
    """Read the records from the text files written by ``repair``."""
    file_index = folder.spark.read.parquet(folder.path(_INDEX))
    if packed:
        records = lookup_join(
            read_packed_records(folder.spark, folder.path(_TEXT)),
            file_index,
            ["export"],
        )
        return records.select("file_path", "record_no", "record_text")
    lines = lookup_join(
        read_record_lines(folder.spark, folder.path(_TEXT)), file_index, ["export"]
    )
    return with_running_line_count(lines, F.lit(True), "position").selectExpr(
        "file_path",
        "first_record + position - 1 AS record_no",
        "line_text AS record_text",
    )


def run_repair(spark: SparkSession, malformed_path: str, output_dir: str) -> DataFrame:
    """Repair a text file, a folder of text files, or a Parquet table of their lines."""
    return repair(
        JobFolder(spark, output_dir, [malformed_path]),
        read_lines(spark, malformed_path),
    )


def repair_in_place(
    spark: SparkSession, data_dir: str, include_outpatient: bool = True
) -> None:
    """Repair the encounter exports of a CSV data folder so that all batch jobs read the repaired copies.

    The source files are not modified. Each repaired copy is published atomically next to its source and is read
    instead from then on. Rerunning, even after an interruption, neither loses nor duplicates records.
    """
    for name in visit_export_names(include_outpatient):
        location = repair_location(spark, data_dir, name)
        if not location.exists():
            records = reassemble_records(
                read_lines(spark, ExportFormat.CSV.path(data_dir, name))
            ).where("record_no > 0")
            location.publish(
                records.select("record_text").write.option("lineSep", "\n").text
            )


def run_diagnosis_recovery(
    spark: SparkSession,
    malformed_path: str,
    data_dir: str,
    output_dir: str,
    stored_as: ExportFormat = ExportFormat.CSV,
) -> DataFrame:
    """Join the visits recovered from malformed exports to the diagnosis codes in a data folder.

    Invalid records are written to the ``quarantine`` stage with their file, record number and rejection reason.
    """
    folder = JobFolder(spark, output_dir, [malformed_path])
    validated = parse_and_validate_records(
        reassemble_records(read_lines(spark, malformed_path))
    )
    rejected_text = F.when(~F.col("accepted"), F.col("record_text"))
    validated = pin(validated.withColumn("record_text", rejected_text).drop("raw_row"))
    rejected = validated.where("NOT accepted").select(
        "file_path", "record_no", "reason", "record_text"
    )
    folder.table("quarantine", lambda: rejected)

    code_export = loading.validate_export(
        read_exports(spark, data_dir, [CODES], stored_as)[CODES]
    )
    return loading.join_diagnoses(
        loading.load_visits({loading.REPAIRED: validated}),
        loading.load_diagnosis_codes(code_export),
    )
