"""Reassemble encounter records that an export split across multiple physical lines.

The input is a table of ``file_path, line_no, line_text`` in any order. Files are processed in
blocks of consecutive lines, so one large file parallelizes as well as many small ones. If the
input already has a ``block`` column, ``line_no`` only needs to order the lines within each block.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.text import csv_field, has_csv_field, table_name
from prodrome.operators.loading import validate_export
from prodrome.operators.ordering import SLICE, with_running_totals
from prodrome.sources.layouts import INPATIENT, OUTPATIENT, export_schema

# Every record starts with the name of its source system, which has this prefix.
RECORD_MARKER = "Exact"
LINES_PER_BLOCK = 16_384


def with_running_line_count(
    lines: DataFrame, condition: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the per-file running count of lines matching ``condition``, including the current line."""
    # Wide gaps in line numbers can put every line in its own block.
    if derive_blocks := "block" not in lines.columns:
        lines = lines.withColumn("block", F.expr(f"line_no div {LINES_PER_BLOCK}"))
    flagged = lines.withColumns(
        {"counted": condition.cast("int"), SLICE: F.col("block")}
    )
    totals = with_running_totals(
        flagged, ["file_path"], "line_no", ["counted"], many_slices=derive_blocks
    )
    return totals.select(*lines.columns, F.col("running_counted").alias(output_col))


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    return with_running_line_count(
        lines, F.col("line_text").startswith(RECORD_MARKER), "record_no"
    )


def reassemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one ``record_text`` per file and ``record_no``, removing all ASCII whitespace.

    Line breaks can occur anywhere, even inside ids and dates, and add spurious indentation, so all
    whitespace is unreliable. Lines before a file's first marker form record 0, the header.
    """
    return _concat_record_lines(
        lines, F.regexp_replace("line_text", r"\s+", ""), separator=""
    )


def assemble_unrepaired_records(lines: DataFrame) -> DataFrame:
    """Like ``reassemble_records``, but preserve the original whitespace and line breaks in ``record_text``."""
    return _concat_record_lines(lines, F.col("line_text"), separator="\n")


def _concat_record_lines(
    lines: DataFrame, fragment: Column, separator: str
) -> DataFrame:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("block", "line_no", fragment.alias("piece")))
    )["piece"]
    records = _with_record_numbers(lines).groupBy("file_path", "record_no")
    return records.agg(F.concat_ws(separator, sorted_fragments).alias("record_text"))


def is_outpatient_file() -> Column:
    return F.col("file_path").contains("outpatient")


def build_file_catalog(lines: DataFrame) -> DataFrame:
    """Return each file's table name and its counts of lines, records and broken (multiline) records."""
    is_record = F.col("record_no") > 0
    counts = (
        _with_record_numbers(lines)
        .groupBy("file_path", "record_no")
        .agg(F.count("*").alias("lines"))
        .groupBy("file_path")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_if(is_record).alias("record_count"),
            F.count_if(is_record & (F.col("lines") > 1)).alias("broken_records"),
        )
    )
    table_name_col = table_name(F.col("file_path")).alias("table_name")
    return counts.select(
        "file_path", table_name_col, "line_count", "record_count", "broken_records"
    )


def parse_and_validate_records(records: DataFrame) -> DataFrame:
    """Parse repaired records by field position and validate them as an encounter export.

    Files whose path contains ``outpatient`` use the outpatient layout. Records that end before the
    date field are rejected as ``too_short``.
    """
    record = F.col("record_text")
    inpatient_cols = export_schema(INPATIENT).names
    outpatient_cols = export_schema(OUTPATIENT).names

    def read_field(extract: Callable[[Column, int], Column], name: str) -> Column:
        outpatient_value = F.when(
            is_outpatient_file(), extract(record, outpatient_cols.index(name))
        )
        return outpatient_value.otherwise(extract(record, inpatient_cols.index(name)))

    fields = [
        read_field(csv_field, name).alias(name)
        for name in ("encounter_id", "patient_id", "date_text")
    ]
    # The inline() generator prevents the optimizer from repeating the extraction in every validation check.
    parsed = records.where("record_no > 0").select(
        "*", F.inline(F.array(F.struct(*fields)))
    )
    is_too_short = ~F.col("accepted") & ~read_field(has_csv_field, "date_text")
    return validate_export(parsed).withColumn(
        "reason", F.when(is_too_short, "too_short").otherwise(F.col("reason"))
    )
