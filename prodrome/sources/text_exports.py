"""Plain-text I/O for exports: read physical lines and write repaired records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.sources.files import Location
from prodrome.sources.layouts import EXPORT_LINES, TABLE_SCHEMAS

_MAX_READABLE_NAME_LENGTH = 120


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the physical lines at a location as ``file_path, line_no, line_text``.

    A location ending in ``.parquet`` already has this schema. Any other is read as a text file or a
    directory tree of text files, with paths relative to the location's parent. Spark splits large
    files across tasks, so text input also gets a ``block`` column, within which ``line_no`` increases.
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[EXPORT_LINES]).parquet(location)
    parent_depth = Location(spark, location).depth() - 1
    relative_uri = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{parent_depth}}}", ""
    )
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )


def export_label(file_path: Column | str) -> Column:
    """Build a short, readable, filesystem-safe label that is unique to an export's path."""
    readable_name = F.right(
        F.regexp_replace(file_path, r"[^\w.-]", "_"), F.lit(_MAX_READABLE_NAME_LENGTH)
    )
    return F.concat_ws("-", readable_name, F.left(F.sha2(file_path, 256), F.lit(16)))


def write_records(records: DataFrame, path: str) -> None:
    """Write one record per line, partitioned by export into ``export=<label>`` directories.

    A large export spans several part files. Reading them in part number order yields its records in
    order, header first.
    """
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_records = (
        records.select(
            export_label("file_path").alias("export"), "record_no", "record_text"
        )
        .repartitionByRange(num_partitions, "export", "record_no")
        .sortWithinPartitions("export", "record_no")
    )
    sorted_records.drop("record_no").write.partitionBy("export").option(
        "maxRecordsPerFile", 0
    ).text(path, lineSep="\n")


def write_as_one_export(records: DataFrame, path: str) -> None:
    """Write records from files with the same layout as a single export, with one text file per task.

    Headers are sorted to the top of each file, so none can be mistaken for the continuation of a record.
    """
    sorted_records = records.sortWithinPartitions(
        F.col("record_no") > 0, "file_path", "record_no"
    )
    sorted_records.select("record_text").write.text(path, lineSep="\n")


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by ``write_records``, with their ``export`` label and the part number in ``block``."""
    part_no = F.regexp_extract("file_path", r"/part-(\d+)[^/]*\z", 1).cast("int")
    return read_lines(spark, path).select(
        F.regexp_extract("file_path", r"/export=([^/]+)/", 1).alias("export"),
        F.struct(part_no.alias("part"), "block").alias("block"),
        "line_no",
        "line_text",
    )


def write_packed_records(records: DataFrame, path: str) -> None:
    """Write one record per line, prefixed with two CSV fields: the export label and the record number.

    The output has one file per task and is not partitioned by export. Creating, committing and listing a
    directory costs more than writing a small export's records, and much of that work is single-threaded.
    """
    line = F.concat_ws(",", export_label("file_path"), "record_no", "record_text")
    records.select(line).write.text(path, lineSep="\n")


def read_packed_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_packed_records`` as ``export, record_no, record_text``."""
    fields = F.split("value", ",", 3)
    return spark.read.text(path, lineSep="\n").select(
        fields[0].alias("export"),
        fields[1].cast("bigint").alias("record_no"),
        fields[2].alias("record_text"),
    )
