"""Read and write the clinical exports.

A data directory stores each export as ``<name>.csv`` or ``<name>.parquet``, either a single file or a
directory. If a malformed CSV export has been repaired in place, the repaired copy is read instead.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from prodrome.concurrency import map_concurrently
from prodrome.functions.text import csv_field, table_name_of
from prodrome.sources.files import Location
from prodrome.sources.layouts import CANDIDATE_FEATURES, TABLE_SCHEMAS, export_schema
from prodrome.sources.scratch import run_with_metrics

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip files are not splittable, so write many small files to allow parallel reads.
_CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}
_MULTILINE_MARKER = "_multiline"
_REPAIRS_DIR = "_repaired"


class ExportFormat(str, Enum):
    """The storage format of the exports in a data directory.

    ``CSV`` has one record per line, so Spark can split even a single large file across tasks.
    ``MULTILINE_CSV`` allows line breaks inside quotes, but is limited to one task per file. An empty
    ``_multiline`` marker file in a ``CSV`` export's directory enables this for that export in batch jobs.
    ``PARQUET`` has the same string columns plus ``received_at``, the delivery timestamp.
    """

    CSV = "csv"
    MULTILINE_CSV = "multiline-csv"
    PARQUET = "parquet"

    @property
    def source(self) -> str:
        return "parquet" if self is ExportFormat.PARQUET else "csv"

    @property
    def options(self) -> dict[str, str]:
        if self is ExportFormat.PARQUET:
            return {}
        return {**_CSV_DIALECT, "multiLine": str(self is ExportFormat.MULTILINE_CSV)}

    def schema(self, name: str) -> StructType:
        base_schema = export_schema(name)
        return (
            base_schema.add("received_at", TimestampType())
            if self is ExportFormat.PARQUET
            else base_schema
        )

    def path(self, data_dir: str, name: str) -> str:
        return f"{data_dir.rstrip('/')}/{name}.{self.source}"

    def paths(self, data_dir: str, names: Iterable[str]) -> list[str]:
        return [self.path(data_dir, name) for name in names]


def read_exports(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    stored_as: ExportFormat = ExportFormat.CSV,
) -> dict[str, DataFrame]:
    """Read the named exports from a data directory, with every exported field as a string."""
    is_csv = stored_as is not ExportFormat.PARQUET
    repair_dirs = (Location(spark, data_dir) / _REPAIRS_DIR).names() if is_csv else []

    def read_export(name: str) -> DataFrame:
        if any(repair_dir.startswith(f"{name}-") for repair_dir in repair_dirs):
            return _read_repair(spark, data_dir, name)
        path = stored_as.path(data_dir, name)
        has_multiline_marker = (
            is_csv and (Location(spark, path) / _MULTILINE_MARKER).exists()
        )
        options = (
            ExportFormat.MULTILINE_CSV if has_multiline_marker else stored_as
        ).options
        return spark.read.load(
            path, stored_as.source, stored_as.schema(name), **options
        )

    return {name: read_export(name) for name in names}


def repair_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the directory for a CSV export's repaired records (one per line), keyed by its current signature."""
    signature = Location(spark, ExportFormat.CSV.path(data_dir, name)).signature()
    return (
        Location(spark, data_dir)
        / _REPAIRS_DIR
        / "-".join(map(str, (name, *signature)))
    )


def _read_repair(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    repair_dir = repair_location(spark, data_dir, name)
    if not repair_dir.exists():
        raise ValueError(
            f"The export {name} has changed since it was repaired. Repair it again."
        )
    fields = [
        csv_field(F.col("value"), index).alias(column)
        for index, column in enumerate(export_schema(name).names)
    ]
    # Using a generator (inline) stops the optimizer from re-extracting a field for every validation check.
    return spark.read.text(repair_dir.path, lineSep="\n").select(
        F.inline(F.array(F.struct(*fields)))
    )


@dataclass(frozen=True)
class CandidateList:
    """A named list of candidate features, stored in a Parquet table of ``list_name, event_source, feature``."""

    path: str
    name: str

    @classmethod
    def all_in(cls, spark: SparkSession, path: str) -> list["CandidateList"]:
        list_names = (
            spark.read.schema(TABLE_SCHEMAS[CANDIDATE_FEATURES])
            .parquet(path)
            .select("list_name")
            .distinct()
        )
        return [cls(path, name) for (name,) in sorted(list_names.dropna().collect())]

    def entries(self, spark: SparkSession) -> DataFrame:
        candidates = spark.read.schema(TABLE_SCHEMAS[CANDIDATE_FEATURES]).parquet(
            self.path
        )
        entries = candidates.where(F.col("list_name") == self.name)
        if entries.isEmpty():
            raise ValueError(f"{self.path} has no list {self.name!r}.")
        return entries


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an auxiliary Parquet table, such as a stored model, from the data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def register_csv(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Register a CSV file with a header row as a temporary view, named after the file by default."""
    df = spark.read.options(**_CSV_DIALECT).csv(path)
    df.createOrReplaceTempView(name or table_name_of(path.rstrip("/")))
    return df


def write_csv_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], data_dir: str
) -> None:
    """Write tables as new gzipped CSV exports, adding a multiline marker to any with line breaks in a field."""

    def write_export(name: str) -> None:
        def write_csv(df: DataFrame) -> None:
            writer = df.write.options(**_CSV_DIALECT, **_CSV_WRITE_OPTIONS)
            writer.csv(ExportFormat.CSV.path(data_dir, name))

        columns = export_schema(name).names
        row_text = F.expr(f"concat_ws('', {', '.join(columns)})")
        has_line_breaks = F.bool_or(row_text.contains("\n") | row_text.contains("\r"))
        if run_with_metrics(
            write_csv, exports[name].selectExpr(columns), has_breaks=has_line_breaks
        )[1]["has_breaks"]:
            (
                Location(spark, ExportFormat.CSV.path(data_dir, name))
                / _MULTILINE_MARKER
            ).touch()

    map_concurrently(spark, write_export, exports)
