"""Load the exports into four typed event tables and a quarantine table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.concurrency import run_concurrently
from prodrome.operators import loading
from prodrome.operators.loading import EVENT_SOURCES
from prodrome.operators.summaries import fill_missing_groups
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import export_names


@dataclass(frozen=True)
class IngestResult:
    """Ingestion output: the typed ``tables`` keyed by event source, and the ``quarantine`` table."""

    tables: dict[str, DataFrame]
    quarantine: DataFrame

    def events(self) -> DataFrame:
        return loading.events(self.tables)

    def account(self) -> DataFrame:
        """Summarize loaded rows, rejected rows, distinct patients and the time range per event source.

        Distinct patients are counted in a separate aggregation, so that only their ids are buffered and shuffled,
        without per-patient counts and timestamps.
        """
        rejected = self.quarantine.select(loading.rejected_event_source())
        all_rows = self.events().unionByName(rejected, allowMissingColumns=True)
        summary = all_rows.groupBy("event_source").agg(
            F.count("patient_id").alias("loaded_rows"),
            F.count_if(F.isnull("patient_id")).alias("rejected"),
            F.lit(0).cast("bigint").alias("patients"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        for source, df in self.tables.items():
            patient_count = df.agg(
                F.lit(source).alias("event_source"),
                F.count_distinct("patient_id").alias("patients"),
            )
            summary = summary.unionByName(patient_count, allowMissingColumns=True)
        return fill_missing_groups(summary, "event_source", EVENT_SOURCES)


def ingest(folder: JobFolder, validated_exports: loading.Exports) -> IngestResult:
    """Write the ``quarantine``, ``diagnosis``, ``lab``, ``medication`` and ``vital`` stages.

    Each export is parsed and validated once, then staged in ``screened/<export>`` with only the required columns.
    Rows are written in read order, because writing rejected rows to separate files would require sorting all rows.
    """

    def stage_export(name: str) -> DataFrame:
        return folder.table(
            f"screened/{name}", partial(loading.essentials, validated_exports[name])
        )

    exports = run_concurrently(
        folder.spark, {name: partial(stage_export, name) for name in validated_exports}
    )
    builders = {
        source: partial(loading.typed_table, exports, source)
        for source in EVENT_SOURCES
    }
    builders["quarantine"] = partial(loading.quarantine, exports)
    stages = {
        name: partial(folder.table, name, build) for name, build in builders.items()
    }
    tables = run_concurrently(folder.spark, stages)
    return IngestResult(
        {source: tables[source] for source in EVENT_SOURCES}, tables["quarantine"]
    )


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    include_outpatient: bool = True,
    stored_as: ExportFormat = ExportFormat.CSV,
) -> IngestResult:
    """Ingest a data folder and register each raw export as a temporary view named after its file."""
    names = export_names(include_outpatient)
    exports = read_exports(spark, data_dir, names, stored_as)
    for name, export in exports.items():
        export.createOrReplaceTempView(name)
    folder = JobFolder(spark, output_dir, stored_as.paths(data_dir, names), stored_as)
    return ingest(folder, loading.validate_exports(exports))
