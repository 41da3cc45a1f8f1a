"""Streaming ingestion of lab results, medication fills and vital signs."""

from pyspark.sql import DataFrame

from prodrome.operators import loading
from prodrome.sources.layouts import LABS, MEDICATIONS, VITALS
from prodrome.streaming.landing import Landing


def append_events(landing: Landing, output_dir: str) -> DataFrame:
    """Append valid rows to the ``events`` table and invalid rows, with the rejection reason, to ``quarantine``.

    Both are Spark file sinks, whose commit log hides the files of an uncommitted batch from Spark
    readers. The job is stateless and needs no shuffle. Returns the events table.
    """
    job_folder = landing.output(output_dir, settings="events")
    exports = landing.arriving([LABS, MEDICATIONS, VITALS])
    events = loading.events(loading.load_patient_tables(exports)).select(
        loading.EVENT_COLUMNS
    )
    streams = {"events": events, "quarantine": loading.quarantine(exports)}
    writers = {
        name: df.writeStream.format("parquet").option("path", job_folder.path(name))
        for name, df in streams.items()
    }
    landing.run(job_folder, **writers)
    return landing.spark.read.schema(events.schema).parquet(job_folder.path("events"))
