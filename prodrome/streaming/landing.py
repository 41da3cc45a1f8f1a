"""The landing zone where export files arrive."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from prodrome.operators import loading
from prodrome.sources.exports import ExportFormat, read_exports
from prodrome.sources.files import Location
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.keyed_table import KeyedTable

# By default Spark ignores a new file whose modification time is over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Landing:
    """A landing directory that receives new files for each export.

    By default a job processes the available files and returns, which suits scheduled runs. With a
    ``poll_interval`` such as ``"10 minutes"`` it keeps running. ``bytes_per_batch`` splits a backlog
    into micro-batches that are committed individually.
    """

    spark: SparkSession
    data_dir: str
    stored_as: ExportFormat = ExportFormat.CSV
    bytes_per_batch: int = 256 * 2**30
    poll_interval: str | None = None

    def __post_init__(self) -> None:
        if not Location(self.spark, self.data_dir).exists():
            raise FileNotFoundError(f"There is no data folder {self.data_dir}.")

    def arriving(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named exports as validated streams. An export with no files yet yields an empty stream."""
        options = {
            **self.stored_as.options,
            "maxBytesPerTrigger": self.bytes_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }

        def read_stream(name: str) -> DataFrame:
            # Use a glob so that the path can match either a single file or a directory.
            path = self.stored_as.path(self.data_dir, f"{{{name}}}")
            return self.spark.readStream.load(
                path, self.stored_as.source, self.stored_as.schema(name), **options
            )

        return loading.validate_exports({name: read_stream(name) for name in names})

    def at_rest(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the current contents of the named exports as validated static DataFrames."""
        return loading.validate_exports(
            read_exports(self.spark, self.data_dir, names, self.stored_as)
        )

    def paths(self, names: Iterable[str]) -> list[str]:
        return self.stored_as.paths(self.data_dir, names)

    def output(
        self,
        output_dir: str,
        static_inputs: Iterable[str] = (),
        settings: object = None,
    ) -> JobFolder:
        """Return the job's output folder. Resuming fails if any of the static inputs have changed."""
        return JobFolder(
            self.spark, output_dir, static_inputs, (self.data_dir.rstrip("/"), settings)
        )

    def run(self, job_folder: JobFolder, **writers: DataStreamWriter) -> None:
        """Run the named stream writers concurrently until they terminate; if one fails, stop the others."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=job_folder.path(f"checkpoints/{name}")
                    )
                )
            while queries:
                queries = [query for query in queries if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


def build_upsert_writer(
    stream: DataFrame,
    table: KeyedTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    compute_updates: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that applies ``transform_batch`` to each micro-batch and upserts the result exactly once.

    If the new rows depend on existing ones, ``compute_updates`` derives them as in ``KeyedTable.update``.
    The batch id is used as the table version, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Force evaluation: stateful operators only commit their state for a batch that is actually computed.
            batch_df.write.format("noop").mode("append").save()
        elif compute_updates:
            table.update(batch_id, transform_batch(batch_df), compute_updates)
        else:
            table.merge(batch_id, transform_batch(batch_df))

    return stream.writeStream.foreachBatch(upsert_batch)
