"""Manage the output directory of a restartable job."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from prodrome.sources.files import Location
from prodrome.sources.keyed_table import KeyedTable

# Part of the job fingerprint, so an older layout is rejected just like a settings mismatch.
_LAYOUT_VERSION = 3
# IDs and dates have too many distinct values for dictionary encoding, and the default codec compresses them poorly.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

logger = logging.getLogger(__name__)


class JobFolder:
    """A directory of named, write-once stages. A rerun reuses completed stages and builds the rest.

    The directory must initially be new or empty. It records a fingerprint of the first run's settings
    and inputs, and rejects runs with a different fingerprint, since its stages would be stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_paths: Iterable[str] = (),
        settings: object = None,
    ):
        self.spark = spark
        self._root = Location(spark, path)
        fingerprint = repr(
            (
                [
                    (source, Location(spark, source).signature())
                    for source in input_paths
                ],
                settings,
                _LAYOUT_VERSION,
            )
        )
        self._claim(f"_job-{hashlib.sha256(fingerprint.encode()).hexdigest()}")

    def _claim(self, job_marker: str) -> None:
        contents = self._root.names()
        if contents and job_marker not in contents:
            raise ValueError(
                f"{self._root.path} holds files of other inputs or settings. Choose a new folder."
            )
        (self._root / job_marker).touch()

    def path(self, name: str) -> str:
        return (self._root / name).path

    def has(self, name: str) -> bool:
        """Return whether the named stage is complete."""
        return (self._root / name).exists()

    def stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Return a stage's output path, first writing it with ``write_fn`` unless it already exists."""
        location = self._root / name
        if location.exists():
            logger.info("Reusing %s", location.path)
        else:
            start_time = time.monotonic()
            location.publish(write_fn)
            logger.info(
                "Wrote %s in %.1f s", location.path, time.monotonic() - start_time
            )
        return location.path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write or reuse a stage as a Parquet table. The returned DataFrame always reads from the written files."""
        # Capture the schema of a newly built table to avoid a schema inference job.
        schemas = []

        def write_table(path: str) -> None:
            df = build_fn()
            schemas.append(df.schema)
            df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)

        path = self.stage(name, write_table)
        return self.spark.read.load(path, "parquet", *schemas)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a keyed table in this directory that later runs can update incrementally."""
        return KeyedTable(self.spark, self.path(name), schema, keys)
