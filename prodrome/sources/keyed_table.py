"""Upserts and deletes on plain Parquet."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.sources.buckets import (
    BUCKET_COLUMN,
    cluster_by_bucket,
    build_bucket_filter,
)
from prodrome.sources.files import Location

DELETED_COLUMN = "deleted"


class KeyedTable:
    """A versioned, merge-on-read table with one row per key.

    Each version stores only the changed rows and is committed atomically. A full snapshot is also
    written every ``snapshot_every`` versions, so a read never merges more than that many versions.
    Files are immutable; those older than the latest snapshot are only needed for time travel and
    can be expired. All files are clustered by a hash bucket of the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._schema = schema
        self._snapshot_every = snapshot_every
        self._changes = Location(spark, f"{path}/changes")
        self._snapshots = Location(spark, f"{path}/snapshots")

    def versions(self) -> list[int]:
        return _list_version_numbers(self._changes)

    def merge(self, version: int, changes: DataFrame) -> None:
        """Commit ``changes`` (one row per key) as ``version``. Replaying an existing version is a no-op.

        Rows whose ``deleted`` column is true delete their key; all other rows are upserted.
        """
        versions = self.versions()
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise ValueError(
                f"Version {version} would come before the stored version {versions[-1]}."
            )
        self._publish(
            self._changes / str(version),
            changes.withColumn("version", F.lit(version).cast("bigint")),
        )
        snapshot_version = max(_list_version_numbers(self._snapshots), default=-1)
        if (
            sum(v > snapshot_version for v in [*versions, version])
            >= self._snapshot_every
        ):
            self._publish(self._snapshots / str(version), self.read())

    def update(
        self,
        version: int,
        batch_df: DataFrame,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Compute changes from a newly aggregated batch and the existing rows in its buckets, then ``merge`` them."""
        batch_df.persist()
        try:
            self.merge(version, compute_changes(batch_df, self.read(near=batch_df)))
        finally:
            batch_df.unpersist()

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return _drop_deleted_rows(
            self._stored([f"{self._changes.path}/{version}"], F.lit(True)).drop(
                "version"
            )
        )

    def read(
        self, version: float = float("inf"), near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``near`` is given, the read may be pruned to the buckets containing its values of the first key column.
        """
        snapshot_version = max(
            (v for v in _list_version_numbers(self._snapshots) if v <= version),
            default=-1,
        )
        paths = (
            [f"{self._snapshots.path}/{snapshot_version}"]
            if snapshot_version >= 0
            else []
        )
        paths += [
            f"{self._changes.path}/{v}"
            for v in self.versions()
            if snapshot_version < v <= version
        ]
        if not paths:
            return create_literal_df(self.spark, [], self._schema)

        bucket_filter = (
            F.lit(True) if near is None else build_bucket_filter(near, self.keys[0])
        )
        df = self._stored(paths[:1], bucket_filter).drop("version")
        if paths[1:]:
            latest_values = [
                F.max_by(name, "version").alias(name)
                for name in df.columns
                if name not in self.keys
            ]
            changes = self._stored(paths[1:], bucket_filter)
            # The base version holds most of the data; it isn't shuffled if the changes are small enough to broadcast.
            unchanged = df.join(changes, self.keys, "left_anti")
            df = unchanged.unionByName(
                changes.groupBy(self.keys).agg(*latest_values)
            ).select(df.columns)
        return _drop_deleted_rows(df)

    def _publish(self, location: Location, df: DataFrame) -> None:
        location.publish(cluster_by_bucket(df, self.keys[0]).write.parquet)

    def _stored(self, paths: list[str], bucket_filter: Column) -> DataFrame:
        schema = f"{self._schema}, {DELETED_COLUMN} boolean, version bigint, {BUCKET_COLUMN} int"
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .where(bucket_filter)
            .drop(BUCKET_COLUMN)
        )


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.where(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)


def _list_version_numbers(directory: Location) -> list[int]:
    return sorted(int(name) for name in directory.names() if name.isdigit())
