"""Cluster Parquet files by a key's hash bucket, so that lookups of a few keys can skip unrelated data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_COLUMN = "key_bucket"
# Changing this value breaks compatibility with existing tables.
_NUM_BUCKETS = 16_384


def _hash_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), _NUM_BUCKETS).cast("int")


def cluster_by_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and cluster by it, so that readers can skip pages using Parquet statistics.

    A directory per bucket would create thousands of files for even a small batch. AQE splits skewed buckets.
    Rows are sorted by key within each bucket to improve compression.
    """
    return (
        df.withColumn(BUCKET_COLUMN, _hash_bucket(key))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN, key)
    )


def build_bucket_filter(df: DataFrame, key: str) -> Column:
    """Build a filter for the buckets of the keys in ``df``. Matches all rows if they span over 25% of buckets."""
    bucket_ids = df.agg(F.collect_set(_hash_bucket(key))).first()[0]
    if len(bucket_ids) > _NUM_BUCKETS / 4:
        return F.lit(True)
    return (
        F.expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids))})")
        if bucket_ids
        else F.lit(False)
    )
