"""Skew-aware joins between a large table and a lookup table."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from prodrome.functions.constants import create_literal_df
from prodrome.sources.scratch import checkpoint_with_metrics

# Only the most frequent keys are split. Any other key accounts for less than 1/MAX_HOT_KEYS of the
# rows and is joined normally.
MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 8
# This many narrow rows can be sorted and grouped several times within a few hundred MB.
ROWS_PER_TASK = 500_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold for measured sizes, in bytes; negative if broadcasting is disabled."""
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    setting = (
        spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) or default
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def size_in_memory(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes in a Spark row: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            data_size = F.octet_length(value)
        case StructType():
            data_size = sum(
                (
                    size_in_memory(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
        case ArrayType(elementType=element_type):
            data_size = F.aggregate(
                value, F.lit(0), lambda acc, x: acc + size_in_memory(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            return size_in_memory(
                F.map_entries(value),
                ArrayType(StructType().add("key", key_type).add("value", value_type)),
            )
        case UserDefinedType():
            return size_in_memory(F.unwrap_udt(value), data_type.sqlType())
        case _:
            return F.lit(8)
    return 8 + F.coalesce(data_size, F.lit(0))


class Lookup:
    """A lookup table with one row per key, checkpointed and measured once for joining to large tables.

    If it fits within the session's broadcast threshold or ``allowance`` bytes, it is broadcast to avoid
    shuffling the large side. Otherwise the join falls back to ``salted_join``.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], allowance: int = 0):
        self.keys = list(keys)
        row_size = size_in_memory(F.struct(*table.columns), table.schema)
        self.table, metrics = checkpoint_with_metrics(table, bytes=F.sum(row_size))
        self.is_small = (metrics["bytes"] or 0) <= max(
            get_broadcast_threshold(table.sparkSession), allowance
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``df`` on the left; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use ``Lookup``."""
    return Lookup(table, keys).join(df, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting each hot key of ``df`` in proportion to its frequency.

    Only lookup rows with hot keys are replicated. The result matches an unsalted join regardless of
    which keys are detected as hot. Detection takes an extra pass over the join keys, so ``df`` should
    come from scans or checkpoints, not from a shuffle.
    """
    salt_counts = [
        {"_key_hash": key, "_ways": num_salts}
        for key, num_salts in _sample_keys(df, keys).hot.items()
    ]
    hot_keys = F.broadcast(
        create_literal_df(df.sparkSession, salt_counts, "_key_hash bigint, _ways int")
    )
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    num_salts = F.coalesce("_ways", F.lit(1))
    # Hash only one non-key column so that the rest can still be pruned. The partition id spreads even
    # exact duplicates and, unlike a random number, is stable across task retries.
    salt_columns = [name for name in df.columns if name not in keys][:1]
    salt = F.pmod(F.xxhash64(*salt_columns, F.spark_partition_id()), num_salts).cast(
        "int"
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_salt"))
    replicated = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class KeyGroup:
    """Either the hot keys or the non-hot keys of a table; ``holds`` is the predicate that selects their rows.

    Rows with non-hot keys are shuffled once, without a salt, so that later steps on the same keys can reuse the
    partitioning. Rows with hot keys are not shuffled; the small amount of data they need is broadcast instead.
    ``partitions`` sets the shuffle partition count; if it is None, Spark chooses.
    """

    keys: list[str]
    holds: Column
    is_hot: bool = False
    partitions: int | None = None

    def _by_key(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.partitions, *self.keys)
            if self.partitions
            else df.repartition(*self.keys)
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Select this group's rows for a join. Hot keys are not repartitioned, so the join can still split them."""
        df = df.where(self.holds)
        return self._by_key(df) if self.partitions and not self.is_hot else df

    def join(self, df: DataFrame, lookup: Lookup, how: str = "inner") -> DataFrame:
        """Join this group's rows to a lookup on the same keys."""
        lookup_df = lookup.table.where(self.holds)
        if self.is_hot or lookup.is_small:
            lookup_df = F.broadcast(lookup_df)
        elif self.partitions:
            df = self._by_key(df)
            lookup_df = self._by_key(lookup_df)
        return df.join(lookup_df, self.keys, how)

    def grouped(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate this group's rows. The grouping columns must include ``keys``, which also partition the result.

        Non-hot keys have few rows, scattered across input partitions, so map-side aggregation would
        fill each task's memory with nearly one group per row.
        """
        return (
            self._by_key(aggregate(df)) if self.is_hot else aggregate(self._by_key(df))
        )

    def with_aggregates(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregate columns to this group's rows."""
        if not self.is_hot:
            df = self._by_key(df) if self.partitions else df
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        aggregated = df.groupBy(self.keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return df.join(F.broadcast(aggregated), self.keys).select(
            *df.columns, *aggregates
        )


def split_keys_by_skew(df: DataFrame, keys: Sequence[str]) -> list[KeyGroup]:
    """Return the non-hot key group and, if sampling ``df`` finds any, a group of up to ``MAX_HOT_KEYS`` hot keys."""
    return _build_key_groups(keys, list(_sample_keys(df, keys).hot))


def split_keys_with_partition_sizing(
    df: DataFrame, keys: Sequence[str]
) -> list[KeyGroup]:
    """Like ``split_keys_by_skew``, but size partitions to at most roughly ``ROWS_PER_TASK`` rows each.

    Spark never adds partitions to an aggregation, and coalesces them by compressed size. Without explicit sizing,
    tasks on a large table exceed their memory, and every sort and aggregation on the keys spills all rows again.
    """
    spark = df.sparkSession
    sample = _sample_keys(df, keys, largest_piece=ROWS_PER_TASK)
    required = math.ceil(sample.rows / ROWS_PER_TASK)
    configured = _get_shuffle_partitions(spark)
    use_default = required <= min(configured, spark.sparkContext.defaultParallelism)
    return _build_key_groups(
        keys, list(sample.hot), None if use_default else max(required, configured)
    )


def _build_key_groups(
    keys: Sequence[str], hot_hashes: list[int], partitions: int | None = None
) -> list[KeyGroup]:
    if not hot_hashes:
        return [KeyGroup(list(keys), F.lit(True), partitions=partitions)]
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return [
        KeyGroup(list(keys), ~is_hot, partitions=partitions),
        KeyGroup(list(keys), is_hot, is_hot=True, partitions=partitions),
    ]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _KeySample(NamedTuple):
    rows: float
    hot: dict[int, int]


def _sample_keys(
    df: DataFrame, keys: Sequence[str], largest_piece: float = math.inf
) -> _KeySample:
    """Return the row count of ``df`` and up to ``MAX_HOT_KEYS`` hot key hashes with their salt bucket counts.

    Both are estimated from a sample. The target bucket size is a quarter of a partition or
    ``largest_piece`` rows, whichever is smaller.
    """
    sample = df.select(F.xxhash64(*keys).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    top_keys = (
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS + 1)
    )
    counts = dict(top_keys.collect())
    sample_size = counts.pop(None, 0)
    quarter_partition_rows = sample_size / (
        4 * _get_shuffle_partitions(df.sparkSession)
    )
    bucket_size = max(
        min(quarter_partition_rows, largest_piece * _SAMPLE_FRACTION), _MIN_SAMPLED_ROWS
    )
    salt_counts = {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }
    return _KeySample(sample_size / _SAMPLE_FRACTION, salt_counts)
