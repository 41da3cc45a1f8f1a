"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame functions.

A directory maps the leading bits of a text's hash key to a bucket. A bucket that exceeds its capacity splits in
two, and the directory doubles when the split needs another prefix bit (Fagin et al., "Extendible Hashing", 1979).
One task handles each bucket's key range and writes its file. Distinct texts with the same key are chained, and a
probe compares bytes along the chain, so a hash collision never merges two texts.

Texts are duplicates if they are identical after ASCII lowercasing. The index stores a text's bytes only if its
key occurs more than once; other texts are compared by SHA-256 digest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal, create_literal_df
from prodrome.llm.columns import ascii_lower
from prodrome.llm.tables import (
    ROW_TYPE,
    select_keyed_texts,
    build_lookup,
    deduplicate_by_marks,
)
from prodrome.operators.joins import salted_join
from prodrome.sources.scratch import (
    checkpoint_with_metrics,
    scratch_path,
    materialize_as_parquet,
)

BUCKET_BYTES = 128 << 20
_MIN_BUCKET_BYTES = 64 << 10
_ENTRY_BYTES = 100
_MAX_DEPTH = 20
_EXTRA_DEPTH = 3
_ENTRY_TYPE = f"struct<keeper: {ROW_TYPE}, group_size: bigint, text_sha256: string, bytes: binary>"
_HEADER_SCHEMA = "key_bits int, slots array<int>"


@dataclass(frozen=True)
class BucketDirectory:
    """Mapping from hash key prefixes to buckets. A bucket ID is a 1 bit followed by the bucket's prefix."""

    slots: tuple[int, ...] = (1,)

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> list[int]:
        """Distinct bucket IDs, ordered by key range."""
        return list(dict.fromkeys(self.slots))

    def split(self, overfull_buckets: set[int]) -> BucketDirectory:
        """Split the given buckets in two, first doubling the directory if any of them has only one slot."""
        if any(bucket.bit_length() > self.depth for bucket in overfull_buckets):
            return BucketDirectory(
                tuple(bucket for bucket in self.slots for _ in range(2))
            ).split(overfull_buckets)
        slots = list(self.slots)
        for slot, bucket in enumerate(self.slots):
            if bucket in overfull_buckets:
                slots[slot] = (
                    2 * bucket + (slot >> (self.depth - bucket.bit_length())) % 2
                )
        return BucketDirectory(tuple(slots))

    def grown(self, range_sizes: list[int], capacity: int) -> BucketDirectory:
        """Split buckets until each fits within ``capacity`` or covers a single key range.

        ``range_sizes`` gives the data size of each equal-width key range.
        """
        cumulative_sizes = [0, *accumulate(range_sizes)]

        def is_overfull(bucket: int) -> bool:
            width = len(range_sizes) >> (bucket.bit_length() - 1)
            start = bucket * width - len(range_sizes)
            return (
                width > 1
                and cumulative_sizes[start + width] - cumulative_sizes[start] > capacity
            )

        directory = self
        while overfull_buckets := set(filter(is_overfull, directory.buckets)):
            directory = directory.split(overfull_buckets)
        return directory

    def owner(self, key: Column) -> Column:
        """Return a key's partition ID: its bucket's index in ``buckets``, which identifies its task and file."""
        partition_ids = {bucket: idx for idx, bucket in enumerate(self.buckets)}
        slot_partitions = typed_literal(
            [partition_ids[bucket] for bucket in self.slots], "array<int>"
        )
        return F.get(slot_partitions, _leading_bits(key, self.depth))


@dataclass(frozen=True)
class DedupIndex:
    """Index of the distinct texts in a corpus, stored at a path accessible to every executor."""

    spark: SparkSession
    path: str
    directory: BucketDirectory
    key_bits: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ) -> DedupIndex:
        """Build an index of ``docs`` at a new path, by default under the checkpoint directory.

        Neither ``bucket_bytes`` nor ``key_bits`` affects results; shorter keys only lengthen the collision chains.
        """
        spark = docs.sparkSession
        keyed_docs = _with_hash_key(docs, key_bits)
        digests = keyed_docs.select(
            "key",
            "row",
            F.sha2("bytes", 256).alias("digest"),
            F.length("bytes").alias("length"),
        )
        key_stats = digests.groupBy("key").agg(
            F.count("*").alias("group_size"),
            F.max("row").alias("keeper"),
            F.max("digest").alias("text_sha256"),
            (
                _ENTRY_BYTES + F.when(F.count("*") > 1, F.max("length")).otherwise(0)
            ).alias("load"),
        )
        key_stats, metrics = checkpoint_with_metrics(key_stats, load=F.sum("load"))
        directory = _build_bucket_directory(
            key_stats, metrics["load"] or 0, bucket_bytes
        )
        index = cls(
            spark, path or scratch_path(spark, "copy-index"), directory, key_bits
        )

        duplicate_keys = build_lookup(
            key_stats.where("group_size > 1").select("key"), "key"
        )
        candidates = materialize_as_parquet(
            duplicate_keys.join(keyed_docs, "left_semi"), "contenders"
        )
        # Partial aggregation means each task shuffles one row per text, however many duplicates it has.
        texts = candidates.groupBy("key", "bytes").agg(
            F.max("row").alias("keeper"), F.count("*").alias("group_size")
        )
        texts = texts.withColumn("text_sha256", F.sha2("bytes", 256))
        index._write_buckets(
            texts.unionByName(
                key_stats.where("group_size = 1"), allowMissingColumns=True
            )
        )
        index._probe(
            candidates, index._chains().where("chain[0].bytes IS NOT NULL")
        ).write.parquet(index._at("probed"))
        header = {"key_bits": key_bits, "slots": directory.slots}
        create_literal_df(spark, [header], _HEADER_SCHEMA).write.parquet(
            index._at("directory")
        )
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DedupIndex:
        """Open an existing index. The bucket directory is written last, so an incomplete index can't be opened."""
        header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/directory").first()
        return cls(spark, path, BucketDirectory(tuple(header.slots)), header.key_bits)

    def members(self) -> DataFrame:
        """Return every indexed ``row`` with the ``keeper``, ``group_size`` and ``text_sha256`` of its text."""
        singletons = self._chains().select(F.inline("chain")).where("bytes IS NULL")
        singletons = singletons.select(
            F.col("keeper").alias("row"), "keeper", "group_size", "text_sha256"
        )
        return singletons.unionByName(
            self.spark.read.schema(singletons.schema).parquet(self._at("probed"))
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id, group_size`` for each row of ``docs`` whose text is already in the index.

        Partition pruning limits the read to the buckets that the documents hash to.
        """
        keyed_docs = _with_hash_key(docs, self.key_bits)
        partition_ids = keyed_docs.agg(
            F.collect_set(self.directory.owner(F.col("key")))
        ).first()[0]
        matches = self._probe(
            keyed_docs, self._chains().where(F.col("owner").isin(partition_ids))
        )
        return matches.select(
            "row.doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size"
        )

    def _at(self, subdir: str) -> str:
        return f"{self.path}/{subdir}"

    def _chains(self) -> DataFrame:
        return self.spark.read.schema(
            f"key bigint, chain array<{_ENTRY_TYPE}>, owner int"
        ).parquet(self._at("buckets"))

    def _write_buckets(self, entries: DataFrame) -> None:
        partitioned = entries.withColumn("owner", self.directory.owner(F.col("key")))
        partitioned = partitioned.repartitionById(len(self.directory.buckets), "owner")
        chain = F.collect_list(F.struct("keeper", "group_size", "text_sha256", "bytes"))
        chains = (
            partitioned.groupBy("owner", "key")
            .agg(chain.alias("chain"))
            .sortWithinPartitions("owner", "key")
        )
        chains.write.partitionBy("owner").parquet(self._at("buckets"))

    @staticmethod
    def _probe(keyed_docs: DataFrame, chains: DataFrame) -> DataFrame:
        def matches_text(entry: Column) -> Column:
            return F.coalesce(
                entry["bytes"] == F.col("bytes"),
                entry["text_sha256"] == F.sha2("bytes", 256),
            )

        joined = salted_join(keyed_docs, chains.select("key", "chain"), ["key"])
        return joined.select("row", F.inline(F.filter("chain", matches_text))).drop(
            "bytes"
        )


def mark_exact_duplicates(index: DedupIndex) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each indexed row.

    The row with the largest ``doc_id`` in each duplicate group is kept. Null and empty texts are treated as equal.
    Identical rows each count towards ``group_size`` and get the same result. A row with a null ID is kept only if
    every ID in its group is null.
    """
    is_kept = (F.col("row") == F.col("keeper")).alias("kept")
    keep_id = F.col("keeper.doc_id").alias("keep_id")
    return index.members().select(
        "row.doc_id", keep_id, "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per duplicate group, preserving all columns; see ``mark_exact_duplicates``."""
    duplicates = DedupIndex.build(docs).members().where("group_size > 1")
    return deduplicate_by_marks(
        docs, duplicates.withColumn("kept", F.col("row") == F.col("keeper"))
    )


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    normalised = select_keyed_texts(docs).select(
        "row", ascii_lower(F.col("text")).cast("binary").alias("bytes")
    )
    return normalised.withColumn("key", F.shiftleft(F.xxhash64("bytes"), 64 - key_bits))


def _leading_bits(key: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - num_bits).cast("int")


def _build_bucket_directory(
    key_stats: DataFrame, total_bytes: int, bucket_bytes: int
) -> BucketDirectory:
    """Plan buckets of at most ``bucket_bytes``, or smaller ones if needed to use every shuffle partition."""
    num_partitions = int(
        key_stats.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    capacity = min(bucket_bytes, max(total_bytes // num_partitions, _MIN_BUCKET_BYTES))
    depth = min(
        math.ceil(total_bytes / capacity).bit_length() + _EXTRA_DEPTH, _MAX_DEPTH
    )
    bytes_by_prefix = dict(
        key_stats.groupBy(_leading_bits(F.col("key"), depth))
        .agg(F.sum("load"))
        .collect()
    )
    return BucketDirectory().grown(
        [bytes_by_prefix.get(prefix, 0) for prefix in range(1 << depth)], capacity
    )
