"""Helpers for normalising document tables, joining results back to them, and filtering them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.operators.joins import Lookup

ROW_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Broadcast tables up to this measured size, even above the session threshold, to avoid shuffling the corpus.
_BROADCAST_ALLOWANCE_BYTES = 16 << 20
_BINS_PER_DOUBLING = 16
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a key that identifies a document even if its id is null or reused. Duplicate rows share a key."""
    return F.struct(_doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return _limit_arrow_batch_size(docs).select(
        _doc_id(), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row`` (the ``row_key``) and ``text``, replacing null text with an empty string."""
    return _limit_arrow_batch_size(docs).select(
        row_key(), text_or_empty().alias("text")
    )


def _limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit unless it is explicitly configured.

    The JVM and each Python worker hold several off-heap copies of a batch, and text batches fill the default 64 MB.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs


def build_lookup(table: DataFrame, *keys: str) -> Lookup:
    """Build a lookup from a table with unique join keys. It is broadcast if small; otherwise hot keys are salted."""
    return Lookup(table, keys, _BROADCAST_ALLOWANCE_BYTES)


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``exclusions.row``."""
    return (
        build_lookup(exclusions.select("row").distinct(), "row")
        .join(_pack_columns(docs), "left_anti")
        .select("document.*")
    )


def deduplicate_by_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Deduplicate using ``marks(row, kept)``, one per document in a group. Keep one copy of each retained row."""
    mark_counts = marks.groupBy("row", "kept").count()
    duplicates = build_lookup(
        mark_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count"), "row"
    )
    retained_docs = duplicates.join(_pack_columns(docs), "left_anti")
    if duplicates.table.where("kept").count():
        retained_docs = retained_docs.unionByName(
            duplicates.join(_pack_columns(docs))
            .where("kept")
            .drop("kept")
            .dropDuplicates(["row"])
        )
    return retained_docs.select("document.*")


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns into a struct alongside the row key to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("document"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, keeping or dropping each histogram bin as a whole.

    The cutoff comes from a log-scale histogram, so no task sorts the counts. The input is scanned twice.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    cumulative_rows = 0
    for bin_index, num_rows in sorted(
        counts.groupBy(count_bin.alias("level")).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts.where(count_bin > bin_index)
    return counts
