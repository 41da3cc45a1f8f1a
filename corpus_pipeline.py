"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate and tokenise.

Each stage takes the session, the output of the previous stage, and the data directory that holds the labels and
the benchmark. All stages but the last filter ``documents`` without modifying its rows.
"""

from pyspark.sql import DataFrame, SparkSession

from prodrome.llm.decontamination import drop_contaminated
from prodrome.llm.exact_dedup import drop_exact_duplicates
from prodrome.llm.jaccard_join import drop_near_duplicates
from prodrome.llm.queries import quality_model, read_table, tokens_with_digests
from prodrome.sources.scratch import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokens_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
