"""Queries that run the text operators with default settings over full tables in a Parquet data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.functions.constants import create_literal_df
from prodrome.llm import bpe, pii, quality
from prodrome.llm.decontamination import mark_contaminated
from prodrome.llm.exact_dedup import DedupIndex, mark_exact_duplicates
from prodrome.llm.jaccard_join import mark_near_duplicates
from prodrome.llm.licenses import scan_licenses
from prodrome.llm.pseudo_likelihood import fit_masked_model
from prodrome.llm.substring_dedup import remove_duplicate_spans
from prodrome.llm.url_filter import ALLOW, BLOCK, classify_urls

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
FOLDS = 5
URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the benchmark items that it contains with at most one edit in ten characters."""
    return mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def tokens_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded bytes.

    BPE ranks are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(vocabulary.pack(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    return tokens_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(
        DedupIndex.build(read_table(spark, data_dir, "documents"))
    )


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a quality classifier, excluding the labels of the held-out test fold (a fifth of the documents)."""
    return quality.fit_quality_model(docs, labels.where(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, 0/1 prediction, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP address, card and phone spans."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and perplexity under a model fitted on the full corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fit_masked_model(docs).score(docs)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that occur in an earlier document, and report the removed spans."""
    return remove_duplicate_spans(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return mark_near_duplicates(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
