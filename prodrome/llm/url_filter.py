"""Classify URLs against host and path rules using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so a rule covers an interval of keys, and two
intervals are either disjoint or nested. URLs and rules are co-partitioned by key range and sorted together. Each
partition is then scanned once, tracking active rules on a stack. The rules are never broadcast or collected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.llm.columns import ascii_lower, let
from prodrome.llm.tables import build_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 40
_BOUND_CHARS = 300


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each row of ``pages(page_id, url)``, returning ``page_id, host, path, rule, verdict, url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A row of ``rules(host, path, verdict)``
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest combined host and
    path takes precedence; ties go to the longer host, then to ``block``. Unmatched URLs get the ``default`` verdict.

    Rules without a host or verdict are ignored, and rules without a path match all paths. Null ids are preserved,
    duplicate pages get the same result, and other columns of either table are not read.
    """
    url = F.col("url").cast("string")
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    # Salt the key so that a hot host can span several partitions. It still sorts within the host's interval.
    urls = urls.withColumn(
        "key",
        F.concat(_reversed_host(), F.lit(".\0"), F.hex(F.xxhash64("page_id", "url"))),
    )
    bounds = _compute_range_bounds(urls)

    rule_path = F.coalesce("path", F.lit("")).alias("path")
    rules = rules.select(ascii_lower(F.col("host")).alias("host"), rule_path, "verdict")
    rules = rules.where((F.col("host") != "") & F.col("verdict").isNotNull()).distinct()
    start_key, end_key = (F.concat(_reversed_host(), F.lit(char)) for char in "./")
    partition_id = F.explode(
        F.sequence(
            _range_partition_id(start_key, bounds), _range_partition_id(end_key, bounds)
        )
    )
    intervals = rules.select("*", start_key.alias("key"), partition_id.alias("range"))

    merged = urls.withColumn(
        "range", _range_partition_id(F.col("key"), bounds)
    ).unionByName(intervals, allowMissingColumns=True)
    ordered = merged.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "key"
    )
    schema = "page_id bigint, host string, path string, rule string, verdict string, url string"
    return ordered.mapInArrow(partial(_sweep, default=default), schema)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Filter out pages blocked by ``classify_urls``, preserving all input columns."""
    url = F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    blocked = (
        classify_urls(pages, rules, default)
        .where(F.col("verdict") == BLOCK)
        .select(url)
        .distinct()
    )
    return (
        build_lookup(blocked, "url")
        .join(pages.select(url, F.struct("*").alias("page")), "left_anti")
        .select("page.*")
    )


def _reversed_host() -> Column:
    return F.array_join(F.reverse(F.split("host", r"\.")), ".")


def _compute_range_bounds(urls: DataFrame) -> list[str]:
    """Sample bounds that split URLs about evenly across shuffle partitions. They affect only load balancing."""
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_partitions * _SAMPLES_PER_RANGE / max(urls.count(), 1))
    sample = sorted(
        key
        for (key,) in urls.sample(fraction, seed=0)
        .select(F.left("key", F.lit(_BOUND_CHARS)))
        .collect()
    )
    return sorted(
        {
            sample[len(sample) * i // num_partitions]
            for i in range(1, num_partitions)
            if sample
        }
    )


def _range_partition_id(key: Column, bounds: list[str]) -> Column:
    """Return the number of bounds less than or equal to ``key``, using binary search."""
    bounds_array = typed_literal(bounds, "array<string>")
    steps = typed_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def binary_search(search_key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + step - 1) <= search_key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(key, binary_search)


@dataclass
class _ActiveHostRules:
    """Rules for a host whose key interval contains the current scan position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.path_lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def _sweep(batches: Iterable[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in a single pass in key order. Rows with a non-null verdict are rules."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        decisions = []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matching_rules = (
                    rule
                    for host_rules in reversed(stack)
                    for rule in host_rules.fitting(path)
                )
                decisions.append(
                    max(
                        matching_rules,
                        key=lambda rule: len(rule[0]),
                        default=(None, default),
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict)
        if decisions:
            urls = batch.filter(batch["verdict"].is_null())
            rules, verdicts = (
                pa.array(column, urls["host"].type) for column in zip(*decisions)
            )
            columns = [
                urls["page_id"],
                urls["host"],
                urls["path"],
                rules,
                verdicts,
                urls["url"],
            ]
            yield pa.record_batch(
                columns, ["page_id", "host", "path", "rule", "verdict", "url"]
            )
