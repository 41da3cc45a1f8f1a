"""Find near-duplicate documents with a Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

Each tree is a prefix trie over labels of eight MinHash values, one byte per level, stored as a sorted table in
which each node is a contiguous range of rows. Documents under the same node are candidates and are verified
exactly. Matching starts with full labels and shortens the prefixes until the recall, estimated from the links
found so far, reaches the target (Bawa, Condie and Ganesan, "LSH Forest", 2005).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.components import connected_components
from prodrome.llm.links import (
    BLOCK_SETS,
    LinkVerifier,
    find_colliding_postings,
    fetch_shingle_sets,
)
from prodrome.llm.minhash import (
    SHINGLE_WORDS,
    SIMILARITY,
    collision_probability,
    build_shingle_sets,
)
from prodrome.llm.tables import (
    ROW_TYPE,
    select_keyed_texts,
    build_lookup,
    deduplicate_by_marks,
)
from prodrome.llm.words import to_list_array, iter_chunks, split_words
from prodrome.sources.scratch import pin, materialize_as_parquet

LEVELS = 8


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity join settings. The defaults give 99.7% recall even for pairs exactly at the threshold."""

    threshold: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    trees: int = 32
    target_recall: float = 0.9999
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or collision_probability(self.threshold, 1, self.trees) < self.target_recall
        ):
            raise ValueError(
                "The threshold must be in (0, 1], with enough trees to reach the target recall."
            )

    def depth_for(self, link_counts: dict[float, float]) -> int:
        """Return the maximum prefix length that meets the target recall, given link counts by similarity."""
        target = self.target_recall * sum(link_counts.values())
        for depth in range(LEVELS, 1, -1):
            if (
                sum(
                    n * collision_probability(sim, depth, self.trees)
                    for sim, n in link_counts.items()
                )
                >= target
            ):
                return depth
        return 1


def mark_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, n_links, kept`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold; words are
    split on ASCII whitespace and lowercased. Each connected component forms a cluster whose ``class_id`` is its
    smallest ``doc_id``, and that row is marked ``kept``. Null and empty texts, and texts shorter than a shingle,
    are linked only to texts with the same words. Identical rows are linked to each other and get the same result.
    A row with a null ID is kept only if every ID in its cluster is null.
    """
    return _cluster_documents(docs, forest).select(
        "row.doc_id", "class_id", "class_size", "n_links", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, preserving all columns; see ``mark_near_duplicates``."""
    return deduplicate_by_marks(
        docs, _cluster_documents(docs, forest).where("class_size > 1")
    )


def _cluster_documents(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    docs = select_keyed_texts(docs)
    sketches = materialize_as_parquet(_compute_sketches(docs, forest), "signatures")
    links = _search_links(docs, sketches, forest)

    sort_key = F.struct(F.col("row.doc_id").isNull().alias("nameless"), "row")
    set_stats = sketches.groupBy("id").agg(
        F.count("*").alias("copies"), F.min(sort_key).alias("first")
    )
    set_stats = set_stats.join(
        links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    set_stats = set_stats.join(
        connected_components(links.select("id", "root")), "id", "left"
    )
    members = pin(
        set_stats.where("copies > 1 OR links > 0").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("first")["row"].alias("keeper"), F.sum("copies").alias("rows")
    )
    degree = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("partners")
    assignments = (
        build_lookup(clusters, "component")
        .join(members)
        .select("id", "keeper", "rows", degree)
    )

    canonical_row = F.coalesce("keeper", "row")
    clustered_rows = build_lookup(assignments, "id").join(
        sketches.select("id", "row"), "left"
    )
    return clustered_rows.select(
        "row",
        canonical_row["doc_id"].alias("class_id"),
        F.coalesce("rows", F.lit(1)).alias("class_size"),
        F.coalesce("partners", F.lit(0)).alias("n_links"),
        (canonical_row == F.col("row")).alias("kept"),
    )


def _search_links(
    docs: DataFrame, sketches: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the verified links at the longest prefix that meets the target recall."""
    # The worst case, with every link exactly at the threshold, gives the minimum prefix length.
    # Subtrees containing only one shingle set at that depth are pruned.
    min_depth = forest.depth_for({forest.threshold: 1})
    leaves = sketches.select(
        "id", "size", "row", F.posexplode("keys").alias("band", "label")
    )
    collisions = find_colliding_postings(
        leaves.withColumn("key", _prefix(F.col("label"), min_depth))
    )
    tries = materialize_as_parquet(
        collisions.hint("rebalance", "band", "key").sortWithinPartitions(
            "band", "label"
        ),
        "lsh-forest",
    )
    shingle_sets = fetch_shingle_sets(
        docs, tries, partial(_compute_sketches, forest=forest, with_shingles=True)
    )

    # Each (tree, depth) pair is a separate band, so shortening the prefix verifies only new candidate pairs.
    verifier = LinkVerifier(
        shingle_sets, forest.threshold, block_sets=forest.block_sets
    )
    depths = [LEVELS]
    while True:
        depth = depths[-1]
        band = F.col("band") + forest.trees * (len(depths) - 1)
        nodes = tries.withColumns({"band": band, "key": _prefix(F.col("label"), depth)})
        links = verifier.links(nodes, F.concat(*map(_prefixes, depths)))
        if (
            depth == min_depth
            or (
                next_depth := forest.depth_for(
                    _estimate_link_counts(links, depth, forest)
                )
            )
            >= depth
        ):
            return links
        depths.append(max(next_depth, min_depth))


def _estimate_link_counts(
    links: DataFrame, depth: int, forest: LSHForestConfig
) -> dict[float, float]:
    """Estimate the number of shingle sets, including undetected ones, by minimum link similarity.

    A set detected with probability p is weighted by 1 / p. Using each set's minimum similarity is conservative
    and prevents the many links of one large cluster from dominating the estimate. One extra set is assumed at
    the threshold, since a long prefix may have missed every set there.
    """
    min_sims = (
        links.where("weakest IS NOT NULL")
        .groupBy("id")
        .agg(F.round(F.min("weakest"), 3).alias("similarity"))
    )
    counts = dict(
        min_sims.groupBy(F.greatest("similarity", F.lit(forest.threshold)))
        .count()
        .collect()
    )
    counts[forest.threshold] = counts.get(forest.threshold, 0) + 1
    return {
        sim: count / collision_probability(sim, depth, forest.trees)
        for sim, count in sorted(counts.items())
    }


def _prefix(label: Column, depth: int) -> Column:
    return F.shiftright(label, 8 * (LEVELS - depth))


def _prefixes(depth: int) -> Column:
    return F.transform("keys", lambda label: _prefix(label, depth))


def _compute_sketches(
    docs: DataFrame, forest: LSHForestConfig, with_shingles: bool = False
) -> DataFrame:
    """Compute the fingerprint (``id``), ``size`` and per-tree labels (``keys``) of each document's shingle set."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(pc.utf8_lower(chunk["text"]))
            shingle_sets = build_shingle_sets(
                words.hashes(),
                words.offsets[:-1],
                words.offsets[1:],
                forest.shingle_words,
            )
            labels = (
                shingle_sets.signatures(forest.trees, LEVELS)
                .astype(np.uint8)
                .ravel()
                .view("<i8")
            )
            columns = {
                "row": chunk["row"],
                "id": pa.array(shingle_sets.fingerprints(), pa.binary()),
                "size": shingle_sets.sizes(),
                "keys": to_list_array(labels, np.arange(len(chunk) + 1) * forest.trees),
            }
            yield pa.record_batch(
                columns | {"shingles": shingle_sets.as_arrow()}
                if with_shingles
                else columns
            )

    schema = f"row {ROW_TYPE}, id binary, size bigint, keys array<bigint>"
    return docs.mapInArrow(
        sketch_batches, f"{schema}, shingles array<bigint>" if with_shingles else schema
    )
