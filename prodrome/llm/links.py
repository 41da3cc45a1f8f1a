"""Turn LSH collisions into links verified by exact Jaccard similarity, without materializing a bucket's pairs.

A *posting* assigns the shingle set ``id``, which has ``size`` shingles and occurs in document ``row``, to the
bucket ``(band, key)``. Identical sets share an id, so exact duplicates add no work. Three further optimizations
bound the work per task without dropping any candidate pair:

- A pair is verified only in the first band where it collides.
- Oversized (``crowded``) buckets are split into blocks, and each pair of blocks, a *tile*, is verified independently.
- In oversized buckets, sets close to the same pivot form a *core*. By the triangle inequality they are linked to
  each other, so a large group of near-duplicates takes one comparison per member.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prodrome.llm.tables import build_lookup
from prodrome.llm.words import sizes_to_offsets, parent_indices
from prodrome.operators.joins import Lookup
from prodrome.sources.scratch import pin, materialize_as_parquet

BLOCK_SETS = 1024
# Larger sets count as multiple sets, which also bounds the number of shingles per block.
_SHINGLES_PER_SET = 256
_MATRIX_COLUMNS = 2048
_BAND_BATCH_SIZE = 16
_OUTPUT_BATCH_SIZE = 10_000
_BUCKET_KEY = ["band", "key"]
_TILE_KEY = [*_BUCKET_KEY, "left_block", "right_block"]


class _TileMember(NamedTuple):
    tile: tuple[int, int, int, int]
    id: Any
    core: Any
    block: int
    copies: int
    keys: np.ndarray
    shingles: np.ndarray | None = None


def find_colliding_postings(postings: DataFrame) -> DataFrame:
    """Return postings in buckets with multiple distinct sets, deduplicated per set with ``copies`` and one ``row``."""
    id_hash = F.xxhash64("id")
    colliding_buckets = (
        postings.groupBy(_BUCKET_KEY)
        .agg((F.min(id_hash) != F.max(id_hash)).alias("mixed"))
        .where("mixed")
    )
    collisions = build_lookup(colliding_buckets.select(_BUCKET_KEY), *_BUCKET_KEY).join(
        postings, "left_semi"
    )
    return collisions.groupBy(postings.drop("row").columns).agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )


def fetch_shingle_sets(
    docs: DataFrame, postings: DataFrame, sketch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``(id, copies, keys, shingles)`` only for the sets returned by ``find_colliding_postings``.

    ``sketch`` computes the ``id``, ``keys`` and ``shingles`` of the sets in documents ``(row, text)``.
    """
    candidates = build_lookup(
        postings.groupBy("id").agg(
            F.min("row").alias("row"), F.max("copies").alias("copies")
        ),
        "id",
    )
    source_docs = build_lookup(candidates.table.select("row").distinct(), "row").join(
        docs, "left_semi"
    )
    sets = sketch(source_docs).select("id", "keys", "shingles")
    return materialize_as_parquet(
        candidates.join(sets).drop("row").dropDuplicates(["id"]), "shingle-sets"
    )


class LinkVerifier:
    """Finds links between ``sets`` that share a bucket and have a Jaccard similarity of at least ``threshold``.

    If ``count_links`` is false, cores use a looser threshold and only the edges in the result are meaningful.
    """

    def __init__(
        self,
        sets: DataFrame,
        threshold: float,
        count_links: bool = True,
        block_sets: int = BLOCK_SETS,
    ):
        self._sets = sets
        self._threshold = threshold
        self._block_sets = block_sets
        self._closeness = (1 + threshold) / 2 if count_links else threshold
        self._cores: Lookup | None = None
        self._found: list[DataFrame] = []

    def links(self, postings: DataFrame, band_keys: Column) -> DataFrame:
        """Verify more buckets and summarise all links so far as ``(id, root, links, weakest)``, in one or more rows per set.

        ``band_keys`` holds a set's key for every band. Each call must number its bands after those of earlier calls.
        The edges from ``id`` to ``root`` have the same connected components as the links. The sum of ``links`` counts
        a set's neighbours, including their duplicates, and ``weakest`` is the lowest similarity measured.
        """
        members, num_oversized = _bucket_members(postings, self._block_sets)
        # Building cores after the first call would double-count some links.
        if num_oversized and not self._found:
            self._cores = build_lookup(
                _cores(members.where("crowded"), self._sets, self._closeness), "id"
            )
            self._found.append(_links_in_cores(self._cores.table))
        null_core = F.lit(None).cast(self._sets.schema["id"].dataType)
        members = (
            self._cores.join(members, "left")
            if self._cores
            else members.withColumn("core", null_core)
        )
        assignments = members.where("NOT crowded").selectExpr(
            "id", *_BUCKET_KEY, "core", "0 AS block", "1 AS partner_blocks"
        )
        if num_oversized:
            assignments = assignments.unionByName(
                _assign_blocks(members.where("crowded"), self._block_sets)
            )
        self._found.append(
            pin(
                _links_in_tiles(
                    assignments,
                    self._sets.withColumn("keys", band_keys),
                    self._threshold,
                )
            )
        )
        return reduce(DataFrame.unionByName, self._found)


def _bucket_members(postings: DataFrame, block_sets: int) -> tuple[DataFrame, int]:
    """Return the members of the buckets to verify and the number of oversized buckets.

    Similar sets collide in many bands. Among buckets with identical members, only the first needs verification.
    """
    postings = postings.select(
        "id", *_BUCKET_KEY, F.ceil(F.col("size") / _SHINGLES_PER_SET).alias("load")
    )
    buckets = postings.groupBy(_BUCKET_KEY).agg(
        F.count("*").alias("members"),
        F.min("id").alias("leader"),
        F.bit_xor(F.xxhash64("id")).alias("membership"),
        (F.sum("load") > block_sets).alias("crowded"),
    )
    by_membership = buckets.where("members > 1").groupBy(
        "members", "leader", "membership", "crowded"
    )
    unique_buckets = build_lookup(
        by_membership.agg(F.min(F.struct(_BUCKET_KEY)).alias("first")).select(
            "first.*", "leader", "crowded"
        ),
        *_BUCKET_KEY,
    )
    return unique_buckets.join(postings), unique_buckets.table.where("crowded").count()


def _cores(members: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``(id, copies, core)`` for sets close to their pivot, the most frequent leader of their oversized buckets."""
    pivots = pin(
        members.groupBy("id").agg(F.mode("leader", deterministic=True).alias("core"))
    )
    pivot_sets = sets.select(
        F.col("id").alias("core"), F.col("shingles").alias("centre")
    )
    pivot_sets = pivot_sets.join(pivots.select("core").distinct(), "core")
    pairs = build_lookup(pivot_sets, "core").join(sets.join(pivots, "id"))
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("shingles", "centre")))
    similarity = F.col("shared") / (
        F.size("shingles") + F.size("centre") - F.col("shared")
    )
    return pairs.where(similarity >= min_similarity).select("id", "copies", "core")


def _links_in_cores(cores: DataFrame) -> DataFrame:
    totals = build_lookup(
        cores.groupBy("core").agg(F.sum("copies").alias("total")), "core"
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return totals.join(cores).select(
        "id", F.col("core").alias("root"), link_count, F.lit(None).alias("weakest")
    )


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign each member to a block. Blocks of a bucket's largest core come last and pair only with blocks outside it."""
    loads = members.groupBy(*_BUCKET_KEY, "core").agg(F.sum("load").alias("load"))
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    core_load = F.coalesce(largest_core["load"], F.lit(0))
    layouts = loads.groupBy(_BUCKET_KEY).agg(
        largest_core["core"].alias("largest_core"),
        F.ceil(core_load / block_sets).alias("core_blocks"),
        F.ceil((F.sum("load") - core_load) / block_sets).alias("other_blocks"),
    )
    in_core = F.col("core") == F.col("largest_core")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_core, other_blocks + F.pmod(F.xxhash64("id"), core_blocks)
    ).otherwise(F.pmod(F.xxhash64("id"), other_blocks))
    partner_blocks = F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    members_with_layout = build_lookup(
        layouts.where(other_blocks > 0), *_BUCKET_KEY
    ).join(members)
    return members_with_layout.select(
        "id",
        *_BUCKET_KEY,
        "core",
        block.alias("block"),
        partner_blocks.alias("partner_blocks"),
    )


def _links_in_tiles(
    assignments: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Verify tiles in two passes, so a set's shingles are shuffled only to tiles where it has a candidate pair."""

    def apply_per_tile(
        members: DataFrame,
        work: Callable[[list[_TileMember]], Iterator[dict]],
        schema: StructType,
    ) -> DataFrame:
        sorted_members = members.repartition(*_TILE_KEY).sortWithinPartitions(
            *_TILE_KEY, "id"
        )
        return sorted_members.mapInArrow(
            partial(_map_tiles, work=work, schema=to_arrow_schema(schema)), schema
        )

    partner = F.explode(F.sequence(F.lit(0), F.col("partner_blocks") - 1))
    block_columns = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    tiles = (
        assignments.join(sets.drop("shingles"), "id")
        .withColumn("partner", partner)
        .withColumns(block_columns)
    )
    candidates = apply_per_tile(
        tiles, _paired_members, tiles.select(*_TILE_KEY, "id", "core", "block").schema
    )
    id_type = sets.schema["id"].dataType
    summary_schema = (
        StructType()
        .add("id", id_type)
        .add("root", id_type)
        .add("links", "long")
        .add("weakest", "double")
    )
    return apply_per_tile(
        candidates.join(sets, "id"),
        partial(_verify_tile, threshold=threshold),
        summary_schema,
    )


def _iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileMember]:
    for batch in batches:
        tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEY))
        scalar_columns = [
            batch[name].to_pylist() for name in ("id", "core", "block", "copies")
        ]
        list_columns = [
            batch[name] for name in ("keys", "shingles") if name in batch.schema.names
        ]
        yield from map(
            _TileMember,
            tile_keys,
            *scalar_columns,
            *((row.values.to_numpy() for row in column) for column in list_columns),
        )


def _map_tiles(
    batches: Iterable[pa.RecordBatch], work: Callable, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    results = (
        row
        for _, members in groupby(_iter_members(batches), attrgetter("tile"))
        for row in work(list(members))
    )
    while rows := list(islice(results, _OUTPUT_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _paired_members(members: list[_TileMember]) -> Iterator[dict]:
    for i in np.union1d(*_owned_pairs(members)):
        yield dict(
            zip(_TILE_KEY, members[i].tile),
            id=members[i].id,
            core=members[i].core,
            block=members[i].block,
        )


def _verify_tile(members: list[_TileMember], threshold: float) -> Iterator[dict]:
    src, dst = _owned_pairs(members)
    if not len(src):
        return
    similarity = _jaccard([member.shingles for member in members], src, dst)
    is_linked = similarity >= threshold
    src, dst = np.append(src[is_linked], dst[is_linked]), np.append(
        dst[is_linked], src[is_linked]
    )
    link_counts = np.zeros(len(members), np.int64)
    min_similarity = np.ones(len(members))
    np.add.at(link_counts, src, np.array([member.copies for member in members])[dst])
    np.minimum.at(min_similarity, src, np.tile(similarity[is_linked], 2))
    root = np.arange(len(members))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    for i in np.flatnonzero(link_counts):
        yield {
            "id": members[i].id,
            "root": members[root[i]].id,
            "links": link_counts[i],
            "weakest": min_similarity[i],
        }


def _owned_pairs(members: list[_TileMember]) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's candidate pairs as indices, excluding pairs that share a core or collide in an earlier band."""
    band, _, left_block, right_block = members[0].tile
    blocks = np.array([member.block for member in members])
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    first_index_by_core = {}
    cores = np.array(
        [
            i if m.core is None else first_index_by_core.setdefault(m.core, i)
            for i, m in enumerate(members)
        ]
    )
    earlier_keys = np.stack([member.keys[:band] for member in members])
    is_candidate = cores[left, None] != cores[right]
    for start in range(0, band, _BAND_BATCH_SIZE):
        keys = earlier_keys[:, start : start + _BAND_BATCH_SIZE]
        is_candidate &= (keys[left, None] != keys[right]).all(axis=2)
    left_idx, right_idx = np.nonzero(
        is_candidate & (left[:, None] < right)
        if left_block == right_block
        else is_candidate
    )
    return left[left_idx], right[right_idx]


def _jaccard(
    sets: list[np.ndarray], left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity by multiplying binary incidence matrices of the shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = parent_indices(sizes_to_offsets(sizes))[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    num_columns = is_shared.sum()
    intersection_sizes = np.zeros(len(left_idx))
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        intersection_sizes += (matrix @ matrix.T)[left_idx, right_idx]
    return intersection_sizes / (
        sizes[left_idx] + sizes[right_idx] - intersection_sizes
    )
