"""Deduplicate text spans across documents using paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into connected
components. The paragraph is retained in each cluster's first document and removed from the others.

Paragraph matching misses passages embedded in other text, so documents are also split into overlapping,
content-defined windows (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
A window is too short to remain similar after a one-word edit, so windows are clustered by exact match only.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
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
from prodrome.llm.tables import ROW_TYPE, select_keyed_texts, build_lookup
from prodrome.llm.words import (
    Words,
    to_list_array,
    iter_chunks,
    hash_ngrams,
    concat_ranges,
    split_words,
)
from prodrome.operators.joins import split_keys_by_skew
from prodrome.sources.scratch import materialize_as_parquet

_UNIT_SCHEMA = (
    f"row {ROW_TYPE}, id bigint, start int, end int, size bigint, keys array<bigint>"
)
_MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for duplicate span detection.

    Paragraphs (lines) of at least ``min_words`` are compared by similarity, using at most ``max_hashes``
    MinHash values. Exact duplicates of ``min_words`` are always detected, regardless of position; up to
    ``min_words - window_words`` words may remain at either end. Spans shorter than ``window_words`` are retained.
    """

    threshold: float = SIMILARITY
    shingle_words: int = SHINGLE_WORDS
    min_words: int = 50
    window_words: int = 32
    target_recall: float = 0.995
    max_hashes: int = 80
    block_sets: int = BLOCK_SETS

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.window_words <= self.min_words:
            raise ValueError(
                "The threshold must be in (0, 1], and window_words between 1 and min_words."
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting the target recall at the threshold; prefer more rows, then fewer bands."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if (
                    collision_probability(self.threshold, rows, bands)
                    >= self.target_recall
                ):
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} min-hashes can't reach a recall of {self.target_recall}."
        )


def remove_duplicate_spans(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove spans that also occur in a document with a smaller id.

    Returns one row per input row: ``doc_id, has_repeats, repeated_words, removed_words, removed, text``.

    Words are split on ASCII whitespace and compared in lowercase. ``repeated_words`` counts words shared with any
    other document, earlier or later. ``removed`` lists the word ranges deleted from ``text`` (zero-based, exclusive
    ``end``). Duplicates within a document are retained. Short and empty texts are unchanged, and null texts become
    empty strings. Rows sharing an id, such as duplicate rows, are treated as one document; so are rows with a null
    id, which sort last.
    """
    docs = select_keyed_texts(docs)
    units = materialize_as_parquet(
        docs.mapInArrow(partial(_extract_units, repeats=repeats), _UNIT_SCHEMA),
        "paragraphs",
    )
    clusters = build_lookup(_cluster_paragraphs(docs, units, repeats), "id")
    occurrences = units.select("id", "row", "start", "end", "size")
    paragraphs = clusters.join(occurrences.where("size IS NOT NULL"), "left")
    paragraphs = paragraphs.withColumn("id", F.coalesce("component", "id")).drop(
        "component"
    )
    spans = _find_duplicate_spans(
        paragraphs.unionByName(occurrences.where("size IS NULL")).drop("size")
    )

    annotated = build_lookup(spans, "row").join(docs, "left")
    annotated = annotated.select(
        "row.doc_id",
        F.col("repeated_words").isNotNull().alias("has_repeats"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("repeated_words", "removed_words")
        ),
        F.coalesce("removed", F.array()).alias("removed"),
        "text",
    )
    return annotated.mapInArrow(_delete_spans, annotated.schema)


def _cluster_paragraphs(
    docs: DataFrame, units: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return ``(id, component)`` for each paragraph that has a near duplicate."""
    band_keys = units.select(
        "id", "size", "row", F.posexplode("keys").alias("band", "key")
    )
    postings = materialize_as_parquet(
        find_colliding_postings(band_keys), "paragraph-buckets"
    )
    shingle_fn = partial(_shingle_paragraphs, repeats=repeats)
    schema = f"{_UNIT_SCHEMA}, shingles array<bigint>"
    shingle_sets = fetch_shingle_sets(
        docs, postings, lambda source_docs: source_docs.mapInArrow(shingle_fn, schema)
    )
    verifier = LinkVerifier(
        shingle_sets,
        repeats.threshold,
        count_links=False,
        block_sets=repeats.block_sets,
    )
    return connected_components(
        verifier.links(postings, F.col("keys")).select("id", "root")
    )


def _find_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return word counts and merged ``removed`` ranges for each document that shares a cluster ``id`` with another."""
    doc_id = F.coalesce("row.doc_id", F.lit(_MAX_ID))
    aggregated_splits = (
        key_split.with_aggregates(
            occurrences.where(key_split.holds), keeper=F.min(doc_id), last=F.max(doc_id)
        )
        for key_split in split_keys_by_skew(occurrences, ["id"])
    )
    duplicates = reduce(DataFrame.unionByName, aggregated_splits).where("keeper < last")
    duplicates = duplicates.select(
        "row", "start", "end", (doc_id != F.col("keeper")).alias("goes")
    )

    start = F.col("start")
    end = F.col("end")
    should_remove = F.col("goes")
    doc_window = Window.partitionBy("row").orderBy("start", "end", "goes")
    preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.greatest(
        end - F.greatest(start, F.max(end).over(preceding)), F.lit(0)
    )
    is_run_start = should_remove & (
        start > F.coalesce(F.max(F.when(should_remove, end)).over(preceding), F.lit(-1))
    )
    annotated = duplicates.withColumns({"new_words": new_words, "opens": is_run_start})
    runs = annotated.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "row", "goes", "run"
    )
    runs = runs.agg(
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.sum("new_words").alias("new_words"),
    )
    return runs.groupBy("row").agg(
        F.sum("new_words").alias("repeated_words"),
        F.sum(F.when(should_remove, end - start)).alias("removed_words"),
        F.sort_array(
            F.collect_list(F.when(should_remove, F.struct("start", "end")))
        ).alias("removed"),
    )


def _extract_units(
    batches: Iterable[pa.RecordBatch], repeats: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(pc.utf8_lower(chunk["text"]))
        hashes = words.hashes()
        yield _sketch_paragraphs(chunk["row"], words, hashes, repeats).drop_columns(
            "shingles"
        )
        yield _winnow_windows(chunk["row"], words, hashes, repeats)


def _shingle_paragraphs(
    batches: Iterable[pa.RecordBatch], repeats: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(pc.utf8_lower(chunk["text"]))
        yield _sketch_paragraphs(chunk["row"], words, words.hashes(), repeats)


def _sketch_paragraphs(
    row_keys: pa.Array, words: Words, hashes: np.ndarray, repeats: SubstringDedupConfig
) -> pa.RecordBatch:
    boundaries = np.union1d(
        words.offsets,
        np.searchsorted(words.start, np.flatnonzero(words.data == ord("\n"))),
    )
    long_paragraphs = np.flatnonzero(np.diff(boundaries) >= repeats.min_words)
    start = boundaries[long_paragraphs]
    end = boundaries[long_paragraphs + 1]
    shingle_sets = build_shingle_sets(hashes, start, end, repeats.shingle_words)
    bands, rows_per_band = repeats.banding()
    band_keys = (
        shingle_sets.signatures(bands, rows_per_band).sum(axis=2).ravel().view(np.int64)
    )
    ids = np.frombuffer(b"".join(shingle_sets.fingerprints()), "<i8")[::2]
    sketch = {
        "size": shingle_sets.sizes(),
        "keys": to_list_array(band_keys, np.arange(len(ids) + 1) * bands),
    }
    return pa.record_batch(
        _build_position_columns(row_keys, words, ids, start, end)
        | sketch
        | {"shingles": shingle_sets.as_arrow()}
    )


def _winnow_windows(
    row_keys: pa.Array, words: Words, hashes: np.ndarray, repeats: SubstringDedupConfig
) -> pa.RecordBatch:
    """Select the minimum-hash window in every span of ``min_words``, plus each text's first and last window."""
    long_docs = np.flatnonzero(np.diff(words.offsets) >= repeats.min_words)
    ids, offsets = hash_ngrams(
        hashes,
        words.offsets[long_docs],
        words.offsets[long_docs + 1],
        repeats.window_words,
    )
    num_candidates = repeats.min_words - repeats.window_words + 1
    is_selected = np.zeros(len(ids), bool)
    is_selected[
        _sliding_argmin(ids, num_candidates)[
            concat_ranges(offsets[:-1], np.diff(offsets) - num_candidates + 1)
        ]
    ] = True
    is_selected[offsets[:-1]] = is_selected[offsets[1:] - 1] = True
    ids = ids[is_selected].view(np.int64)
    start = concat_ranges(words.offsets[long_docs], np.diff(offsets))[is_selected]

    # Periodic text produces runs of identical overlapping windows; merge each run into one unit.
    is_run_start = np.ones(len(ids), bool)
    is_run_start[1:] = (ids[1:] != ids[:-1]) | (np.diff(start) >= repeats.window_words)
    positions = _build_position_columns(
        row_keys,
        words,
        ids[is_run_start],
        start[is_run_start],
        start[np.roll(is_run_start, -1)] + repeats.window_words,
    )
    null_sketch = {
        "size": pa.nulls(is_run_start.sum(), pa.int64()),
        "keys": pa.nulls(is_run_start.sum(), pa.list_(pa.int64())),
    }
    return pa.record_batch(positions | null_sketch)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    indices, current_width = np.arange(len(values)), 1
    for _ in range(math.ceil(math.log2(width))):
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def _build_position_columns(
    row_keys: pa.Array,
    words: Words,
    ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Build the units' position columns, converting chunk-relative word ranges to document-relative ones."""
    doc_indices = np.searchsorted(words.offsets, start, side="right") - 1
    start, end = (
        (boundary - words.offsets[doc_indices]).astype(np.int32)
        for boundary in (start, end)
    )
    return {"row": row_keys.take(doc_indices), "id": ids, "start": start, "end": end}


def _delete_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delete the ``removed`` word ranges from ``text``, preserving the surrounding whitespace."""
    for chunk in iter_chunks(batches):
        has_removals = pc.greater(pc.list_value_length(chunk["removed"]), 0)
        rows = chunk.filter(has_removals)
        words, cleaned_texts, text_end = split_words(rows["text"]), [], 0
        lengths = pc.binary_length(rows["text"]).to_pylist()
        for word_offset, length, spans in zip(
            words.offsets, lengths, rows["removed"].to_pylist()
        ):
            retained_starts = [
                text_end,
                *(words.end[word_offset + span["end"] - 1] for span in spans),
            ]
            text_end += length
            retained_ends = [
                *(words.start[word_offset + span["start"]] for span in spans),
                text_end,
            ]
            cleaned_texts.append(
                b"".join(
                    words.data[start:end].tobytes()
                    for start, end in zip(retained_starts, retained_ends)
                )
            )
        texts = pc.replace_with_mask(
            chunk["text"], has_removals, pa.array(cleaned_texts, chunk["text"].type)
        )
        yield chunk.set_column(
            chunk.schema.get_field_index("text"), chunk.schema.field("text"), texts
        )
