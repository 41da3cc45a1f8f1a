"""Find benchmark items in documents, within an edit distance.

An item that occurs with at most k edits contains one of its k + 1 pieces unchanged. An Aho-Corasick automaton
finds the pieces, and Myers' bit-parallel algorithm verifies the hits in two steps. The same pigeonhole argument
says that some *section* of n neighbouring pieces has fewer than n edits, and a section fits a machine word, so
NumPy checks all hits of a batch at once. Only the few that pass are checked against the whole item.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.llm.tables import (
    ROW_TYPE,
    select_keyed_texts,
    build_lookup,
    row_key,
    text_or_empty,
    exclude_rows,
)
from prodrome.llm.words import (
    iter_chunks,
    sizes_to_offsets,
    concat_ranges,
    iter_weighted_slices,
)
from prodrome.sources.scratch import checkpoint_with_metrics

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
BLOCK_BYTES = 2 << 20

_PIECES_PER_SECTION = 4
_WORD_BITS = 64
# Sections are compared on code points modulo this size. Collisions only add false positives for the exact check.
_ALPHABET_SIZE = 64
_HIT_BATCH_SIZE = 1 << 14
_LEAK_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "distance": pa.int32(), "passage": pa.string()}
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``row, item_id, distance, passage`` for each document and benchmark item it contains.

    ``benchmark`` has the columns ``item_id, text``. Both texts are case-folded and their whitespace is collapsed.
    An item of m characters matches a document if some substring is within ``floor(error_rate * m)`` edits of it;
    there are no false negatives. ``distance`` is the minimum edit distance, and ``passage`` is the m characters
    up to the end of the first best match. Null and empty items, and items shorter than ``min_item_chars``, are
    skipped because they are not evidence of a leak. Duplicate items count once; duplicate documents are each
    reported.

    The benchmark's size is computed eagerly, and it is broadcast in blocks of about ``block_bytes``. The documents
    are scanned once per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be in [0, 1).")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    items, metrics = checkpoint_with_metrics(
        items, bytes=F.sum(F.octet_length("text") + 8)
    )
    num_blocks = max(1, math.ceil((metrics["bytes"] or 0) / block_bytes))
    block_dfs = []
    for block_id in range(num_blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()
        valid_items = [
            (item_id, text)
            for item_id, raw in rows
            if len(text := normalise(raw)) >= max(min_item_chars, 1)
        ]
        scan = partial(
            _scan_for_leaks,
            items=docs.sparkSession.sparkContext.broadcast(valid_items),
            error_rate=error_rate,
        )
        block_dfs.append(
            select_keyed_texts(docs).mapInArrow(
                scan, f"row {ROW_TYPE}, item_id long, distance int, passage string"
            )
        )
    return reduce(DataFrame.union, block_dfs)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, min_distance, leaks`` for each input row; see ``find_leaks``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Null IDs are preserved, and
    duplicate rows get the same result.
    """
    leaks = F.sort_array(F.collect_set(F.struct("item_id", "distance", "passage")))
    leak_lookup = build_lookup(
        find_leaks(docs, benchmark, **kwargs).groupBy("row").agg(leaks.alias("leaks")),
        "row",
    )
    return leak_lookup.join(docs.select(row_key()), "left").select(
        "row.doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("leaks"), F.lit(0)).alias("n_items"),
        F.array_min("leaks.distance").alias("min_distance"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns."""
    return exclude_rows(docs, find_leaks(docs, benchmark, **kwargs))


def normalise(text: str) -> str:
    return " ".join(text.casefold().split())


def find_best_match(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern`` (first on ties)."""
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, char in enumerate(text, 1):
        v_plus, v_minus, h_plus, h_minus = _myers_step(
            masks[char], v_plus & full_mask, v_minus
        )
        distance += (h_plus >> last_bit & 1) - (h_minus >> last_bit & 1)
        best_match = min(best_match, (distance, end))
    return best_match


def _myers_step(match_mask, v_plus, v_minus):
    """Advance a column of the edit distance matrix by one character (Myers, 1999).

    Returns bit vectors of the +1 and -1 vertical deltas that encode the column, followed by those of the
    horizontal deltas. Accepts Python integers or NumPy arrays.
    """
    diagonal_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
    h_plus = v_minus | ~(diagonal_zero | v_plus)
    h_minus = v_plus & diagonal_zero
    x_vertical = match_mask | v_minus
    h_plus_shifted = h_plus << 1
    return (
        h_minus << 1 | ~(x_vertical | h_plus_shifted),
        h_plus_shifted & x_vertical,
        h_plus,
        h_minus,
    )


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE).astype(
        np.uint8
    )


class _PieceIndex:
    """Inverted index of item pieces. ``uses`` holds each piece's postings as (section, offset) pairs."""

    def __init__(self, items: list[str], error_rate: float):
        self.budgets = [math.floor(round(error_rate * len(item), 9)) for item in items]
        postings = defaultdict(list)
        sections = []
        masks = []
        for idx, (item, max_edits) in enumerate(zip(items, self.budgets)):
            pieces = list(
                pairwise(len(item) * i // (max_edits + 1) for i in range(max_edits + 2))
            )
            pieces_per_section = max(
                1,
                min(
                    _PIECES_PER_SECTION,
                    _WORD_BITS // math.ceil(len(item) / len(pieces)),
                ),
            )
            for section in np.array_split(
                pieces, math.ceil(len(pieces) / pieces_per_section)
            ):
                section_start = section[0, 0]
                pattern = item[section_start : section[-1, 1]][:_WORD_BITS]
                for start, end in section:
                    postings[item[start:end]].append(
                        (len(sections), end - 1 - section_start)
                    )
                sections.append((idx, section_start, len(pattern), len(section) - 1))
                masks.append(np.zeros(_ALPHABET_SIZE, np.uint64))
                np.bitwise_or.at(
                    masks[-1],
                    _encode_symbols(pattern),
                    1 << np.arange(len(pattern), dtype=np.uint64),
                )
        self.item, self.first, self.length, self.edits = np.array(sections).T
        self.masks = np.concatenate(masks)
        self.uses = np.array(list(chain.from_iterable(postings.values())))
        self.use_offsets = sizes_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for idx, piece in enumerate(postings):
            self.automaton.add_word(piece, idx)
        self.automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit position, item index, implied item start) for each hit whose section matches."""
        symbols = _encode_symbols(text)
        hit_stream = chain.from_iterable(self.automaton.iter(text))
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            ends, piece_ids = hits.reshape(-1, 2).T
            posting_starts = self.use_offsets[piece_ids]
            counts = self.use_offsets[piece_ids + 1] - posting_starts
            for batch in iter_weighted_slices(counts, _HIT_BATCH_SIZE):
                section_ids, offsets = self.uses[
                    concat_ranges(posting_starts[batch], counts[batch])
                ].T
                positions = np.repeat(ends[batch], counts[batch])
                starts = positions - offsets
                candidate_rows = np.column_stack(
                    [
                        positions,
                        self.item[section_ids],
                        starts - self.first[section_ids],
                    ]
                )
                yield from candidate_rows[
                    self._sections_match(symbols, section_ids, starts)
                ].tolist()

    def _sections_match(
        self, symbols: np.ndarray, section_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self.length[section_ids]
        max_edits = self.edits[section_ids]
        distances = lengths.astype(np.uint64)
        positions = starts - max_edits
        mask_offsets = section_ids * _ALPHABET_SIZE
        last_bits = distances - 1
        min_distances = distances.copy()
        v_minus = np.zeros(len(section_ids), np.uint64)
        v_plus = ~v_minus
        for step in range((lengths + 2 * max_edits).max()):
            match_masks = self.masks[
                mask_offsets + symbols.take(positions + step, mode="clip")
            ]
            v_plus, v_minus, h_plus, h_minus = _myers_step(match_masks, v_plus, v_minus)
            distances += (h_plus >> last_bits & 1) - (h_minus >> last_bits & 1)
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances <= max_edits


def _scan_for_leaks(
    batches: Iterable[pa.RecordBatch], items: Broadcast, error_rate: float
) -> Iterator[pa.RecordBatch]:
    if not items.value:
        return
    item_ids, patterns = zip(*items.value)
    index = _PieceIndex(patterns, error_rate)
    for chunk in iter_chunks(batches):
        texts = [normalise(text) for text in chunk["text"].to_pylist()]
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        candidate_starts = defaultdict(set)
        for position, item_idx, start in index.candidates("\n".join(texts)):
            doc_idx = offsets.searchsorted(position, side="right") - 1
            candidate_starts[doc_idx, item_idx].add(start - offsets[doc_idx])
        doc_indices, leaks = [], []
        for (doc_idx, item_idx), starts in candidate_starts.items():
            pattern, max_edits, text = (
                patterns[item_idx],
                index.budgets[item_idx],
                texts[doc_idx],
            )
            distance, end = _find_best_candidate_match(pattern, max_edits, text, starts)
            if distance <= max_edits:
                passage = text[max(0, end - len(pattern)) : end]
                doc_indices.append(doc_idx)
                leaks.append(
                    {
                        "item_id": item_ids[item_idx],
                        "distance": distance,
                        "passage": passage,
                    }
                )
        if leaks:
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA).add_column(
                0, "row", chunk["row"].take(doc_indices)
            )


def _find_best_candidate_match(
    pattern: str, max_edits: int, text: str, starts: set[int]
) -> tuple[int, int]:
    """Return the best match across the candidate windows, merging overlaps so that no text is scanned twice."""
    windows = []
    for start in sorted(starts):
        left, right = max(0, start - max_edits), start + len(pattern) + max_edits
        if windows and left <= windows[-1][1]:
            left = windows.pop()[0]
        windows.append((left, right))
    matches = (
        (find_best_match(pattern, text[left:right]), left) for left, right in windows
    )
    return min((distance, left + end) for (distance, end), left in matches)
