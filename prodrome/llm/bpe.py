"""Encode and decode texts with a byte-level BPE vocabulary, using Spark's higher-order functions.

BPE merging is a fold over a word's bytes, with the ranks as a map literal. It is expensive, so it runs on distinct
words only: once per corpus for frequent words, which form a size-limited broadcast lookup table, and once per
document for the rest. Only word counts are shuffled, never texts or tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.llm.columns import let
from prodrome.llm.tables import most_frequent, select_texts
from prodrome.llm.unicode_classes import with_unicode_16
from prodrome.llm.words import (
    to_list_array,
    hash_bytes,
    sizes_to_offsets,
    raw_bytes,
    iter_weighted_slices,
)
from prodrome.sources.scratch import pin

# Pre-tokenisation pattern for the GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_FREQUENT_WORDS = 1 << 20
_MAX_FREQUENT_WORD_BYTES = 32
# The fold copies its state on every merge, which is quadratic in word length. Longer words use a heap-based merge.
_MAX_FOLD_WORD_BYTES = 512
_RANK_BUCKETS = 1 << 14
_WORD_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pattern that splits text into words.

    The pattern's letter and number classes follow Unicode 16, as in tiktoken.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file on the driver. Each line holds a base64 token and its rank."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: Column) -> Column:
        return F.regexp_extract_all(
            text, F.lit(f"(?U){with_unicode_16(self.pattern)}"), 0
        )

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as token ids by merging adjacent tokens, lowest rank and leftmost first."""
        digits = F.hex(word).cast("binary")
        return _bind_large_literal(
            self._rank_map(),
            lambda rank_map: let(digits, partial(_apply_bpe_merges, rank_map=rank_map)),
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return _concatenate(
            token_ids,
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
        )

    def pack(self, token_ids: Column) -> Column:
        """Serialise an array of token ids as little-endian uint32 values, the format used by training files."""
        return _concatenate(
            token_ids,
            [
                rank.to_bytes(4, "little")
                for rank in range(max(self.ranks.values()) + 1)
            ],
        )

    def _rank_map(self) -> Column:
        """Build a literal of ranks keyed by hex token, hash-bucketed because Spark map lookups are linear scans."""
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            key = token.hex().upper()
            buckets[crc32(key.encode()) % _RANK_BUCKETS][key] = rank
        return typed_literal(buckets, "array<map<string, int>>")


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row, without special tokens.

    Null or empty text yields no tokens. Null document ids are preserved, and duplicate rows get the same result.
    ``frequent_words`` limits the size of the broadcast lookup table and does not affect the output.
    """
    words_df = select_texts(docs_df).select(
        "doc_id", vocabulary.split(F.col("text")).alias("words")
    )
    # Use explode_outer so Catalyst doesn't infer a filter that would split every text a second time.
    exploded_df = words_df.select(F.explode_outer("words").alias("word"))
    counts_df = (
        exploded_df.where(F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    frequent_df = most_frequent(pin(counts_df.where("count > 1")), frequent_words)
    table = frequent_df.select(
        "word", vocabulary.encode_word(F.col("word")).alias("ids")
    ).toArrow()

    sc = docs_df.sparkSession.sparkContext
    lookup = partial(
        _encode_frequent_words,
        table=sc.broadcast(table),
        ranks=sc.broadcast(vocabulary.ranks),
    )
    parts_df = words_df.mapInArrow(
        lookup,
        "doc_id bigint, known array<array<int>>, rare array<string>, gaps array<int>",
    )

    def fill_gaps(rare_ids: Column) -> Column:
        def append_rare_ids(known_ids: Column, index: Column) -> Column:
            return F.when(index.isNull(), F.array(known_ids)).otherwise(
                F.array(known_ids, F.get(rare_ids, index))
            )

        return F.flatten(F.flatten(F.zip_with("known", "gaps", append_rare_ids)))

    return parts_df.select(
        "doc_id",
        let(F.transform("rare", vocabulary.encode_word), fill_gaps).alias("ids"),
    )


def _apply_bpe_merges(digits: Column, rank_map: Column) -> Column:
    """Apply BPE merges to a hex-encoded word and return its token ids.

    The fold state holds the token boundaries (``edges``) and the merge rank of each adjacent pair (``ranks``).
    """

    def get_rank(start: Column, end: Column) -> Column:
        token = F.substring(digits, start, end - start)
        return F.get(
            rank_map, F.crc32(token).bitwiseAND(_RANK_BUCKETS - 1).cast("int")
        )[token.cast("string")]

    def make_state(
        bounds: Column, get_pair_rank: Callable[[Column, Column], Column]
    ) -> Column:
        return F.struct(
            bounds.alias("edges"), F.transform(bounds, get_pair_rank).alias("ranks")
        )

    def remove_boundary(state: Column, pos: Column) -> Column:
        bounds, ranks = state["edges"], state["ranks"]

        def get_pair_rank(start: Column, i: Column) -> Column:
            cached_rank = F.when(i >= pos, F.get(ranks, i + 1)).when(
                i + 2 < pos, F.get(ranks, i)
            )
            return cached_rank.otherwise(get_rank(start, F.get(bounds, i + 3)))

        return let(
            F.array_remove(bounds, F.get(bounds, pos)),
            lambda new_bounds: make_state(new_bounds, get_pair_rank),
        )

    def merge_once(state: Column, _: Column) -> Column:
        best_pos = F.array_position(state["ranks"], F.array_min(state["ranks"])).cast(
            "int"
        )
        return let(
            best_pos,
            lambda pos: F.when(pos.isNull(), state).otherwise(
                remove_boundary(state, pos)
            ),
        )

    def merge_all(bounds: Column) -> Column:
        return F.aggregate(
            bounds,
            make_state(bounds, lambda start, i: get_rank(start, F.get(bounds, i + 2))),
            merge_once,
        )["edges"]

    def to_token_ids(bounds: Column) -> Column:
        return F.array_compact(
            F.transform(bounds, lambda start, i: get_rank(start, F.get(bounds, i + 1)))
        )

    first, last = F.lit(1), F.length(digits) + 1
    merged_bounds = let(F.sequence(first, last, F.lit(2)), merge_all)
    return let(
        F.when(get_rank(first, last).isNull(), merged_bounds).otherwise(
            F.array(first, last)
        ),
        to_token_ids,
    )


def _concatenate(ids: Column, values: Sequence[bytes]) -> Column:
    """Concatenate the byte strings at ``ids``. The casts only reinterpret bytes, and string joins take linear time."""
    table = typed_literal(
        [base64.b64encode(value).decode() for value in values], "array<binary>"
    ).cast("array<string>")
    joined = _bind_large_literal(
        table,
        lambda lookup: F.array_join(F.transform(ids, lambda i: F.get(lookup, i)), ""),
    )
    return joined.cast("binary")


def _bind_large_literal(literal: Column, body: Callable[[Column], Column]) -> Column:
    """Bind a large literal with ``let``, hiding it from Spark's retained plan strings (truncated at 25 arguments)."""
    return let(
        F.lit(None), lambda null_col: let(F.coalesce(*[null_col] * 25, literal), body)
    )


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = raw_bytes(words)
    return hash_bytes(data, offsets[:-1], offsets[1:])


class _FrequentWordIndex:
    """Hash index over a ``word, ids`` table. Matches are compared byte for byte to rule out collisions."""

    def __init__(self, table: pa.Table):
        # Add the empty word as a sentinel so the table is never empty; it never occurs in a text.
        table = pa.concat_tables(
            [table, pa.table({"word": [""], "ids": [[]]}, table.schema)]
        )
        hashes = np.concatenate(
            [_hashes(batch["word"]) for batch in table.to_batches()]
        )
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self._words = table["word"].combine_chunks()
        self._ids = table["ids"].combine_chunks()

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids, returning null for words that aren't in the table."""
        positions = self._order.take(
            np.searchsorted(self._hashes, _hashes(words)), mode="clip"
        )
        is_missing = pc.not_equal(self._words.take(positions), words).to_numpy(
            zero_copy_only=False
        )
        return self._ids.take(pa.array(positions, mask=is_missing))


def _encode_frequent_words(
    batches: Iterable[pa.RecordBatch], table: Broadcast, ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace the frequent words in each document's word array with their token ids.

    Each output row holds the document's runs of ``known`` token ids, its distinct ``rare`` words, and ``gaps``:
    the index of the rare word between each pair of consecutive runs.
    """
    word_index = _FrequentWordIndex(table.value)
    for batch in batches:
        sizes = pc.list_value_length(batch["words"]).to_numpy()
        for row_slice in iter_weighted_slices(sizes, _WORD_BATCH_SIZE):
            words = batch["words"][row_slice].flatten().dictionary_encode()
            distinct = words.dictionary
            codes = words.indices.to_numpy()
            offsets = sizes_to_offsets(sizes[row_slice])
            ids = _encode_long_words(word_index.ids(distinct), distinct, ranks).take(
                codes
            )

            gap_positions = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
            doc_indices = np.arange(len(offsets))
            gap_offsets = np.searchsorted(gap_positions, offsets)
            gap_doc_indices = np.searchsorted(offsets, gap_positions, side="right") - 1
            rare_keys, rare_indices = np.unique(
                gap_doc_indices << 32 | codes[gap_positions], return_inverse=True
            )
            rare_offsets = np.searchsorted(rare_keys, doc_indices << 32)
            runs = to_list_array(
                ids.values,
                ids.offsets.to_numpy()[
                    np.sort(np.concatenate([offsets, gap_positions]))
                ],
            )
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "known": to_list_array(runs, gap_offsets + doc_indices),
                "rare": to_list_array(
                    distinct.take(rare_keys & 0xFFFFFFFF), rare_offsets
                ),
                "gaps": to_list_array(
                    (rare_indices - rare_offsets[gap_doc_indices]).astype(np.int32),
                    gap_offsets,
                ),
            }
            yield pa.record_batch(columns)


def _encode_long_words(
    ids: pa.ListArray, words: pa.Array, ranks: Broadcast
) -> pa.ListArray:
    """Fill in the token ids of words longer than ``_MAX_FOLD_WORD_BYTES``."""
    long_indices = np.flatnonzero(
        pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
    )
    long_ids = pa.array(
        [
            _merge_in_heap(word.encode(), ranks.value)
            for word in words.take(long_indices).to_pylist()
        ],
        ids.type,
    )
    take_indices = np.arange(len(words))
    take_indices[long_indices] = len(words) + np.arange(len(long_indices))
    return pa.concat_arrays([ids, long_ids]).take(take_indices)


def _merge_in_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as ``Vocabulary.encode_word`` in O(n log n) time using a min-heap."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
