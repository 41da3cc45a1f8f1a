"""Tokenize and hash the text in Arrow batches on executors.

Ragged arrays are stored as flat values plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Byte class lookup tables: a word is a run of bytes of the same class. Class 0 (ASCII whitespace) is a delimiter.
WHITESPACE_BYTE_CLASSES = bytes(
    0 if chr(byte) in string.whitespace else 1 for byte in range(256)
)
PUNCTUATION_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_BYTE_CLASSES[byte]
    for byte in range(256)
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words from a batch of texts, stored as byte ranges into a concatenated UTF-8 buffer."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.start, self.end)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start[i], start[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_weighted_slices(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below ``target_weight``."""
    slice_ids = sizes_to_offsets(weights)[:-1] // target_weight
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(weights)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of ``text`` to bound memory use. Rows are never split."""
    for batch in batches:
        for row_slice in iter_weighted_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([0, len(texts)])), b""
    )
    return np.frombuffer(joined[0].as_py(), np.uint8), offsets


def split_words(texts: pa.Array, class_table: bytes = WHITESPACE_BYTE_CLASSES) -> Words:
    data, text_offsets = raw_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    start = boundaries[word_runs]
    return Words(
        data, start, boundaries[word_runs + 1], np.searchsorted(start, text_offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(position: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_view[position] & _LOW_BYTES[np.minimum(remaining, 8)]
        return mix64(block + remaining.astype(np.uint64) * _GOLDEN_RATIO)

    length = end - start
    hashes = hash_block(start, length)
    long_ranges = np.flatnonzero(length > 8)
    extra_blocks = (length[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, extra_blocks)
    byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        range_indices,
        hash_block(
            start[range_indices] + byte_offsets, length[range_indices] - byte_offsets
        ),
    )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rolling hashes of the n-grams in each word range, and their offsets.

    A range with fewer than ``n`` words, including an empty range, produces a single hash of all its words.
    """
    counts = np.maximum(end - start - n + 1, 1)
    ngram_start = concat_ranges(start, counts)
    ngram_end = np.minimum(ngram_start + n, np.repeat(end, counts))
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(_GOLDEN_RATIO, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[ngram_end] - prefix_sums[ngram_start])
        * inverse_powers[ngram_start]
    ), sizes_to_offsets(counts)
