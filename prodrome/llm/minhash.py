"""Sets of word shingles and their MinHash signatures, computed inside tasks."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from prodrome.llm.words import to_list_array, mix64, hash_ngrams

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def collision_probability(similarity: float, rows: int, bands: int) -> float:
    """The chance that two sets agree on all ``rows`` min-hashes of at least one of the ``bands``."""
    return 1 - (1 - similarity**rows) ** bands


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, none of them empty."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_arrow(self) -> pa.ListArray:
        return to_list_array(self.values.view(np.int64), self.offsets)

    def fingerprints(self) -> list[bytes]:
        """Sixteen bytes that stand for each set."""
        return [
            xxhash.xxh3_128_digest(self.values[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def signatures(self, bands: int, rows: int) -> np.ndarray:
        """Scrambled min-hashes with the shape (sets, bands, rows)."""
        shingles = self.values.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(shingles)
        minima = [
            np.minimum.reduceat(
                np.multiply(shingles, by, out=permuted), self.offsets[:-1]
            )
            for by in multipliers
        ]
        return mix64(np.stack(minima, axis=1).astype(np.uint64)).reshape(
            -1, bands, rows
        )


def build_shingle_sets(
    hashes: np.ndarray, start: np.ndarray, end: np.ndarray, words: int
) -> ShingleSets:
    """The set of shingles in each range of word hashes. A range too short for a shingle is its own shingle."""
    values, offsets = hash_ngrams(hashes, start, end, words)
    for first, last in pairwise(offsets.tolist()):
        values[first:last].sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    is_new[offsets[:-1]] = True
    kept = np.flatnonzero(is_new)
    return ShingleSets(values[kept], np.searchsorted(kept, offsets))
