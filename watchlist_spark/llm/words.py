"""Word splitting and n-gram fingerprinting for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from watchlist_spark.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    enumerate_items,
    flatten_bytes,
    python_values,
)

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# The odd integer closest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A batch of texts split on ASCII whitespace, after applying an optional byte ``translation_table``.

    Words are indexed across the whole batch. Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t``
    has ``counts[t]`` words starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        self.data, self.byte_bounds = flatten_bytes(texts)
        if translation_table:
            self.data = np.frombuffer(
                self.data.tobytes().translate(translation_table), np.uint8
            )
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = ~(self.in_word[:-1] & self.in_word[1:])
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(self.in_word & is_boundary[:-1])
        self.ends = np.flatnonzero(self.in_word & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        return to_binary_array(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.values().dictionary_encode()
        dictionary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, python_values(encoded.dictionary)), np.uint64
        )
        return dictionary_hashes[encoded.indices.to_numpy()]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``window_size`` words within a text."""
        texts, word_offsets = enumerate_items(
            np.maximum(self.counts - window_size + 1, 0)
        )
        return texts, self.bounds[texts] + word_offsets


def rolling_hash(
    values: np.ndarray, window_size: int, base: np.integer = _HASH_MULTIPLIER
) -> np.ndarray:
    """Compute the polynomial hash in ``base``, modulo 2**64, of each window of ``window_size`` values.

    Applied to word hashes, this produces n-gram fingerprints.
    """
    n_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, window_size):
        hashes *= base
        hashes += values[offset : offset + n_windows]
    return hashes
