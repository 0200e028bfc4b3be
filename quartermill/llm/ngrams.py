"""Hashed character n-gram features shared by the quality classifier and the language model."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quartermill.llm.ragged import code_points, segment_sums

# Fibonacci hashing multiplier: the odd integer nearest to 2^64 / golden ratio. Mixes a value into the high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharacterNgrams(NamedTuple):
    """Hash buckets of the n-grams starting at each character position in a list of words, one array per n.

    N-grams that would extend past the end of a word get the sentinel bucket ``2 ** bits``, one past the last valid one.
    """

    buckets: list[np.ndarray]
    offsets: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights for each word, given one weight per bucket."""
        padded_weights = np.append(weights, 0.0)
        return segment_sums(
            sum(padded_weights.take(buckets) for buckets in self.buckets), self.offsets
        )


def character_ngrams(
    words: pa.Array, sizes: Sequence[int], bits: int
) -> CharacterNgrams:
    """Pad each word with a space on both sides and hash its n-grams into ``2 ** bits`` buckets."""
    characters, offsets = code_points(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(characters)
    )
    hashes = np.zeros(len(characters), np.uint64)
    buckets = []
    for size in range(1, max(sizes) + 1):
        hashes ^= np.roll(characters, 1 - size)
        hashes *= _MULTIPLIER
        if size in sizes:
            buckets.append(
                np.where(remaining_chars >= size, top_bits(hashes, bits), 1 << bits)
            )
    return CharacterNgrams(buckets, offsets)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).astype(np.int32)
