"""Shingle sets and their circulant MinHash signatures (Li and Li 2022).

Classic MinHash needs one permutation per signature coordinate; circulant MinHash needs only two. The first maps
shingles to slots, and coordinate ``k`` is the minimum over those slots of the second, circularly shifted by ``k``.
A shingle's values for all coordinates are therefore one contiguous slice of the second permutation.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from quartermill.llm import ragged
from quartermill.llm.columns import make_batch_udf
from quartermill.llm.ngrams import top_bits, word_hashes

_SLOT_BITS = 20
_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: texts match if the Jaccard similarity of their shingles is at least ``percent`` percent.

    LSH uses the longest bands for which a pair exactly at the threshold has a false negative probability of at most
    ``miss_rate``. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def band_length(self) -> int:
        def false_negative_rate(length: int) -> float:
            return (1 - (self.percent / 100) ** length) ** (self.coordinates // length)

        return max(
            (
                n
                for n in range(1, self.coordinates + 1)
                if false_negative_rate(n) <= self.miss_rate
            ),
            default=1,
        )

    def holds(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts integer columns or arrays."""
        return 100 * intersection_size >= self.percent * union_size


class CirculantMinHash:
    def __init__(self, coordinates: int, seed: int):
        rng = np.random.default_rng(seed)
        self.coordinates = coordinates
        self.scatter = rng.permutation(1 << _SLOT_BITS).astype(np.int32)
        self.circle = np.pad(
            rng.permutation(1 << _SLOT_BITS).astype(np.int32),
            (0, coordinates - 1),
            "wrap",
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        shifts = sliding_window_view(self.circle, self.coordinates)
        signatures = np.full((len(sets), self.coordinates), 1 << _SLOT_BITS, np.int32)
        for signature, shingles in zip(signatures, sets):
            slots = self.scatter.take(top_bits(shingles, _SLOT_BITS))
            for start in range(0, len(slots), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifts[slots[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures


def compute_sketch(text: Column, similarity: Similarity) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the LSH keys in ``bands``."""
    minhash = CirculantMinHash(similarity.coordinates, similarity.seed)
    band_length = similarity.band_length()
    num_bands = similarity.coordinates // band_length

    def sketch_batch(texts: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        sets = shingle_sets(texts, similarity.shingle_words)
        signatures = minhash.signatures(sets).astype(np.uint64)
        band_keys = np.arange(num_bands, dtype=np.uint64) << 32
        for offset in range(band_length):
            band_keys = ragged.splitmix64(
                band_keys
                + signatures[:, offset : num_bands * band_length : band_length]
            )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            list(map(len, sets)),
            digests,
            ragged.matrix_as_lists(band_keys.view(np.int64)),
        )

    return make_batch_udf(
        sketch_batch, "n_shingles long, digest binary, bands array<long>"
    )(text)


def shingle_set(text: Column, similarity: Similarity) -> Column:
    """Return a text's distinct shingles as 64-bit hashes."""

    def shingle_batch(texts: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(texts, similarity.shingle_words)
            ]
        ]

    return make_batch_udf(shingle_batch, "shingles array<long>")(text)["shingles"]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order. Text under ``width`` words forms one shingle."""
    words = ragged.split_words(pc.ascii_lower(texts))
    token_hashes = word_hashes(words.vocabulary).take(words.indices)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        hashes = np.sort(
            _window_hashes(token_hashes[start:end], min(width, end - start))
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _window_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of words. Word hashes are already well mixed, so rotate-and-add is sufficient."""
    num_windows = len(token_hashes) - width + 1
    hashes = token_hashes[:num_windows]
    for offset in range(1, width):
        hashes = (hashes << 13 | hashes >> 51) + token_hashes[
            offset : offset + num_windows
        ]
    return hashes
