"""Vectorised bootstrap resampling for short arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ARRAYS_PER_PRODUCT = 1024


def bootstrap_fraction_above(
    values: str, threshold: float, draws: int, seed: int
) -> Column:
    """Return the fraction of ``draws`` bootstrap resamples of a non-empty array whose mean exceeds ``threshold``.

    Indices are sampled with replacement and depend only on the seed and the array length. The estimate is therefore
    independent of batching, and arrays of the same length can share a matrix multiplication.
    """

    def estimate_fractions(arrays: pa.Array) -> pa.Array:
        flat = arrays.flatten().to_numpy()
        lengths = arrays.value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        fractions = np.empty(len(lengths))
        for length in np.unique(lengths):
            rng = np.random.default_rng([seed, length])
            weights = rng.multinomial(length, np.ones(length) / length, draws) / length
            row_indices = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                row_indices, len(row_indices) // _ARRAYS_PER_PRODUCT + 1
            ):
                means = flat[starts[chunk, None] + np.arange(length)] @ weights.T
                fractions[chunk] = (means > threshold).mean(axis=1)
        return pa.array(fractions)

    return F.arrow_udf(estimate_fractions, "double")(values)
