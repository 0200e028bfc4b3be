"""Vectorised exponential smoothing for many short series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELDS = ("alpha", "train_rmse", "test_rmse", "level")


def evaluate_smoothing_weights(
    values: str, train_rows: str, weights: Sequence[float]
) -> Column:
    """Return an array with the train RMSE, test RMSE and final ``level`` for each smoothing weight ``alpha``.

    The level starts at the first value, serves as the one-step-ahead forecast, and is updated towards each observation
    by ``alpha``. Window functions cannot express this recurrence, so each step is vectorised across a batch of series.
    """
    alphas = np.array(weights, dtype=float)

    def smooth(arrays: pa.Array, train_lengths: pa.Array) -> pa.Array:
        flat, lengths, splits = (
            arr.to_numpy()
            for arr in (arrays.flatten(), arrays.value_lengths(), train_lengths)
        )
        starts = np.cumsum(lengths) - lengths
        levels = np.outer(flat[starts], np.ones(len(alphas)))
        squared_errors = np.zeros((2, *levels.shape))
        for step in range(1, lengths.max(initial=0)):
            active = np.flatnonzero(lengths > step)
            actual = flat[starts[active] + step, None]
            is_test = step >= splits[active]
            squared_errors[is_test.astype(int), active] += (
                actual - levels[active]
            ) ** 2
            levels[active] = alphas * actual + (1 - alphas) * levels[active]
        rmse = np.sqrt(
            squared_errors / np.stack([splits - 1, lengths - splits])[:, :, None]
        )
        columns = [
            arr.ravel()
            for arr in (np.broadcast_to(alphas, levels.shape), *rmse, levels)
        ]
        offsets = np.arange(len(lengths) + 1, dtype=np.int32) * len(alphas)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, _FIELDS)
        )

    fields_ddl = ", ".join(f"{name} double" for name in _FIELDS)
    return F.arrow_udf(smooth, f"array<struct<{fields_ddl}>>")(values, train_rows)
