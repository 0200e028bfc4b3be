"""Vectorised linear regression.

Spark groups, orders and splits the rows; these functions receive one history (an array of clean feature rows) or one
set of moments per row and return its coefficients. Histories are solved by QR decomposition instead of the normal
equations, because short ones are often near-singular and squaring their condition number would be numerically unstable.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quartermill.functions.expressions import comma_separated
from quartermill.functions.numbers import EPSILON
from quartermill.functions.shipping import register_module_by_value
from quartermill.schemas import COEFFICIENTS, MODEL_FIELDS, PREDICTORS, TARGET

register_module_by_value(__name__)

VARIABLES = (*PREDICTORS, TARGET)

# Singular values below this fraction of the largest are treated as zero.
RANK_CUTOFF = 1e-10

# A variable that varies by less than this fraction of its magnitude is constant up to rounding error.
_ROUNDING_TOLERANCE = 1e-13

_WIDTH = len(VARIABLES)
_MODEL_SCHEMA = f"struct<{MODEL_FIELDS}>"


def predict(model: str, **overrides: str) -> str:
    """Apply a struct of coefficients to the row's predictors. ``overrides`` replaces predictors by name."""
    terms = (
        f"{model}.coef_{name} * {overrides.get(name, name)}" for name in PREDICTORS
    )
    return f"({' + '.join(terms)} + {model}.intercept)"


def fit_least_squares(history: str) -> Column:
    """Fit a least-squares model to a history, using the minimum-norm slopes if the solution is not unique."""

    def fit(histories: pa.Array) -> pa.Array:
        return _to_models(_solve(*_factorize(histories)))

    return F.arrow_udf(fit, _MODEL_SCHEMA)(history)


def fit_leave_one_predictor_out(history: str) -> Column:
    """Fit an array of models: the full model, followed by one with each predictor left out."""

    def fit(histories: pa.Array) -> pa.Array:
        means, factors = _factorize(histories)
        masks = np.vstack([np.ones(_WIDTH), 1 - np.eye(_WIDTH)[:-1]])
        return _to_model_lists([_solve(means, factors * mask) for mask in masks])

    return F.arrow_udf(fit, f"array<{_MODEL_SCHEMA}>")(history)


def fit_ridge_path(history: str, penalties: tuple[float, ...]) -> Column:
    """Fit one ridge model per penalty. Slopes are penalised on the standardised scale and returned unscaled."""

    def fit(histories: pa.Array) -> pa.Array:
        means, factors = _factorize(histories)
        counts = np.maximum(histories.value_lengths().to_numpy(), 1)[:, None, None]
        stddevs = np.linalg.norm(factors[:, :, :-1], axis=1)
        scales = np.divide(
            1, stddevs, out=np.zeros_like(stddevs), where=stddevs >= EPSILON
        )
        design = factors[:, :, :-1] * scales[:, None, :]
        transposed = design.swapaxes(1, 2)
        gram = transposed @ design
        rhs = transposed @ factors[:, :, -1:]
        solutions = (
            np.linalg.solve(gram + penalty / counts * np.eye(_WIDTH - 1), rhs)
            for penalty in penalties
        )
        return _to_model_lists(
            [_with_intercept(means, slopes[:, :, 0] * scales) for slopes in solutions]
        )

    return F.arrow_udf(fit, f"array<{_MODEL_SCHEMA}>")(history)


def fit_expanding_windows(history: str, min_train_size: int) -> Column:
    """Fit an array of models, one for each row after the first ``min_train_size``, trained on all preceding rows.

    The QR factor is updated incrementally, so the cost is linear in the length of the history.
    """

    def fit(histories: pa.Array) -> pa.Array:
        values, starts, lengths = _unpack(histories)
        offsets = np.concatenate(
            [[0], np.cumsum(np.maximum(lengths - min_train_size, 0))]
        )
        models = np.empty((offsets[-1], _WIDTH))
        means = np.zeros((len(lengths), _WIDTH))
        factors = np.zeros((len(lengths), _WIDTH, _WIDTH))
        for train_size in range(1, lengths.max(initial=0)):
            active = np.flatnonzero(lengths > train_size)
            delta = values[starts[active] + train_size - 1] - means[active]
            means[active] += delta / train_size
            update = np.sqrt(1 - 1 / train_size) * delta[:, None, :]
            factors[active] = np.linalg.qr(
                np.concatenate([factors[active], update], axis=1), mode="r"
            )
            if train_size >= min_train_size:
                models[offsets[active] + train_size - min_train_size] = _solve(
                    means[active], factors[active] / np.sqrt(train_size)
                )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), _to_models(models)
        )

    return F.arrow_udf(fit, f"array<{_MODEL_SCHEMA}>")(history)


def moments() -> str:
    """Aggregate: the variables' means and covariances as one array. Map-side aggregation scales to any group size."""
    covariances = (
        f"covar_pop({VARIABLES[i]}, {VARIABLES[j]})"
        for i, j in zip(*np.triu_indices(_WIDTH))
    )
    return f"array({comma_separated(*(f'avg({name})' for name in VARIABLES), *covariances)})"


def fit_pooled_least_squares(group_moments: str) -> Column:
    """Fit the same model as ``fit_least_squares`` from the ``moments`` of a non-empty group."""

    def fit(moment_arrays: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(_WIDTH)
        values = moment_arrays.flatten().to_numpy().reshape(-1, _WIDTH + len(rows))
        covariances = np.zeros((len(values), _WIDTH, _WIDTH))
        covariances[:, rows, columns] = values[:, _WIDTH:]
        return _to_models(
            _solve(values[:, :_WIDTH], _factorize_covariances(covariances))
        )

    return F.arrow_udf(fit, _MODEL_SCHEMA)(group_moments)


def _unpack(histories: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch into one matrix and return it with each history's start offset and length."""
    rows = histories.flatten()
    lengths = histories.value_lengths().to_numpy()
    return (
        np.column_stack([rows.field(name).to_numpy() for name in VARIABLES]),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def _factorize(histories: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute each history's variable means and a square factor R such that R'R is the covariance matrix."""
    values, starts, lengths = _unpack(histories)
    means = np.zeros((len(lengths), _WIDTH))
    factors = np.zeros((len(lengths), _WIDTH, _WIDTH))
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        first_rows = values[starts[indices]]
        shifted = (
            values[starts[indices, None] + np.arange(length)] - first_rows[:, None, :]
        )
        shifted_means = shifted.mean(axis=1)
        means[indices] = first_rows + shifted_means
        factors[indices, :length] = np.linalg.qr(
            shifted - shifted_means[:, None, :], mode="r"
        ) / np.sqrt(length)
    return means, factors


def _factorize_covariances(covariances: np.ndarray) -> np.ndarray:
    """Compute R from the upper triangle of R'R. Rank is determined from correlations, so it is scale-invariant."""
    stddevs = np.sqrt(np.diagonal(covariances, axis1=1, axis2=2))
    scales = np.where(stddevs > 0, stddevs, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(covariances / scales[:, :, None] / scales[:, None, :]), UPLO="U"
    )
    eigenvalues[eigenvalues < _ROUNDING_TOLERANCE * eigenvalues[:, -1:]] = 0
    return (
        np.sqrt(eigenvalues)[:, :, None]
        * eigenvectors.swapaxes(1, 2)
        * stddevs[:, None, :]
    )


def _solve(means: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Solve for the minimum-norm coefficients. A fit that overflowed yields NaN without failing the whole batch."""
    is_finite = np.isfinite(factors).all(axis=(1, 2))
    has_variance = np.linalg.norm(factors, axis=1) > _ROUNDING_TOLERANCE * np.abs(means)
    factors = np.where(is_finite[:, None, None] & has_variance[:, None, :], factors, 0)
    slopes = (
        np.linalg.pinv(factors[:, :, :-1], rcond=RANK_CUTOFF) @ factors[:, :, -1:]
    )[:, :, 0]
    return _with_intercept(
        means, np.where(is_finite[:, None], slopes * has_variance[:, :-1], np.nan)
    )


def _with_intercept(means: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [means[:, -1] - (means[:, :-1] * slopes).sum(axis=1), slopes]
    )


def _to_models(coefficients: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in coefficients.T], COEFFICIENTS
    )


def _to_model_lists(coefficient_sets: list[np.ndarray]) -> pa.Array:
    models = np.stack(coefficient_sets, axis=1).reshape(-1, _WIDTH)
    return pa.ListArray.from_arrays(
        np.arange(0, len(models) + 1, len(coefficient_sets), dtype=np.int32),
        _to_models(models),
    )
