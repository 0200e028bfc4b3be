"""Huber regression from additive statistics, so that a fit can run in one task or across many partitions."""

import numpy as np
import pyarrow as pa

from quartermill.functions.shipping import register_module_by_value
from quartermill.schemas import COEFFICIENTS, PREDICTORS, TARGET

register_module_by_value(__name__)

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
THRESHOLD = 0.1

_WIDTH = len(COEFFICIENTS)
_MAX_STEPS = 1000

# Length of the sums vector: loss, negative gradient, inlier Hessian and reweighted outlier Hessian.
SUM_COUNT = 1 + _WIDTH + 2 * _WIDTH**2


def build_design_and_target(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    predictors = (batch[name].to_numpy() for name in PREDICTORS)
    return (
        np.column_stack([np.ones(batch.num_rows), *predictors]),
        batch[TARGET].to_numpy(),
    )


def compute_loss_sums(
    design: np.ndarray, target: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Compute the loss, negative gradient and Hessian terms for one step. Results are additive across partitions."""
    residuals = target - design @ coefficients
    clipped = np.clip(residuals, -THRESHOLD, THRESHOLD)
    is_inlier = clipped == residuals
    inliers = design[is_inlier]
    outliers = design[~is_inlier]
    reweighted = outliers * (THRESHOLD / np.abs(residuals[~is_inlier]))[:, None]
    loss = clipped @ (residuals - clipped / 2)
    return np.concatenate(
        [
            [loss],
            clipped @ design,
            (inliers.T @ inliers).ravel(),
            (reweighted.T @ outliers).ravel(),
        ]
    )


class HuberSolver:
    """Damped Newton solver that minimises the Huber loss.

    Outliers contribute nothing to the true Hessian, so their reweighted Hessian is added, scaled by a damping factor.
    At 1 this gives an iteratively reweighted least squares (IRLS) step, which always descends but converges slowly.
    At 0 it gives a Newton step, which is exact once no residual crosses the threshold. Damping decreases after a
    successful step and increases after a failed one.
    """

    def __init__(self):
        self.best = self.trial = np.zeros(_WIDTH)
        self.loss = np.inf
        self.is_done = False
        self._sums = np.zeros(SUM_COUNT)
        self._damping = 1.0
        self._steps = 0

    def advance(self, sums: np.ndarray) -> None:
        """Choose the next trial coefficients, given ``compute_loss_sums`` over all rows at the current ``trial``."""
        self._steps += 1
        is_stalled = False
        if sums[0] < self.loss and np.isfinite(sums).all():
            self.best, self.loss, self._sums = self.trial, sums[0], sums
            self._damping = max(self._damping / 4, 1e-10)
        else:
            is_stalled = self._damping == 1
            self._damping = min(self._damping * 8, 1)
        expected_decrease = self._step(1.0) @ self._sums[1 : 1 + _WIDTH]
        self.is_done = is_stalled or expected_decrease <= 1e-15 * self.loss + 1e-24
        if not self.is_done and self._steps == _MAX_STEPS:
            raise ArithmeticError(
                f"the Huber fit did not converge in {_MAX_STEPS} steps"
            )
        self.trial = self.best + self._step(self._damping)

    def _step(self, damping: float) -> np.ndarray:
        inlier_hessian, outlier_hessian = self._sums[1 + _WIDTH :].reshape(
            2, _WIDTH, _WIDTH
        )
        hessian = inlier_hessian + damping * outlier_hessian
        scales = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
        inverse = np.linalg.pinv(
            hessian / np.outer(scales, scales), rcond=1e-14, hermitian=True
        )
        return inverse @ (self._sums[1 : 1 + _WIDTH] / scales) / scales


def fit_huber(design: np.ndarray, target: np.ndarray) -> HuberSolver:
    """Run the solver to convergence on in-memory data."""
    solver = HuberSolver()
    while not solver.is_done:
        solver.advance(compute_loss_sums(design, target, solver.trial))
    return solver
