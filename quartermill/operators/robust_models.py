"""Per-sector Huber regression for sectors of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import array_of, to_aliased_columns
from quartermill.functions.huber import (
    SUM_COUNT,
    HuberSolver,
    fit_huber,
    build_design_and_target,
    compute_loss_sums,
)
from quartermill.operators.shared_models import IS_FITTABLE
from quartermill.schemas import COEFFICIENTS, MODEL_FIELDS, PREDICTORS, TARGET
from quartermill.sources.scratch import materialize

# Sectors with at most this many training rows (10 MB) are fitted in a single task.
MAX_ROWS_IN_TASK = 250_000

# Maximum number of large sectors whose coefficients are held on the driver and sent to tasks at once.
SECTORS_PER_BATCH = 5_000

_ROBUST_FIELDS = f"sector string, train_rows bigint, mean_loss double, {MODEL_FIELDS}"


def fit_robust_models(
    train_df: DataFrame, max_rows_in_task: int = MAX_ROWS_IN_TASK
) -> DataFrame:
    """Fit one linear model per sector by minimizing the Huber loss.

    Sectors are first split by row count. Small sectors need many iterations and run them all in a single task. Large
    sectors need only a few; each iteration is one distributed pass that computes partial sums per task and collects
    only the totals. ``train_df`` is read repeatedly and should be cheap to scan.
    """

    def fit_sector(table: pa.Table) -> pa.Table:
        solver = fit_huber(
            *build_design_and_target(
                table.sort_by([(name, "ascending") for name in (TARGET, *PREDICTORS)])
            )
        )
        summary = {
            "sector": table["sector"][0].as_py(),
            "train_rows": len(table),
            "mean_loss": solver.loss / len(table),
        }
        return pa.Table.from_pylist([summary | dict(zip(COEFFICIENTS, solver.best))])

    fittable_df = train_df.filter(IS_FITTABLE).select("sector", TARGET, *PREDICTORS)
    sector_sizes = materialize(fittable_df.groupBy("sector").count(), "sector-sizes")
    is_small = F.col("count") <= max_rows_in_task
    small_sector_rows = fittable_df.join(
        sector_sizes.filter(is_small), "sector", "left_semi"
    )
    models = small_sector_rows.groupBy("sector").applyInArrow(
        fit_sector, _ROBUST_FIELDS
    )
    large_sectors = sector_sizes.filter(~is_small).orderBy("sector")
    while sector_batch := large_sectors.take(SECTORS_PER_BATCH):
        models = models.union(
            materialize(
                _fit_distributed(fittable_df, dict(sector_batch)), "robust-models"
            )
        )
        large_sectors = large_sectors.filter(F.col("sector") > sector_batch[-1].sector)
    return models


def _fit_distributed(train_df: DataFrame, sector_sizes: dict[str, int]) -> DataFrame:
    solvers = {sector: HuberSolver() for sector in sector_sizes}
    while trial_coefficients := {
        sector: solver.trial for sector, solver in solvers.items() if not solver.is_done
    }:
        for sector, sums in _sum_losses_by_sector(
            train_df, trial_coefficients
        ).collect():
            solvers[sector].advance(np.array(sums))
    results = [
        (
            sector,
            sector_sizes[sector],
            float(solver.loss / sector_sizes[sector]),
            *solver.best.tolist(),
        )
        for sector, solver in solvers.items()
    ]
    return train_df.sparkSession.createDataFrame(results, _ROBUST_FIELDS)


def _sum_losses_by_sector(
    train_df: DataFrame, trial_coefficients: dict[str, np.ndarray]
) -> DataFrame:
    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            design, target = build_design_and_target(batch)
            sectors = batch["sector"].dictionary_encode()
            codes = sectors.indices.to_numpy()
            indices_by_sector = np.split(
                np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
            )
            for sector, indices in zip(
                sectors.dictionary.to_pylist(), indices_by_sector
            ):
                totals[sector] = totals.get(sector, 0) + compute_loss_sums(
                    design[indices], target[indices], trial_coefficients[sector]
                )
        if totals:
            yield pa.record_batch(
                {"sector": list(totals), "sums": list(totals.values())}
            )

    elementwise_sum = array_of(f"sum(sums[{index}])" for index in range(SUM_COUNT))
    return (
        train_df.filter(F.col("sector").isin(*trial_coefficients))
        .mapInArrow(sum_partition_losses, "sector string, sums array<double>")
        .groupBy("sector")
        .agg(*to_aliased_columns(sums=elementwise_sum))
    )
