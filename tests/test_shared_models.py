"""Tests for convergence, reproducibility and persistence of models trained across symbols."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from quartermill.operators import shared_models as models
from quartermill.operators.robust_models import fit_robust_models
from quartermill.operators.sectors import with_sector
from quartermill.operators.training import (
    get_test_rows,
    build_train_test_split,
    get_train_rows,
)
from quartermill.plans import shared_models
from quartermill.plans.features import read_features
from quartermill.schemas import COEFFICIENTS, TARGET
from quartermill.sources.inputs import DataFolder
from tests.support import brute_force
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparison import (
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import quarter, write_tables


def _build_design_matrix(rows: list[dict]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), brute_force.build_feature_matrix(rows)])


def _label_eps_increases(rows: list[dict]) -> np.ndarray:
    return brute_force.compute_actual_eps(rows) > brute_force.get_column(
        rows, "current_eps"
    )


def assert_huber_optimum(model_rows: list[dict], data_dir: str) -> None:
    """Assert that each sector's coefficients minimise the Huber loss, which is convex, so a zero gradient suffices."""
    sector_splits = brute_force.build_pooled_splits(data_dir, by_sector=True)
    assert sorted(row["sector"] for row in model_rows) == sorted(sector_splits)
    for row in model_rows:
        train, _ = sector_splits[row["sector"]]
        residuals = brute_force.get_column(train, TARGET) - _build_design_matrix(
            train
        ) @ [row[name] for name in COEFFICIENTS]
        losses = np.where(
            np.abs(residuals) <= 0.1, residuals**2 / 2, 0.1 * (np.abs(residuals) - 0.05)
        )
        assert (row["train_rows"], row["mean_loss"]) == pytest.approx(
            (len(train), losses.mean()), rel=1e-9
        )
        assert (
            np.abs(
                np.clip(residuals, -0.1, 0.1) @ _build_design_matrix(train) / len(train)
            ).max()
            < 1e-6
        )


def test_robust_models_minimise_the_huber_loss(spark, data_dir):
    assert_huber_optimum(
        collect_rows(shared_models.robust_sector_models(spark, data_dir)), data_dir
    )


def test_distributed_fit_of_large_sectors_reaches_optimum(spark, awkward_dir):
    train_df = get_train_rows(build_train_test_split(read_features(spark, awkward_dir)))
    repartitioned_df = with_sector(
        train_df, DataFolder(spark, awkward_dir).companies()
    ).repartition(3)
    model_rows = collect_rows(fit_robust_models(repartitioned_df, max_rows_in_task=100))
    assert {row["train_rows"] > 100 for row in model_rows} == {True, False}
    assert_huber_optimum(model_rows, awkward_dir)


def test_increase_probabilities_match_newtons_method(spark, data_dir, warehouse):
    ((train, test),) = brute_force.build_pooled_splits(
        data_dir, by_sector=False
    ).values()
    design, penalty, weights = (
        _build_design_matrix(train),
        np.diag([0.0, 1, 1, 1, 1]),
        np.zeros(5),
    )
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian,
            design.T @ (probabilities - _label_eps_increases(train))
            + penalty @ weights,
        )
    expected = [
        {
            "symbol": row["symbol"],
            "period": row["period"],
            "rises": bool(label),
            "probability": probability,
        }
        for row, label, probability in zip(
            test,
            _label_eps_increases(test),
            1 / (1 + np.exp(-_build_design_matrix(test) @ weights)),
        )
    ]
    actual_df = shared_models.growth_direction_classifier(
        spark, data_dir, warehouse.path
    )
    assert_same_rows(collect_rows(actual_df), expected, absolute=1e-5)
    assert collect_sorted_tuples(warehouse.table("direction_model").read())[
        0
    ] == pytest.approx(weights, abs=1e-4)


@pytest.mark.parametrize(
    ("condition", "probability"),
    [(models.EPS_INCREASES, 1), (f"NOT {models.EPS_INCREASES}", 0)],
)
def test_single_class_training_data_gives_probability_zero_or_one(
    spark, awkward_dir, condition, probability
):
    split_df = build_train_test_split(read_features(spark, awkward_dir))
    scored_df = models.predict_increase_probabilities(
        get_test_rows(split_df), models.direction_model(split_df.filter(condition))
    )
    assert set(collect_sorted_tuples(scored_df, "probability")) == {(probability,)}


def test_forest_beats_baseline_and_predictions_match_after_reload_or_retrain(
    spark, sample_root, warehouse
):
    data_dir = str(sample_root / "sf0.01")
    scored_rows = collect_rows(
        shared_models.nonlinear_growth_model(spark, data_dir, warehouse.path)
    )
    target, predicted = (
        brute_force.get_column(scored_rows, name)
        for name in (TARGET, "predicted_growth")
    )
    errors = [
        np.minimum(np.abs(target - prediction), 1).mean()
        for prediction in (predicted, 0)
    ]
    assert errors[0] < errors[1]
    assert collect_sorted_tuples(warehouse.table("growth_forest_errors").read())[
        0
    ] == pytest.approx((len(scored_rows), *errors))

    split_df = build_train_test_split(read_features(spark, data_dir))
    reloaded = RandomForestRegressionModel.load(warehouse.model_path("growth_forest"))
    for forest in (
        reloaded,
        models.growth_forest(get_train_rows(split_df).repartition(3), seed=42),
    ):
        assert_same_rows(
            collect_rows(models.predict_with_forest(get_test_rows(split_df), forest)),
            scored_rows,
        )


def test_forest_scores_every_holdout_row_of_edge_case_series(spark, awkward_dir):
    actual = collect_rows(shared_models.nonlinear_growth_model(spark, awkward_dir))
    expected = {
        (row["symbol"], row["period"])
        for row in brute_force.holdout_forecasts(awkward_dir)
    }
    assert sorted((row["symbol"], row["period"]) for row in actual) == sorted(expected)
    assert np.isfinite(brute_force.get_column(actual, "forecast_eps")).all()


@pytest.mark.parametrize(
    "job",
    [
        shared_models.pooled_model,
        shared_models.sector_models,
        shared_models.robust_sector_models,
        shared_models.growth_direction_classifier,
        shared_models.nonlinear_growth_model,
    ],
)
def test_rows_with_overflowed_growth_rate_are_quarantined(
    spark, warehouse, tmp_path, job
):
    overflow_series = [
        (
            9000 + n,
            "TINY",
            quarter(n),
            "quarterly",
            9 + n % 3,
            1e-310 if n == 8 else 1,
            0.1,
            1,
        )
        for n in range(24)
    ]
    data_dir = write_tables(
        tmp_path,
        companies=[],
        financial_metrics=generate_edge_case_tables()["financial_metrics"]
        + overflow_series,
    )
    actual = collect_rows(job(spark, data_dir, warehouse.path))
    assert np.isfinite(
        [value for row in actual for value in row.values() if isinstance(value, float)]
    ).all()
    assert len(actual) == (
        len(brute_force.build_pooled_splits(data_dir, False)[None][1])
        if "period" in actual[0]
        else 1
    )
    quarantined_rows = collect_sorted_tuples(
        warehouse.table("unfittable_rows").read(), "symbol", "period", "reason"
    )
    assert quarantined_rows == [
        ("TINY", quarter(8), "not_finite"),
        ("TINY", quarter(9), "not_finite"),
    ]


def test_unconverged_classifier_is_not_saved(spark, awkward_dir, warehouse):
    with pytest.raises(ArithmeticError, match="did not converge"):
        shared_models.growth_direction_classifier(
            spark, awkward_dir, warehouse.path, max_steps=2
        )
    assert not warehouse.table("direction_model").exists()


def test_forest_predictions_are_capped_and_independent_of_input_partitioning(
    spark, awkward_dir
):
    split_df = build_train_test_split(read_features(spark, awkward_dir))
    assert (
        models.repartition_deterministically(
            split_df, ["symbol"], 10**6, models.ROWS_PER_TASK
        ).rdd.getNumPartitions()
        == 20
    )
    forests = (
        models.growth_forest(
            split_df.repartition(num_partitions), 1, 1 / 64, rows_per_task=60
        )
        for num_partitions in (1, 3)
    )
    first, second = (
        collect_sorted_tuples(
            models.predict_with_forest(split_df, forest), "predicted_growth"
        )
        for forest in forests
    )
    assert first == second and 0 < np.abs(first).max() <= 1 / 64
