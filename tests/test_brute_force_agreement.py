"""Tests that the regression jobs match their NumPy reference implementations."""

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from quartermill.operators.training import build_train_test_split, get_train_rows
from quartermill.plans import forecasts, shared_models
from quartermill.plans.features import read_features
from quartermill.schemas import COEFFICIENTS, PREDICTORS, TARGET
from quartermill.streaming.features import stream_score_forecasts
from tests.support import brute_force
from tests.support.comparison import (
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import write_tables

REFERENCE_IMPLEMENTATIONS = {
    forecasts.evaluate_forecasts: brute_force.evaluate_forecasts,
    forecasts.evaluate_forecasts_unmasked: brute_force.evaluate_forecasts_unmasked,
    forecasts.fit_symbol_models: brute_force.fit_symbol_models,
    forecasts.holdout_forecasts: brute_force.holdout_forecasts,
    forecasts.residual_diagnostics: brute_force.residual_diagnostics,
    forecasts.next_quarter_forecast: brute_force.next_quarter_forecast,
    forecasts.recursive_eps_forecast: brute_force.recursive_eps_forecast,
    forecasts.walk_forward_backtest: brute_force.walk_forward_backtest,
    forecasts.feature_ablation: brute_force.feature_ablation,
    forecasts.ridge_model_selection: brute_force.ridge_model_selection,
    forecasts.smoothing_baseline: brute_force.smoothing_baseline,
    forecasts.sector_scorecard: brute_force.sector_scorecard,
    shared_models.pooled_model: brute_force.pooled_model,
    shared_models.sector_models: brute_force.sector_models,
    shared_models.score_latest_quarters: brute_force.score_latest_quarters,
    stream_score_forecasts: brute_force.stream_score_forecasts,
}


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(spark, data_dir, job):
    assert_same_rows(
        collect_rows(job(spark, data_dir)),
        list(REFERENCE_IMPLEMENTATIONS[job](data_dir)),
        relative=1e-7,
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.evaluate_forecasts,
        forecasts.sector_scorecard,
        shared_models.pooled_model,
    ],
)
def test_empty_tables_produce_no_models(spark, tmp_path, job):
    empty_dir = write_tables(tmp_path, financial_metrics=[], companies=[])
    assert_same_rows(
        collect_rows(job(spark, empty_dir)),
        list(REFERENCE_IMPLEMENTATIONS[job](empty_dir)),
    )


def test_symbol_model_matches_mllib_linear_regression(spark, awkward_dir):
    train_df = get_train_rows(
        build_train_test_split(read_features(spark, awkward_dir))
    ).filter("symbol = 'S01'")
    assembled_df = VectorAssembler(
        inputCols=list(PREDICTORS), outputCol="features"
    ).transform(train_df)
    model = LinearRegression(labelCol=TARGET, solver="normal").fit(assembled_df)
    (actual,) = collect_sorted_tuples(
        forecasts.fit_symbol_models(spark, awkward_dir).filter("symbol = 'S01'"),
        *COEFFICIENTS
    )
    assert actual == pytest.approx((model.intercept, *model.coefficients))
