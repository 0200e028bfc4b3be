"""Model monitoring and maintenance: feature drift, prediction intervals, model promotion and backtesting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quartermill.functions.expressions import (
    array_of,
    comma_separated,
    to_aliased_columns,
)
from quartermill.functions.numbers import finite, rmse
from quartermill.functions.regression import predict
from quartermill.operators.features import PERIOD_WINDOW, build_feature_rows
from quartermill.operators.merging import merge_facts, get_series_as_of
from quartermill.operators.profiling import RANK_DECIMALS
from quartermill.operators.ranking import get_values_at_ranks
from quartermill.operators.symbol_models import (
    ACTUAL_EPS,
    coefficients,
    collect_histories,
    filter_trainable_histories,
    next_eps,
    forecast_horizons,
)
from quartermill.schemas import PREDICTORS, QUARTERLY, SERIES_KEY, TARGET
from quartermill.sources.scratch import materialize

DRIFT_BINS = 10

# A refitted model replaces the stored one only if it lowers the RMSE by more than this margin.
PROMOTION_MARGIN = 1e-7


def compute_psi(df: DataFrame) -> DataFrame:
    """Compute the population stability index of ``is_new`` rows against the rest, per ``sector`` and predictor.

    Bins are the exact deciles of the baseline values. Both distributions add 0.5 to each bin count to avoid empty bins.
    """
    key_cols = ["sector", "feature"]
    values_df = df.unpivot(["sector", "is_new"], list(PREDICTORS), "feature", "raw")
    values_df = values_df.selectExpr(
        "*", f"rint({finite('raw')} * 1e{RANK_DECIMALS}) AS value"
    ).filter("value IS NOT NULL")
    count_aggs = to_aliased_columns(
        weight="count_if(NOT is_new)", arrivals="count_if(is_new)"
    )
    counts_df = materialize(
        values_df.groupBy(*key_cols, "value").agg(*count_aggs), "value-counts"
    )
    edge_ranks = (
        f"({edge} * total_weight + {DRIFT_BINS - 1}) DIV {DRIFT_BINS}"
        for edge in range(1, DRIFT_BINS)
    )
    bin_edges_df = get_values_at_ranks(
        counts_df.filter("weight > 0"), key_cols, array_of(edge_ranks)
    )

    def build_histogram_expr(count_col: str) -> str:
        return array_of(
            f"sum(if(bin = {bin_index}, {count_col}, 0))"
            for bin_index in range(DRIFT_BINS)
        )

    old_share, new_share = (
        f"(({population} + 0.5D) / ({population}_values + {DRIFT_BINS / 2}D))"
        for population in ("old", "new")
    )
    psi_terms = f"zip_with(old_bins, new_bins, (old, new) -> ({new_share} - {old_share}) * ln({new_share} / {old_share}))"
    total_aggs = {"old_values": "sum(weight)", "new_values": "sum(arrivals)"}
    return (
        counts_df.join(bin_edges_df, key_cols)
        .selectExpr("*", "size(filter(found, edge -> edge < value)) AS bin")
        .groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                **total_aggs,
                old_bins=build_histogram_expr("weight"),
                new_bins=build_histogram_expr("arrivals"),
            )
        )
        .filter("new_values > 0")
        .selectExpr(
            *key_cols,
            *total_aggs,
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def compute_growth_errors(fits_df: DataFrame) -> DataFrame:
    """Compute the absolute error of the predicted growth, as ``value``, for every held-out quarter."""
    holdout_df = filter_trainable_histories(fits_df).selectExpr(
        "symbol", "model", "inline(test)"
    )
    return holdout_df.selectExpr(
        "symbol", f"abs({predict('model')} - {TARGET}) AS value"
    )


def with_prediction_intervals(
    forecasts_df: DataFrame, errors_df: DataFrame, coverage_percent: int
) -> DataFrame:
    """Add split-conformal prediction intervals, calibrated per ``sector`` on the output of ``compute_growth_errors``.

    The bounds are null for sectors with too few calibration rows to guarantee the requested coverage.
    """
    counts_df = materialize(
        errors_df.groupBy("sector", "value").agg(
            *to_aliased_columns(weight="count(*)")
        ),
        "error-counts",
    )
    quantile_rank = f"(({coverage_percent:d} * (total_weight + 1) + 99) DIV 100)"
    margins_df = get_values_at_ranks(
        counts_df, ["sector"], f"array(least({quantile_rank}, total_weight))"
    ).selectExpr(
        "sector",
        "total_weight AS calibration_rows",
        f"if({quantile_rank} <= total_weight, found[0], NULL) AS growth_margin",
    )
    return forecasts_df.join(margins_df, "sector", "left").selectExpr(
        *SERIES_KEY,
        "sector",
        "forecast_eps",
        "coalesce(calibration_rows, 0) AS calibration_rows",
        "growth_margin",
        "forecast_eps - growth_margin * abs(current_eps) AS lower_eps",
        "forecast_eps + growth_margin * abs(current_eps) AS upper_eps",
    )


def evaluate_model_promotions(
    stored_models_df: DataFrame, fits_df: DataFrame
) -> DataFrame:
    """Score each symbol's stored and refitted models on quarters unseen by both, and report the ``chosen`` model."""
    model_struct = f"struct({comma_separated(*stored_models_df.columns[1:])})"
    rmse_aggs = {
        f"rmse_{name}": rmse(ACTUAL_EPS, next_eps(predict(name)))
        for name in ("old", "new")
    }
    rmse_aggs["rmse_naive"] = rmse(ACTUAL_EPS, "current_eps")
    decision_expr = f"""CASE WHEN old IS NULL THEN 'first'
                        WHEN rmse_old - rmse_new > {PROMOTION_MARGIN} THEN 'promoted'
                        ELSE 'kept' END"""
    return (
        coefficients(fits_df, "test")
        .selectExpr("symbol", "test", f"{model_struct} AS new")
        .join(
            stored_models_df.selectExpr("symbol", f"{model_struct} AS old"),
            "symbol",
            "full",
        )
        .selectExpr(
            "*",
            "inline_outer(filter(test, quarter -> old IS NULL OR quarter.period > old.train_end))",
        )
        .groupBy("symbol", "old", "new")
        .agg(*to_aliased_columns(test_rows="count(period)", **rmse_aggs))
        .selectExpr("*", f"{decision_expr} AS decision")
        .selectExpr(
            "symbol",
            "test_rows",
            *rmse_aggs,
            "decision",
            "if(decision = 'kept', old, new) AS chosen",
        )
    )


def backtest_forecasts(
    facts_df: DataFrame, staged_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Forecast the next quarter from the data available at each cutoff and compare with the latest reported actuals.

    The cutoff and symbol form a composite ``symbol`` key, so all cutoffs share one feature-building and fitting pass.
    """
    facts_df, staged_df = (
        df.filter(f"period_type = '{QUARTERLY}'") for df in (facts_df, staged_df)
    )
    snapshots_df = get_series_as_of(facts_df, staged_df, cutoffs).selectExpr(
        "struct(as_of, symbol) AS symbol", "* EXCEPT (as_of, symbol)"
    )
    lead_exprs = (
        f"lead({name}) OVER ({PERIOD_WINDOW}) AS actual_{name}"
        for name in ("period", "eps")
    )
    actuals_df = merge_facts(facts_df, staged_df).selectExpr(*SERIES_KEY, *lead_exprs)
    forecast_cols = ("period", "train_rows", "current_eps", "forecast_eps")
    residual_exprs = (
        "actual_eps - forecast_eps AS residual_lr",
        "actual_eps - current_eps AS residual_naive",
    )
    return (
        forecast_horizons(
            collect_histories(build_feature_rows(snapshots_df)), horizons=1
        )
        .select("symbol.*", *forecast_cols)
        .join(actuals_df, list(SERIES_KEY))
        .selectExpr(
            "as_of",
            "symbol",
            *forecast_cols,
            "actual_period",
            "actual_eps",
            *residual_exprs,
        )
    )
