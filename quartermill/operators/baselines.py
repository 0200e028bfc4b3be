"""Baseline forecasts and statistical tests based only on each symbol's earnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quartermill.functions.expressions import all_not_null, to_aliased_columns
from quartermill.functions.numbers import last_with_min_error, mape, rmse, has_variance
from quartermill.functions.smoothing import evaluate_smoothing_weights
from quartermill.operators.features import (
    PERIOD_WINDOW,
    FULL_SERIES_WINDOW,
    with_lagged_values,
)
from quartermill.operators.training import IS_CLEAN, MIN_CLEAN_ROWS, train_size_expr
from quartermill.schemas import TARGET

# The large-sample 5% critical value of the Dickey-Fuller test with a constant and no trend.
DICKEY_FULLER_CRITICAL = -2.86

# Below this residual sum of squares the fit is treated as exact and has no standard error.
EXACT_FIT_TOLERANCE = 1e-12


def persistence_errors(series: DataFrame) -> DataFrame:
    """Compute per-symbol errors of the naive (last quarter) and seasonal naive (same quarter last year) forecasts."""
    error_metrics = to_aliased_columns(
        cases="count(*)",
        rmse_naive=rmse("eps", "quarter_ago"),
        rmse_seasonal=rmse("eps", "year_ago"),
        mape_naive=mape("eps", "quarter_ago"),
        mape_seasonal=mape("eps", "year_ago"),
    )
    complete_cases = with_lagged_values(series, "eps", "eps").filter(
        all_not_null(["eps", "quarter_ago", "year_ago"])
    )
    return complete_cases.groupBy("symbol").agg(*error_metrics)


def select_smoothing_weights(series: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Select each symbol's exponential smoothing weight by training RMSE and report its held-out error.

    Each symbol's earnings are collected into an array with one value per reported date. Ties are broken in favour of
    the largest weight.
    """
    # The first trial is the naive baseline, since a weight of 1 repeats the last value.
    trials = evaluate_smoothing_weights("eps", "train_rows", [1, *sorted(weights)])
    best_trial = last_with_min_error(f"slice(trials, 2, {len(weights)})", "train_rmse")
    return (
        series.filter("eps IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                quarters="count(*)",
                eps="sort_array(collect_list(struct(period, eps))).eps",
            )
        )
        .filter(f"quarters >= {MIN_CLEAN_ROWS}")
        .selectExpr("*", f"{train_size_expr('quarters')} AS train_rows")
        .withColumn("trials", trials)
        .selectExpr("*", f"{best_trial} AS choice")
        .selectExpr(
            "symbol",
            "quarters - train_rows AS test_rows",
            "choice.alpha",
            "choice.test_rmse AS rmse_smoothed",
            "trials[0].test_rmse AS rmse_naive",
            "choice.level AS next_eps",
        )
    )


def dickey_fuller(features: DataFrame) -> DataFrame:
    """Compute each modelled symbol's t-statistic for the change in earnings growth regressed on lagged growth.

    Residuals are computed per row, because subtracting sums of squares cannot distinguish an exact fit from a good one.
    """
    regression_stats = to_aliased_columns(
        pairs="count(*)",
        slope="max(slope)",
        residual_variance="var_pop(change - slope * earlier)",
        variance="var_pop(earlier)",
        has_spread=has_variance("earlier"),
    )
    is_defined = f"has_spread AND residual_variance * pairs >= {EXACT_FIT_TOLERANCE}"
    return (
        features.filter(IS_CLEAN)
        .selectExpr("*", f"lag({TARGET}) OVER ({PERIOD_WINDOW}) AS earlier")
        .filter("earlier IS NOT NULL")
        .selectExpr("*", f"{TARGET} - earlier AS change")
        .selectExpr(
            "*", f"regr_slope(change, earlier) OVER ({FULL_SERIES_WINDOW}) AS slope"
        )
        .groupBy("symbol")
        .agg(*regression_stats)
        .filter(f"pairs >= {MIN_CLEAN_ROWS - 1}")
        .selectExpr(
            "symbol",
            "pairs",
            f"if({is_defined}, slope, NULL) AS slope",
            f"if({is_defined}, slope * sqrt((pairs - 2) * variance / residual_variance), NULL) AS statistic",
        )
        .selectExpr("*", f"statistic < {DICKEY_FULLER_CRITICAL} AS stationary")
    )
