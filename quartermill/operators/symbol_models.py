"""Fit, score and evaluate one regression per symbol against a naive (no-change) baseline.

Each symbol's clean rows are collected into a history array, reusing the partitioning of the feature windows. A clean
row is at least 80 days after the previous row, so a history grows by at most five rows a year regardless of the input.
The model is stored on the same row as the quarters it scores, which avoids a join and a second pass over the features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quartermill.functions.expressions import (
    all_not_null,
    array_of,
    let,
    comma_separated,
    to_aliased_columns,
    number,
    struct_of,
)
from quartermill.functions.numbers import (
    EPSILON,
    correlation,
    last_with_min_error,
    mape,
    rmse,
    has_variance,
)
from quartermill.functions.regression import (
    fit_expanding_windows,
    fit_least_squares,
    fit_leave_one_predictor_out,
    predict,
    fit_ridge_path,
)
from quartermill.functions.resampling import bootstrap_fraction_above
from quartermill.operators.features import PERIOD_WINDOW
from quartermill.operators.training import IS_CLEAN, MIN_CLEAN_ROWS, train_size_expr
from quartermill.schemas import FEATURE_VALUES, PREDICTORS, SERIES_KEY, TARGET

# A bootstrap sample counts as a win if the regression beats the baseline's MSE by more than this.
MIN_IMPROVEMENT = 1e-12

# A feature row can be scored if all predictors are non-null and its current EPS is non-null and non-zero.
IS_SCORABLE = f"({all_not_null(('current_eps', *PREDICTORS))} AND current_eps <> 0)"


def next_eps(growth: str) -> str:
    """Return a SQL expression that applies a growth rate to ``current_eps``. Errors are measured on this EPS value."""
    return f"(current_eps * (1 + {growth}))"


ACTUAL_EPS = next_eps(TARGET)

# Forecast expressions for the regression (requires a ``model`` column) and the no-change baseline.
FORECASTS = {"lr": next_eps(predict("model")), "naive": "current_eps"}

# Error aggregates for both forecasts, keyed by report column name.
SQUARED_ERRORS = {
    f"rmse_{name}": rmse(ACTUAL_EPS, forecast) for name, forecast in FORECASTS.items()
}
PERCENTAGE_ERRORS = {
    f"mape_{name}": mape(ACTUAL_EPS, forecast) for name, forecast in FORECASTS.items()
}


def collect_histories(features: DataFrame) -> DataFrame:
    """Aggregate each symbol into row counts, a sorted ``history`` array of clean rows, and its ``latest`` row."""
    row_struct = f"struct({comma_separated('period', *FEATURE_VALUES)})"
    aggregations = to_aliased_columns(
        total_rows="count(*)",
        clean_rows=f"count_if({IS_CLEAN})",
        last_period="max(period)",
        history=f"sort_array(collect_list(if({IS_CLEAN}, {row_struct}, NULL)))",
        latest=f"max_by({row_struct}, period)",
    )
    return features.groupBy("symbol").agg(*aggregations)


def filter_trainable_histories(
    packed: DataFrame, min_rows: int = MIN_CLEAN_ROWS
) -> DataFrame:
    """Keep the histories with enough clean rows to train a model."""
    return packed.filter(f"clean_rows >= {min_rows:d}")


def with_holdout(packed: DataFrame) -> DataFrame:
    """Split each history into ``train`` and ``test`` arrays."""
    return packed.selectExpr(
        "* EXCEPT (history, latest)",
        *_train_test_split_exprs("history", "train", "test"),
    )


def fitted(packed: DataFrame) -> DataFrame:
    """Hold out the end of each history and add a ``model`` column fitted on the remaining rows."""
    return with_holdout(packed).withColumn("model", fit_least_squares("train"))


def coefficients(fits: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each model's coefficients, training row count and date range, plus any ``extra_columns``."""
    return filter_trainable_histories(fits).selectExpr(
        "symbol",
        "bigint(size(train)) AS train_rows",
        "array_min(train.period) AS train_start",
        "array_max(train.period) AS train_end",
        "model.*",
        *extra_columns,
    )


def build_growth_chart_rows(fits: DataFrame) -> DataFrame:
    """Return the target for every train and test quarter, with a zero reference line for plotting."""
    return (
        filter_trainable_histories(fits)
        .selectExpr("symbol", "posexplode(concat(train, test)) AS (place, quarter)")
        .selectExpr(
            "symbol",
            "quarter.period",
            "place + 1 AS position",
            f"quarter.{TARGET}",
            "0D AS zero_line",
        )
    )


def predict_holdout(fits: DataFrame) -> DataFrame:
    """Return actual EPS, both forecasts and the regression residual for every holdout quarter."""
    return (
        filter_trainable_histories(fits)
        .selectExpr("symbol", "model", "inline(test)")
        .selectExpr(
            *SERIES_KEY,
            f"{predict('model')} AS predicted_growth",
            f"{ACTUAL_EPS} AS actual_eps",
            *(f"{forecast} AS forecast_{name}" for name, forecast in FORECASTS.items()),
            f"{ACTUAL_EPS} - {FORECASTS['lr']} AS residual",
        )
    )


def compare_to_baseline(fits: DataFrame) -> DataFrame:
    """Compare regression and baseline holdout errors per symbol. A tie in RMSE counts as ``FAILS``."""
    verdict_expr = """CASE WHEN test_rows IS NULL THEN 'INSUFFICIENT_DATA'
                      WHEN rmse_lr < rmse_naive THEN 'BEATS'
                      ELSE 'FAILS' END"""
    return (
        fits.selectExpr(
            "*", f"inline_outer(if(clean_rows >= {MIN_CLEAN_ROWS}, test, NULL))"
        )
        .groupBy("symbol", "last_period", "total_rows", "clean_rows")
        .agg(
            *to_aliased_columns(
                test_rows="nullif(count(period), 0)",
                **SQUARED_ERRORS,
                **PERCENTAGE_ERRORS,
            )
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )


def compute_unmasked_errors(fits: DataFrame) -> DataFrame:
    """Compute each symbol's MAPE over all holdout quarters. The result is infinite if any actual value is zero."""
    has_zero = f"bool_or({ACTUAL_EPS} = 0)"
    errors = {
        name: f"if({has_zero}, double('Infinity'), {error})"
        for name, error in PERCENTAGE_ERRORS.items()
    }
    return (
        fits.selectExpr("symbol", "clean_rows", "model", "inline(test)")
        .groupBy("symbol", "clean_rows")
        .agg(
            *to_aliased_columns(
                test_rows="count(*)", **errors, has_zero_actual=has_zero
            )
        )
    )


def summarize_residuals(predictions: DataFrame) -> DataFrame:
    """Summarize the bias, spread, autocorrelation and heteroscedasticity of each symbol's residuals."""
    aggregations = to_aliased_columns(
        test_rows="count(*)",
        mean_residual="avg(residual)",
        residual_stddev="stddev_samp(residual)",
        max_abs_residual="max(miss)",
        durbin_watson=f"if(max(miss) >= {EPSILON}, sum(step * step) / sum(miss * miss), NULL)",
        spread_trend=f"if({has_variance('miss')}, {correlation('miss', 'unix_date(period)')}, NULL)",
    )
    return (
        predictions.selectExpr(
            "*",
            "abs(residual) AS miss",
            f"residual - lag(residual) OVER ({PERIOD_WINDOW}) AS step",
        )
        .groupBy("symbol")
        .agg(*aggregations)
    )


def bootstrap_win_rates(
    predictions: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Bootstrap each symbol's holdout quarters to estimate how often the regression beats the baseline's MSE."""
    return (
        predictions.selectExpr(
            "symbol", "pow(actual_eps - forecast_naive, 2) - pow(residual, 2) AS gain"
        )
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                test_rows="count(*)",
                mean_gain="avg(gain)",
                gains="sort_array(collect_list(gain))",
            )
        )
        .withColumn(
            "win_probability",
            bootstrap_fraction_above("gains", MIN_IMPROVEMENT, num_resamples, seed),
        )
        .drop("gains")
    )


def forecast_horizons(packed: DataFrame, horizons: int) -> DataFrame:
    """Recursively forecast the quarters after each symbol's latest row, using a model fitted on its full history.

    Each predicted growth rate becomes the next quarter's momentum; the other predictors are held at their last values.
    """
    initial_step = struct_of(
        predicted_growth="eps_momentum_qoq", forecast_eps="current_eps"
    )
    next_step = let(
        "rate",
        predict("model", eps_momentum_qoq="path[done].predicted_growth"),
        struct_of(
            predicted_growth="rate", forecast_eps="path[done].forecast_eps * (1 + rate)"
        ),
    )
    append_step = f"(path, done) -> array_append(path, {next_step})"
    forecast_path = f"aggregate(sequence(0, {horizons - 1:d}), array({initial_step}), {append_step})"
    return (
        filter_trainable_histories(packed)
        .selectExpr("symbol", "clean_rows AS train_rows", "history", "latest.*")
        .filter(IS_SCORABLE)
        .withColumn("model", fit_least_squares("history"))
        .selectExpr("*", f"posexplode({forecast_path}) AS (horizon, step)")
        .filter("horizon > 0")
        .selectExpr(*SERIES_KEY, "horizon", "train_rows", "current_eps", "step.*")
    )


def compute_walk_forward_errors(packed: DataFrame) -> DataFrame:
    """Compute walk-forward RMSE per symbol, forecasting each quarter after the first ten from an expanding window."""
    return (
        filter_trainable_histories(packed, MIN_CLEAN_ROWS + 1)
        .withColumn("model", fit_expanding_windows("history", MIN_CLEAN_ROWS))
        .selectExpr(
            "symbol",
            "model",
            f"slice(history, {MIN_CLEAN_ROWS + 1}, size(history)) AS quarter",
        )
        .selectExpr("symbol", "inline(arrays_zip(quarter, model))")
        .selectExpr("symbol", "model", "quarter.*")
        .groupBy("symbol")
        .agg(*to_aliased_columns(test_rows="count(*)", **SQUARED_ERRORS))
        .selectExpr(
            "*", f"if(rmse_naive - rmse_lr > {EPSILON}, 'BEATS', 'FAILS') AS verdict"
        )
    )


def compute_ablation_errors(packed: DataFrame) -> DataFrame:
    """Compute each symbol's holdout RMSE with and without each predictor."""
    errors = {
        name: _model_rmse(f"models[{index}]")
        for index, name in enumerate(("rmse_full", *PREDICTORS))
    }
    return (
        with_holdout(filter_trainable_histories(packed))
        .withColumn("models", fit_leave_one_predictor_out("train"))
        .selectExpr("symbol", "models", "inline(test)")
        .groupBy("symbol")
        .agg(*to_aliased_columns(**errors))
        .unpivot(["symbol", "rmse_full"], list(PREDICTORS), "left_out", "rmse_without")
        .selectExpr("symbol", "left_out", "rmse_full", "rmse_without")
    )


def select_ridge_penalties(packed: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Select each symbol's ridge penalty by validation RMSE and report its holdout RMSE.

    The validation set is the last 20% of the training rows. Ties go to the largest penalty.
    """
    penalties = tuple(sorted(map(float, penalties)))
    is_test = "(place >= validation_rows)"
    candidates = (
        struct_of(
            penalty=number(penalty),
            validation_rmse=_model_rmse(f"trials[{index}]", on=f"NOT {is_test}"),
            rmse_ridge=_model_rmse(f"refits[{index}]", on=is_test),
        )
        for index, penalty in enumerate(penalties)
    )
    baseline_rmse = rmse(f"if({is_test}, {ACTUAL_EPS}, NULL)", FORECASTS["naive"])
    return (
        with_holdout(filter_trainable_histories(packed))
        .selectExpr("*", *_train_test_split_exprs("train", "early", "validation"))
        .withColumns(
            {
                "trials": fit_ridge_path("early", penalties),
                "refits": fit_ridge_path("train", penalties),
            }
        )
        .selectExpr(
            "symbol",
            "trials",
            "refits",
            "size(validation) AS validation_rows",
            "validation || test AS scored",
        )
        .selectExpr("*", "posexplode_outer(scored) AS (place, quarter)")
        .selectExpr("*", "quarter.*")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                candidates=array_of(candidates), rmse_naive=baseline_rmse
            )
        )
        .selectExpr(
            "symbol",
            f"inline(array({last_with_min_error('candidates', 'validation_rmse')}))",
            "rmse_naive",
        )
    )


def _train_test_split_exprs(rows: str, train_alias: str, test_alias: str) -> list[str]:
    """Return two SQL expressions that slice an array of rows into train and test arrays."""
    n_train = train_size_expr(f"size({rows})")
    return [
        f"slice({rows}, 1, {n_train}) AS {train_alias}",
        f"slice({rows}, {n_train} + 1, size({rows})) AS {test_alias}",
    ]


def _model_rmse(model: str, on: str = "true") -> str:
    """Return an aggregate expression for a model's RMSE over the rows matching the ``on`` predicate."""
    return rmse(f"if({on}, {ACTUAL_EPS}, NULL)", next_eps(predict(model)))
