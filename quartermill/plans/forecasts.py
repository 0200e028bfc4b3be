"""Per-symbol EPS forecasting: model training, evaluation against baselines, and charts.

A linear regression of next-quarter EPS growth is fitted for each symbol with at least ten clean feature rows. The
earliest 80% of those rows form the training set and the rest the holdout set. Errors are measured on EPS, not on growth
rates, and are compared with a naive (no-change) baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermill.functions.expressions import to_aliased_columns
from quartermill.operators import symbol_models as models
from quartermill.operators.baselines import (
    dickey_fuller,
    persistence_errors,
    select_smoothing_weights,
)
from quartermill.operators.chart_files import write_chart_files
from quartermill.operators.charts import Chart
from quartermill.operators.keys import symbol_filter
from quartermill.operators.sectors import build_scorecard
from quartermill.plans.features import publish_views, read_features, read_series
from quartermill.plans.loads import load_companies, load_financial_metrics
from quartermill.schemas import INDUSTRY_KEY, QUARTERLY, SERIES_KEY, TARGET
from quartermill.sources import files
from quartermill.sources.inputs import DataFolder
from quartermill.sources.scratch import cached
from quartermill.sources.tables import HighWatermark, Table
from quartermill.sources.warehouse import Warehouse

RIDGE_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))

EVALUATION_TABLES = ("growth_chart", "forecast_chart", "residual_chart", "evaluation")

GROWTH_CHART = Chart(
    "growth", "earnings growth to the next quarter", {TARGET: "Growth rate"}
)
RESIDUAL_CHART = Chart(
    "residual",
    "actual less forecast earnings",
    {"residual": "Residual"},
    is_scatter=True,
)
FORECAST_CHART = Chart(
    "forecast",
    "earnings per share in held-out quarters",
    {
        "actual_eps": "Actual",
        "forecast_lr": "Regression",
        "forecast_naive": "No change",
    },
)


def refresh_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Run the full pipeline: load the company and fact tables, publish the views, and evaluate each symbol's model.

    In an existing warehouse, only symbols with new quarters are refitted; the others keep their results.

    Each stage either inserts only missing rows or overwrites its table in a single commit, so the job is safe to
    rerun after a failure at any stage.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    companies = load_companies(spark, data_dir, warehouse.path, industry_key)
    inserted = load_financial_metrics(spark, data_dir, warehouse.path)
    evaluation = refresh_evaluation(warehouse.table("financial_metrics"), warehouse)
    result_columns = [
        name for name in evaluation.columns if name not in ("symbol", "total_rows")
    ]
    return (
        evaluation.join(companies.select("symbol", "name"), "symbol", "left")
        .join(
            inserted.groupBy("symbol").agg(*to_aliased_columns(added="count(*)")),
            "symbol",
            "left",
        )
        .selectExpr(
            "symbol", "name", "coalesce(added, 0) AS new_records", *result_columns
        )
    )


def evaluate_forecasts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Evaluate the regression against the baseline for one or all symbols, and write the three chart tables.

    The verdict is BEATS if the regression has the lower holdout RMSE, FAILS otherwise, or INSUFFICIENT_DATA if there
    is no model. Percentage errors exclude quarters with zero EPS. A single-symbol run writes to that symbol's
    directory under ``by_symbol`` and does not modify the tables from the full run.
    """
    warehouse = Warehouse(spark, warehouse_dir).of_symbol(symbol)
    return evaluate(_read_symbol_features(spark, data_dir, symbol), warehouse).drop(
        "last_period"
    )


def evaluate(
    features: DataFrame, warehouse: Warehouse, keep_others: bool = False
) -> DataFrame:
    """Fit the models once, write the three chart tables and ``evaluation``, and return the evaluation.

    With ``keep_others``, existing rows are preserved for symbols that are not in ``features``.
    """
    with cached(models.fitted(models.collect_histories(features))) as fitted_models:

        def publish(name: str, df: DataFrame) -> DataFrame:
            if keep_others:
                df = df.unionByName(
                    warehouse.table(name)
                    .read()
                    .join(fitted_models, "symbol", "left_anti")
                )
            return warehouse.publish(name, df)

        publish("growth_chart", models.build_growth_chart_rows(fitted_models))
        _publish_residuals(
            publish("forecast_chart", models.predict_holdout(fitted_models)), warehouse
        )
        return publish("evaluation", models.compare_to_baseline(fitted_models))


def refresh_evaluation(facts: Table, warehouse: Warehouse) -> DataFrame:
    """Publish the views over a fact table, and incrementally refresh the chart tables and ``evaluation``.

    Only symbols with quarters added by any job since the last refresh are refitted. Falls back to a full refresh if
    the fact table was overwritten, or if an interrupted run or another job modified the results.
    """
    latest_commit = facts.last_finished_commit()
    evaluated_commit = _get_evaluation_watermark(warehouse).position()
    features = publish_views(facts.read())
    is_incremental = evaluated_commit is not None and not facts.is_replaced_since(
        evaluated_commit
    )
    if is_incremental:
        new_quarters = facts.read(after_commit=evaluated_commit).filter(
            f"period_type = '{QUARTERLY}'"
        )
        features = features.transform(symbol_filter(new_quarters))
    evaluation = evaluate(features, warehouse, keep_others=is_incremental)
    _get_evaluation_watermark(warehouse).advance(latest_commit)
    return evaluation


def evaluate_forecasts_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exploratory evaluation that requires only two clean rows and includes zero EPS in percentage errors."""
    return models.compute_unmasked_errors(
        models.fitted(
            models.filter_trainable_histories(
                _read_histories(spark, data_dir), min_rows=2
            )
        )
    )


def fit_symbol_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit each symbol's regression on its training quarters, and write the coefficients to ``symbol_models``."""
    return Warehouse(spark, warehouse_dir).publish(
        "symbol_models", models.coefficients(_fit_symbol_models(spark, data_dir))
    )


def stationarity_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each modelled symbol's EPS growth series to ``growth_chart`` for a visual stationarity check."""
    return Warehouse(spark, warehouse_dir).publish(
        "growth_chart",
        models.build_growth_chart_rows(_fit_symbol_models(spark, data_dir)),
    )


def holdout_forecasts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write actual and forecast holdout EPS to ``forecast_chart``, and the residuals to ``residual_chart``."""
    warehouse = Warehouse(spark, warehouse_dir)
    forecasts = warehouse.publish(
        "forecast_chart", models.predict_holdout(_fit_symbol_models(spark, data_dir))
    )
    _publish_residuals(forecasts, warehouse)
    return forecasts


def draw_charts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Render the growth, forecast and residual charts for one or all modelled symbols as SVG in ``chart_images``.

    A single-symbol run writes the table to that symbol's directory under ``by_symbol``.
    """
    with cached(
        models.fitted(
            models.collect_histories(_read_symbol_features(spark, data_dir, symbol))
        )
    ) as fitted_models:
        holdout = models.predict_holdout(fitted_models)
        images = GROWTH_CHART.draw(models.build_growth_chart_rows(fitted_models))
        images = images.union(FORECAST_CHART.draw(holdout)).union(
            RESIDUAL_CHART.draw(holdout)
        )
        return (
            Warehouse(spark, warehouse_dir)
            .of_symbol(symbol)
            .publish("chart_images", images)
        )


def export_chart_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Export the three charts for one or all modelled symbols as PNG files, and list them in ``chart_index``.

    The files and index are written to ``output_dir``, which must be accessible from every executor. A rerun overwrites
    its files, and a single-symbol run preserves the files and index rows of other symbols.
    """
    output = Warehouse(spark, output_dir)
    index_table = output.table("chart_index")
    output_path = files.qualify_path(spark, output.path)
    with cached(
        models.fitted(
            models.collect_histories(_read_symbol_features(spark, data_dir, symbol))
        )
    ) as fitted_models:
        holdout = models.predict_holdout(fitted_models)
        exported_files = (
            write_chart_files(
                GROWTH_CHART,
                models.build_growth_chart_rows(fitted_models),
                "eda_stationarity",
                output_path,
            )
            .union(
                write_chart_files(RESIDUAL_CHART, holdout, "ml_residuals", output_path)
            )
            .union(
                write_chart_files(FORECAST_CHART, holdout, "ml_forecast", output_path)
            )
        )
        if symbol is None or not index_table.exists():
            return index_table.replace(exported_files)
        matches_symbol = F.col("symbol") == symbol
        return index_table.replace(
            index_table.read().filter(~matches_symbol).union(exported_files)
        ).filter(matches_symbol)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, autocorrelation and heteroscedasticity of each symbol's forecast residuals."""
    return models.summarize_residuals(
        models.predict_holdout(_fit_symbol_models(spark, data_dir))
    )


def bootstrap_verdict_confidence(
    spark: SparkSession, data_dir: str, draws: int = 4000, seed: int = 42
) -> DataFrame:
    """Estimate confidence in each verdict as the regression's win rate over bootstrap samples of the holdout set."""
    return models.bootstrap_win_rates(
        models.predict_holdout(_fit_symbol_models(spark, data_dir)), draws, seed
    )


def sector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the regression's win rate against the baseline and typical errors, by sector and overall."""
    return build_scorecard(
        models.compare_to_baseline(_fit_symbol_models(spark, data_dir)),
        DataFolder(spark, data_dir).companies(),
    )


def next_quarter_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each symbol's forecast for its next, unreported quarter to ``next_quarter_forecasts``.

    No holdout set is used. Symbols whose latest row is missing a predictor are skipped to avoid stale forecasts.
    """
    forecasts = models.forecast_horizons(
        _read_histories(spark, data_dir), horizons=1
    ).drop("horizon")
    return Warehouse(spark, warehouse_dir).publish("next_quarter_forecasts", forecasts)


def recursive_eps_forecast(
    spark: SparkSession, data_dir: str, horizons: int = 4
) -> DataFrame:
    """Forecast each symbol's EPS several quarters ahead by feeding each prediction back into its model."""
    return models.forecast_horizons(_read_histories(spark, data_dir), horizons).drop(
        "train_rows", "current_eps"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the regression with an expanding window, refitting before each quarter on all earlier quarters."""
    return models.compute_walk_forward_errors(_read_histories(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's contribution by refitting every symbol's model without it."""
    return models.compute_ablation_errors(_read_histories(spark, data_dir))


def ridge_model_selection(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = RIDGE_PENALTIES
) -> DataFrame:
    """Tune each symbol's ridge penalty on its later training quarters to reduce overfitting on short histories."""
    return models.select_ridge_penalties(_read_histories(spark, data_dir), penalties)


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive and seasonal naive (same quarter last year) baseline errors over each symbol's full history."""
    return persistence_errors(read_series(spark, data_dir))


def smoothing_baseline(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Evaluate exponentially smoothed EPS as a stronger baseline, tuning the weight on each symbol's early quarters."""
    return select_smoothing_weights(read_series(spark, data_dir), weights)


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Dickey-Fuller test on each modelled symbol's EPS growth."""
    return dickey_fuller(read_features(spark, data_dir))


def _read_symbol_features(
    spark: SparkSession, data_dir: str, symbol: str | None
) -> DataFrame:
    features = read_features(spark, data_dir)
    return features if symbol is None else features.filter(F.col("symbol") == symbol)


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.collect_histories(read_features(spark, data_dir))


def _fit_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fitted(_read_histories(spark, data_dir))


def _publish_residuals(forecasts: DataFrame, warehouse: Warehouse) -> None:
    warehouse.publish(
        "residual_chart",
        forecasts.selectExpr(*SERIES_KEY, "residual", "0D AS zero_line"),
    )


def _get_evaluation_watermark(warehouse: Warehouse) -> HighWatermark:
    """Return the watermark that tracks the last evaluated fact table commit.

    Its name includes the result tables' versions, so any write to those tables invalidates it.
    """
    versions = "-".join(
        str(warehouse.table(name).last_commit()) for name in EVALUATION_TABLES
    )
    return warehouse.bookmark(f"evaluation/{versions}")
