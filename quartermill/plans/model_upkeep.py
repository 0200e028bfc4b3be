"""Model maintenance: drift detection, retraining, prediction intervals and point-in-time backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.expressions import to_aliased_columns
from quartermill.functions.numbers import rmse
from quartermill.operators import model_upkeep, training
from quartermill.operators.features import (
    build_feature_rows,
    impute_missing_ratios,
    quarterly_series,
    with_growth,
)
from quartermill.operators.merging import clean_staged_rows, get_first_candidates
from quartermill.operators.sectors import with_sector
from quartermill.operators.symbol_models import coefficients, fitted, collect_histories
from quartermill.plans.history import CUTOFFS
from quartermill.plans.loads import append_staged_metrics
from quartermill.plans.shared_models import score_latest_quarters
from quartermill.schemas import COEFFICIENTS, PREDICTORS, QUARTERLY
from quartermill.sources.inputs import DataFolder
from quartermill.sources.warehouse import Warehouse


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between training and newly staged quarters, per sector and predictor, to decide when to retrain.

    ``psi`` is the population stability index; values above about 0.25 usually indicate a significant shift. The staged
    rows are not loaded.
    """
    data = DataFolder(spark, data_dir)
    existing = quarterly_series(data.facts())
    candidates = get_first_candidates(
        clean_staged_rows(data.staged()), data.facts(), "record_id"
    )
    new_quarters = candidates.filter(
        f"period_type = '{QUARTERLY}' AND NOT is_stored"
    ).select(*existing.columns)
    combined = existing.selectExpr("*", "false AS is_new").union(
        new_quarters.selectExpr("*", "true")
    )
    new_features = (
        with_growth(impute_missing_ratios(combined))
        .filter("is_new")
        .select("symbol", *PREDICTORS, "is_new")
    )
    train_features = training.get_train_rows(
        training.build_train_test_split(build_feature_rows(existing))
    ).selectExpr("symbol", *PREDICTORS, "false")
    return model_upkeep.compute_psi(
        with_sector(new_features.union(train_features), data.companies())
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the staged rows, retrain each symbol's model, and promote it only if it outperforms the current one.

    Selected models are written to ``symbol_models``, all replaced models are archived in ``retired_models``, and the
    reasons go to ``model_decisions``. If the warehouse has no models, initial ones are fitted on the pre-load facts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", DataFolder(spark, data_dir))
    models_table = warehouse.table("symbol_models")
    current_models = (
        models_table.read()
        if models_table.exists()
        else models_table.replace(coefficients(_fit_symbol_models(facts.read())))
    )
    append_staged_metrics(spark, data_dir, warehouse.path)
    decisions = warehouse.publish(
        "model_decisions",
        model_upkeep.evaluate_model_promotions(
            current_models, _fit_symbol_models(facts.read())
        ),
    )
    retired_models = current_models.join(
        decisions.filter("decision = 'promoted'"), "symbol", "left_semi"
    )
    warehouse.table("retired_models").append_absent(
        retired_models, current_models.columns
    )
    models_table.replace(decisions.select("symbol", "chosen.*"))
    return decisions.selectExpr(
        "* EXCEPT (chosen)",
        *(f"chosen.{name}" for name in ("train_end", *COEFFICIENTS)),
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    percent: int = 90,
) -> DataFrame:
    """Add prediction intervals to forecasts from stored per-symbol models, based on each sector's holdout errors."""
    data = DataFolder(spark, data_dir)
    forecasts = score_latest_quarters(spark, data_dir, warehouse_dir).filter(
        "model_scope = 'symbol'"
    )
    errors = with_sector(
        model_upkeep.compute_growth_errors(_fit_symbol_models(data.facts())),
        data.companies(),
    )
    return model_upkeep.with_prediction_intervals(forecasts, errors, percent)


def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[date] = CUTOFFS,
) -> DataFrame:
    """Replay the upsert, feature, training and forecast steps at each cutoff, and score against later actuals.

    Each cutoff is at midnight UTC and includes only staged rows fetched before it, preventing leakage from later
    restatements. Forecasts go to ``backtest_forecasts``, and both models' errors per cutoff to ``backtest_errors``.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    backtest_results = model_upkeep.backtest_forecasts(
        data.facts(), data.staged(), cutoffs
    )
    forecasts = warehouse.publish("backtest_forecasts", backtest_results)
    rmse_exprs = {
        f"rmse_{name}": rmse(f"residual_{name}", "0") for name in ("lr", "naive")
    }
    warehouse.publish(
        "backtest_errors",
        forecasts.groupBy("as_of").agg(
            *to_aliased_columns(scored="count(actual_eps)", **rmse_exprs)
        ),
    )
    return forecasts


def _fit_symbol_models(facts: DataFrame) -> DataFrame:
    return fitted(collect_histories(build_feature_rows(quarterly_series(facts))))
