"""Models shared across symbols, either per sector or pooled over all symbols. Tasks exchange only partial sums."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import (
    all_of,
    to_column_map,
    comma_separated,
    to_aliased_columns,
    number,
    struct_of,
)
from quartermill.functions.regression import (
    VARIABLES,
    moments,
    fit_pooled_least_squares,
    predict,
)
from quartermill.operators.symbol_models import SQUARED_ERRORS, next_eps
from quartermill.schemas import COEFFICIENTS, PREDICTORS, SERIES_KEY, TARGET
from quartermill.sources.scratch import cached

# Upper bound on each row's absolute error in the random forest report.
ERROR_CAP = 1

# True when next quarter's EPS exceeds the current EPS, regardless of sign.
EPS_INCREASES = f"(current_eps * {TARGET} > 0)"

# Growth from near-zero EPS can be large enough to overflow sums of squares. One such row would corrupt a shared model.
IS_FITTABLE = all_of(f"abs({name}) < 1e140" for name in VARIABLES)

# Target number of rows per task when fitting an MLlib model.
ROWS_PER_TASK = 50_000


def unfittable_rows(train_df: DataFrame) -> DataFrame:
    """Return the training rows excluded from shared models, with the ``reason``."""
    is_finite = all_of(f"abs({name}) < double('Infinity')" for name in VARIABLES)
    reason = f"if({is_finite}, 'too_large', 'not_finite') AS reason"
    return train_df.filter(f"NOT {IS_FITTABLE}").selectExpr(
        *SERIES_KEY, *VARIABLES, reason
    )


def fit_linear_models(train_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Fit one least-squares model per key on the training split, or a single pooled model if ``key_cols`` is empty."""
    return (
        train_df.withColumns(
            to_column_map(
                **{name: f"if({IS_FITTABLE}, {name}, NULL)" for name in VARIABLES}
            )
        )
        .groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                symbols="count_if(position = 1)",
                train_rows=f"count({TARGET})",
                moments=moments(),
            )
        )
        .filter("train_rows > 0")
        .withColumn("model", fit_pooled_least_squares("moments"))
        .selectExpr(*key_cols, "symbols", "train_rows", "model.*")
    )


def with_model(
    df: DataFrame, models: DataFrame, key_cols: Sequence[str], output_col: str = "model"
) -> DataFrame:
    """Add a struct of the model coefficients for each row's key, or null if there is no matching model."""
    model_structs = models.selectExpr(
        *key_cols, f"struct({comma_separated(*COEFFICIENTS)}) AS {output_col}"
    )
    return (
        df.join(model_structs, list(key_cols), "left")
        if key_cols
        else df.withColumn(output_col, model_structs.scalar())
    )


def with_holdout_errors(
    models: DataFrame, test_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add the holdout errors of each model and of the no-change baseline to the output of ``fit_linear_models``."""
    error_aggs = to_aliased_columns(
        errors=struct_of(test_rows="count(*)", **SQUARED_ERRORS)
    )
    errors = with_model(test_df, models, key_cols).groupBy(*key_cols).agg(*error_aggs)
    evaluated_models = (
        models.join(errors, list(key_cols))
        if key_cols
        else models.withColumn("errors", errors.scalar())
    )
    return evaluated_models.selectExpr(
        *key_cols,
        "symbols",
        "train_rows",
        "errors.test_rows",
        *COEFFICIENTS,
        *(f"errors.{name}" for name in SQUARED_ERRORS),
    )


def score_with_fallback(
    features: DataFrame,
    symbol_models: DataFrame,
    sector_models: DataFrame,
    pooled_model: DataFrame,
) -> DataFrame:
    """Score feature rows that have a ``sector`` with the most specific available model, recorded in ``model_scope``."""
    features = with_model(features, symbol_models, ["symbol"], "own")
    features = with_model(features, sector_models, ["sector"], "borrowed")
    features = with_model(features, pooled_model, [], "pooled")
    scope = "CASE WHEN own IS NOT NULL THEN 'symbol' WHEN borrowed IS NOT NULL THEN 'sector' ELSE 'pooled' END"
    return (
        features.selectExpr("*", "coalesce(own, borrowed, pooled) AS model")
        .filter("model IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            "sector",
            f"{scope} AS model_scope",
            "current_eps",
            f"{predict('model')} AS predicted_growth",
            f"{next_eps(predict('model'))} AS forecast_eps",
        )
    )


def direction_model(train_df: DataFrame, max_iterations: int = 500) -> DataFrame:
    """Fit a logistic regression for ``EPS_INCREASES`` and return its coefficients as a single row.

    The L2 penalty is half the sum of the squared slopes. Raises ``ArithmeticError`` if the fit does not converge within
    ``max_iterations``.
    """
    train_df = train_df.filter(IS_FITTABLE)
    row_count, positive_count = train_df.selectExpr(
        "count(*)", f"count_if({EPS_INCREASES})"
    ).first()
    if 0 < positive_count < row_count:
        # MLlib averages the log loss, so the penalty is divided by the number of rows as well.
        regression = LogisticRegression(
            regParam=1 / row_count,
            standardization=False,
            tol=1e-12,
            maxIter=max_iterations,
        )
        model = regression.fit(
            _to_labelled_features(train_df, f"double({EPS_INCREASES})")
        )
        if model.summary.totalIterations >= max_iterations:
            raise ArithmeticError(
                f"the logistic fit did not converge in {max_iterations} steps"
            )
        coefficients = [model.intercept, *model.coefficients]
    else:
        coefficients = [
            math.inf if positive_count else -math.inf,
            *(0.0 for _ in PREDICTORS),
        ]
    columns = (
        f"{number(value)} AS {name}" for name, value in zip(COEFFICIENTS, coefficients)
    )
    return train_df.sparkSession.range(1, numPartitions=1).selectExpr(*columns)


def predict_increase_probabilities(features: DataFrame, model: DataFrame) -> DataFrame:
    """Score feature rows with a model from ``direction_model``."""
    probability = f"1 / (1 + exp(-{predict('model')}))"
    return with_model(features, model, []).selectExpr(
        *SERIES_KEY, f"{EPS_INCREASES} AS rises", f"{probability} AS probability"
    )


def growth_forest(
    train_df: DataFrame,
    seed: int,
    growth_cap: float = 1.0,
    rows_per_task: int = ROWS_PER_TASK,
) -> RandomForestRegressionModel | None:
    """Fit a random forest for EPS growth, or return None if there are no training rows.

    Growth from near-zero EPS can reach the thousands, so the target is clipped at ``growth_cap``, which may be
    infinite. It is also rounded to a binary fraction, which makes its sums exact and the model independent of task
    completion order.
    """
    train_df = train_df.filter(IS_FITTABLE)
    row_count = train_df.count()
    if not row_count:
        return None
    rounding_step = number(2.0 ** math.floor(math.log2(min(growth_cap, 1))) / 256)
    label_expr = f"rint(greatest({number(-growth_cap)}, least({TARGET}, {number(growth_cap)})) / {rounding_step}) * {rounding_step}"
    forest = RandomForestRegressor(
        numTrees=8,
        maxDepth=6,
        minInstancesPerNode=50,
        featureSubsetStrategy="all",
        seed=seed,
    )
    with cached(
        _to_labelled_features(
            repartition_deterministically(
                train_df, SERIES_KEY, row_count, rows_per_task
            ),
            label_expr,
        )
    ) as labelled:
        return forest.fit(labelled)


def predict_with_forest(
    features: DataFrame, forest: RandomForestRegressionModel | None
) -> DataFrame:
    """Score feature rows with a model from ``growth_forest``, predicting zero growth if ``forest`` is None."""
    scored = (
        forest.transform(_with_feature_vector(features))
        if forest
        else features.selectExpr("*", "0D AS prediction")
    )
    forecast_exprs = (
        "prediction AS predicted_growth",
        f"{next_eps('prediction')} AS forecast_eps",
    )
    return scored.selectExpr(*SERIES_KEY, "current_eps", TARGET, *forecast_exprs)


def compute_capped_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean capped absolute growth error of the forecasts and of the zero-growth baseline."""
    return forecasts.selectExpr(
        "count(*) AS test_rows",
        f"avg(least(abs({TARGET} - predicted_growth), {ERROR_CAP})) AS model_error",
        f"avg(least(abs({TARGET}), {ERROR_CAP})) AS naive_error",
    )


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition and sort by the unique key alone. MLlib seeds sampling per partition, so results are reproducible."""
    return df.repartition(
        max(8, math.ceil(row_count / rows_per_task)), *key_cols
    ).sortWithinPartitions(*key_cols)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*PREDICTORS)))


def _to_labelled_features(df: DataFrame, label_expr: str) -> DataFrame:
    return _with_feature_vector(df).selectExpr("features", f"{label_expr} AS label")
