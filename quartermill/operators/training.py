"""Select the feature rows eligible for modelling and split them chronologically into train and test sets."""

from pyspark.sql import DataFrame

from quartermill.functions.expressions import (
    all_not_null,
    to_column_map,
    to_aliased_columns,
)
from quartermill.functions.numbers import z_score
from quartermill.operators.features import EXPANDING_WINDOW, FULL_SERIES_WINDOW
from quartermill.schemas import FEATURE_VALUES, PREDICTORS, SERIES_KEY, TARGET

# Minimum number of clean rows required to train a model for a symbol.
MIN_CLEAN_ROWS = 10

# A feature row is clean if it contains no nulls.
IS_CLEAN = all_not_null(FEATURE_VALUES)


def train_size_expr(row_count: str) -> str:
    """Return a SQL expression for a symbol's training set size: the earliest 80% of its rows, rounded down."""
    return f"int({row_count} * 4 DIV 5)"


def with_split(features: DataFrame) -> DataFrame:
    """Add each row's ``position`` among its symbol's clean rows and its ``split`` (train, test, or null if unused)."""
    split_expr = f"""CASE WHEN NOT {IS_CLEAN} OR clean_rows < {MIN_CLEAN_ROWS} THEN NULL
                     WHEN position <= {train_size_expr("clean_rows")} THEN 'train'
                     ELSE 'test' END"""
    return features.selectExpr(
        "*",
        f"int(sum(int({IS_CLEAN})) OVER ({EXPANDING_WINDOW})) AS position",
        f"sum(int({IS_CLEAN})) OVER ({FULL_SERIES_WINDOW}) AS clean_rows",
    ).selectExpr(*SERIES_KEY, "position", f"{split_expr} AS split", *FEATURE_VALUES)


def build_train_test_split(features: DataFrame) -> DataFrame:
    """Return the clean rows labelled by ``with_split``, excluding symbols with too few of them."""
    return with_split(features.filter(IS_CLEAN)).filter("split IS NOT NULL")


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'train'")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("split = 'test'")


def compute_model_readiness(features: DataFrame) -> DataFrame:
    """Count total and clean feature rows per symbol, and flag symbols with enough clean rows to train a model."""
    return (
        features.groupBy("symbol")
        .agg(
            *to_aliased_columns(
                total_rows="count(*)", clean_rows=f"count_if({IS_CLEAN})"
            )
        )
        .withColumns(to_column_map(is_modelled=f"clean_rows >= {MIN_CLEAN_ROWS}"))
    )


def compute_scaling_statistics(split_df: DataFrame) -> DataFrame:
    """Compute each predictor's mean and population standard deviation per symbol over the training rows."""
    means = {f"mean_{name}": f"avg({name})" for name in PREDICTORS}
    stddevs = {f"deviation_{name}": f"stddev_pop({name})" for name in PREDICTORS}
    return (
        get_train_rows(split_df)
        .groupBy("symbol")
        .agg(*to_aliased_columns(**means, **stddevs))
    )


def standardize_predictors(split_df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Replace the predictors with z-scores, using the per-symbol output of ``compute_scaling_statistics``."""
    z_scores = (
        f"{z_score(name, f'mean_{name}', f'deviation_{name}')} AS z_{name}"
        for name in PREDICTORS
    )
    return split_df.join(statistics, "symbol").selectExpr(
        *SERIES_KEY, "split", *z_scores, TARGET
    )
