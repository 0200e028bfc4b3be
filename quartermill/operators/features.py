"""Quarterly series and the model features derived from them.

``quarterly_series`` deduplicates by symbol and date before any window function runs. Each window partition is therefore
bounded by the number of calendar days, regardless of how many rows a symbol has in the table, and all downstream
per-symbol steps reuse the same partitioning.
"""

from pyspark.sql import DataFrame

from quartermill.functions.dates import QUARTER_DAYS, YEAR_DAYS, is_days_in_range
from quartermill.functions.expressions import any_of, comma_separated
from quartermill.functions.numbers import EPSILON, finite, growth_rate
from quartermill.operators.keys import first_per_key
from quartermill.schemas import (
    FEATURE_VALUES,
    METRIC_COLUMNS,
    QUARTERLY,
    SERIES_KEY,
    TARGET,
)

# Number of rows to look back for the trailing mean and the year-over-year comparison.
LOOKBACK = 4

# Maps each imputed metric to the flag column that marks its imputed rows.
IMPUTATION_FLAGS = {
    "net_margin": "margin_imputed",
    "total_debt_to_equity": "debt_imputed",
}

# Window specs over a symbol's series. They share a single sort.
PERIOD_WINDOW = "PARTITION BY symbol ORDER BY period"
LOOKBACK_WINDOW = f"{PERIOD_WINDOW} ROWS BETWEEN {LOOKBACK} PRECEDING AND 1 PRECEDING"
EXPANDING_WINDOW = f"{PERIOD_WINDOW} ROWS UNBOUNDED PRECEDING"
FULL_SERIES_WINDOW = (
    f"{PERIOD_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def quarterly_series(facts: DataFrame) -> DataFrame:
    """Return the first-loaded quarterly row for each symbol and period, replacing non-finite metrics with null."""
    quarters = first_per_key(
        facts.filter(f"period_type = '{QUARTERLY}'"), SERIES_KEY, ["id"]
    )
    return quarters.selectExpr(
        *SERIES_KEY, *(f"{finite(name)} AS {name}" for name in METRIC_COLUMNS)
    )


def impute_missing_ratios(series: DataFrame) -> DataFrame:
    """Impute missing ratios with the mean of the stored values in the previous four rows, and flag the imputed rows.

    Only past rows are used, to avoid leaking future quarters into a feature. Imputed values never feed into others.
    """
    means = (
        f"avg({name}) OVER ({LOOKBACK_WINDOW}) AS mean_{name}"
        for name in IMPUTATION_FLAGS
    )
    imputed = {
        name: f"coalesce({name}, mean_{name}) AS {name}" for name in IMPUTATION_FLAGS
    }
    flags = (
        f"{name} IS NULL AND mean_{name} IS NOT NULL AS {flag}"
        for name, flag in IMPUTATION_FLAGS.items()
    )
    return series.selectExpr("*", *means).selectExpr(
        *(imputed.get(name, name) for name in series.columns), *flags
    )


def with_lagged_values(
    df: DataFrame, qoq_col: str, yoy_col: str, window: str = PERIOD_WINDOW
) -> DataFrame:
    """Add ``quarter_ago`` (``qoq_col`` lagged by one row) and ``year_ago`` (``yoy_col`` lagged by four rows).

    Each is null unless the lagged row is about a quarter or a year earlier. There is no fallback for missing quarters.
    """
    return df.selectExpr(
        "*",
        f"lag({qoq_col}) OVER ({window}) AS near_value",
        f"lag({yoy_col}, {LOOKBACK}) OVER ({window}) AS far_value",
        f"datediff(period, lag(period) OVER ({window})) AS near_days",
        f"datediff(period, lag(period, {LOOKBACK}) OVER ({window})) AS far_days",
    ).selectExpr(
        *df.columns,
        f"if({is_days_in_range('near_days', QUARTER_DAYS)}, near_value, NULL) AS quarter_ago",
        f"if({is_days_in_range('far_days', YEAR_DAYS)}, far_value, NULL) AS year_ago",
    )


def with_growth(imputed_series: DataFrame) -> DataFrame:
    """Add the two growth features (null across date gaps) and the target, which uses the next row regardless of gaps."""
    df = imputed_series.selectExpr("*", f"lead(eps) OVER ({PERIOD_WINDOW}) AS next_eps")
    return with_lagged_values(df, "eps", "sales_per_share").selectExpr(
        *df.columns,
        "eps AS current_eps",
        f"{growth_rate('eps', 'next_eps')} AS {TARGET}",
        f"{growth_rate('year_ago', 'sales_per_share')} AS sales_growth_yoy",
        f"{growth_rate('quarter_ago', 'eps')} AS eps_momentum_qoq",
    )


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Select the feature table's columns from the output of ``with_growth``."""
    return df.selectExpr(*SERIES_KEY, *FEATURE_VALUES)


def build_feature_rows(series: DataFrame) -> DataFrame:
    """Build one row of model features for each row of ``quarterly_series``."""
    return select_feature_columns(with_growth(impute_missing_ratios(series)))


def compute_moving_averages(series: DataFrame) -> DataFrame:
    """Compute the moving average of each stored metric over the current row and the four preceding rows."""
    window = f"{PERIOD_WINDOW} ROWS {LOOKBACK} PRECEDING"
    return series.selectExpr(
        *SERIES_KEY,
        f"int(count(*) OVER ({window})) AS frame_rows",
        *(f"avg({name}) OVER ({window}) AS avg_{name}" for name in METRIC_COLUMNS),
    )


def compute_metric_growth(metric_points: DataFrame) -> DataFrame:
    """Compute QoQ and YoY growth for every metric (null across date gaps). Expects one response per symbol."""
    window = "PARTITION BY symbol, metric ORDER BY period, position"
    # Points with a null period sort first, so they are flagged as duplicates and dropped too.
    flagged = metric_points.selectExpr(
        "*", f"period <=> lag(period) OVER ({window}) AS is_repeat"
    )
    return with_lagged_values(
        flagged.filter("NOT is_repeat"), "v", "v", window
    ).selectExpr(
        "symbol",
        "metric",
        "period",
        "v",
        f"{growth_rate('quarter_ago', 'v')} AS growth_qoq",
        f"{growth_rate('year_ago', 'v')} AS growth_yoy",
    )


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of ``after`` that are missing from ``before`` (``added``) or differ from it (``changed``)."""
    has_changed = any_of(
        f"isnull({name}) <> isnull(old.{name}) OR abs({name} - old.{name}) > {EPSILON}"
        for name in FEATURE_VALUES
    )
    old_rows = before.selectExpr(
        *SERIES_KEY, f"struct({comma_separated(*FEATURE_VALUES)}) AS old"
    )
    return (
        after.join(old_rows, list(SERIES_KEY), "left")
        .filter(f"old IS NULL OR {has_changed}")
        .selectExpr(
            *SERIES_KEY,
            "if(old IS NULL, 'added', 'changed') AS change",
            *FEATURE_VALUES,
        )
    )
