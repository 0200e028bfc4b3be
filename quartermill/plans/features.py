"""Jobs that build the feature views and the queries and tables derived from them.

A symbol's series is its quarterly fact rows in period order, deduplicated by keeping the first-loaded row per period.
"""

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.expressions import all_not_null, comma_separated
from quartermill.operators import training
from quartermill.operators.features import (
    feature_changes,
    select_feature_columns,
    build_feature_rows,
    impute_missing_ratios,
    compute_moving_averages,
    quarterly_series,
    with_growth,
)
from quartermill.operators.keys import symbol_filter
from quartermill.plans.loads import append_staged_metrics
from quartermill.schemas import (
    FEATURE_VALUES,
    FEATURES_SCHEMA,
    METRIC_COLUMNS,
    QUARTERLY,
    SERIES_KEY,
    TARGET,
)
from quartermill.sources.inputs import DataFolder
from quartermill.sources.scratch import cached, materialize
from quartermill.sources.tables import KeyedTable
from quartermill.sources.warehouse import Warehouse

PREPROCESSED_VIEW = "v_preprocessed_data"
FEATURE_VIEW = "v_model_features"

DEFAULT_SYMBOL = "QOVRA.XA"


def publish_views(facts: DataFrame) -> DataFrame:
    """Create or replace the preprocessed and feature temp views over a fact table, and return the feature view."""
    spark = facts.sparkSession
    impute_missing_ratios(quarterly_series(facts)).selectExpr(
        *SERIES_KEY, *METRIC_COLUMNS
    ).createOrReplaceTempView(PREPROCESSED_VIEW)
    select_feature_columns(
        with_growth(spark.table(PREPROCESSED_VIEW))
    ).createOrReplaceTempView(FEATURE_VIEW)
    return spark.table(FEATURE_VIEW)


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_series(DataFolder(spark, data_dir).facts())


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_rows(read_series(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views ``v_preprocessed_data`` and ``v_model_features``, and return the features of every quarter.

    Earnings levels trend, so models predict growth instead: the target is the growth of earnings to the next row. The
    predictors are sales growth over a year, earnings growth over a quarter, and the imputed margin and debt ratio. A
    growth feature is null where a gap in the series would stretch it over another span of time.
    """
    return publish_views(DataFolder(spark, data_dir).facts())


def preprocessed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quarterly margin and debt ratios from the preceding four rows, and flag the imputed values."""
    return impute_missing_ratios(read_series(spark, data_dir))


def trailing_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of all four metrics over the current and four preceding quarters, with no look-ahead."""
    return compute_moving_averages(read_series(spark, data_dir))


def preview_latest_features(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Rebuild both views and return the latest rows with year-over-year growth as a sanity check.

    When run from the command line, a failure is reported with its cause and the process exits with status 1.
    """
    features = model_features(spark, data_dir).filter("sales_growth_yoy IS NOT NULL")
    preview = features.selectExpr(
        *SERIES_KEY, TARGET, "sales_growth_yoy", "eps_momentum_qoq"
    )
    return preview.orderBy(["period", "symbol"], ascending=[False, True]).limit(rows)


def symbol_features(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return one symbol's feature history, oldest first.

    The symbol is a bound parameter, and its predicate is pushed down through the view's windows to the scan.
    """
    model_features(spark, data_dir)
    query = f"""
        SELECT row_number() OVER (PARTITION BY symbol ORDER BY period) AS position, period, {comma_separated(*FEATURE_VALUES)}
        FROM {FEATURE_VIEW}
        WHERE symbol = :symbol
        ORDER BY period
    """
    return spark.sql(query, args={"symbol": symbol})


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null target and growth features, oldest first; the ratios may still be null."""
    has_growth_values = all_not_null([TARGET, "sales_growth_yoy", "eps_momentum_qoq"])
    return (
        read_features(spark, data_dir)
        .filter(has_growth_values)
        .orderBy("period", "symbol")
    )


def clean_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with no nulls, which are the only rows the models use."""
    return read_features(spark, data_dir).filter(training.IS_CLEAN)


def latest_clean_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the latest ``rows`` clean quarters per symbol, with ``recency`` 1 for the most recent."""
    recency_expr = (
        "row_number() OVER (PARTITION BY symbol ORDER BY period DESC) AS recency"
    )
    ranked = clean_feature_rows(spark, data_dir).selectExpr(
        *SERIES_KEY, recency_expr, *FEATURE_VALUES
    )
    return ranked.filter(f"recency <= {rows:d}")


def model_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's total and clean row counts, and whether it has the ten clean rows a model requires."""
    return training.compute_model_readiness(read_features(spark, data_dir))


def temporal_split(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each symbol's earliest 80% of clean rows to ``train_set`` and the rest to ``test_set``; return both.

    The split is chronological to avoid look-ahead bias. Symbols with too few rows are written to ``symbols_left_out``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with cached(training.with_split(read_features(spark, data_dir))) as split_df:
        warehouse.publish(
            "symbols_left_out",
            training.compute_model_readiness(split_df)
            .filter("NOT is_modelled")
            .drop("is_modelled"),
        )
        train_df = warehouse.publish("train_set", training.get_train_rows(split_df))
        return train_df.union(
            warehouse.publish("test_set", training.get_test_rows(split_df))
        )


def standardized_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Standardize each symbol's predictors using training set statistics, which are saved to ``feature_scaling``."""
    split_df = materialize(
        training.build_train_test_split(read_features(spark, data_dir)), "split-rows"
    )
    statistics = Warehouse(spark, warehouse_dir).publish(
        "feature_scaling", training.compute_scaling_statistics(split_df)
    )
    return training.standardize_predictors(split_df, statistics)


def refresh_changed_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the staged rows, incrementally refresh the ``features`` table, and return the added or changed rows.

    A new quarter populates the previous row's target, and a late-arriving one also updates the following four rows.
    Only symbols with new fact rows are recomputed, unless there are too many of them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    facts = warehouse.adopt("financial_metrics", DataFolder(spark, data_dir))
    feature_table = stored_features(warehouse)
    watermark = warehouse.bookmark("features")
    if not feature_table.exists():
        feature_table.upsert(build_feature_rows(quarterly_series(facts.read())))
        watermark.advance(facts.last_commit())
    append_staged_metrics(spark, data_dir, warehouse.path)

    # Features can only have changed for symbols in commits after the watermark, regardless of which job wrote them.
    new_facts = facts.read(after_commit=watermark.position() or 0).filter(
        f"period_type = '{QUARTERLY}'"
    )
    filter_affected = symbol_filter(new_facts)
    before = feature_table.read(filter_affected)
    after = build_feature_rows(quarterly_series(filter_affected(facts.read())))
    changes = warehouse.publish("feature_changes", feature_changes(before, after))
    feature_table.upsert(changes.drop("change"))
    watermark.advance(facts.last_commit())
    return changes


def stored_features(warehouse: Warehouse) -> KeyedTable:
    """Return the feature table maintained by ``refresh_changed_features``."""
    return warehouse.keyed_table("features", FEATURES_SCHEMA, SERIES_KEY)
