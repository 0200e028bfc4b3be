"""Incrementally update features and forecasts from the staging stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.expressions import to_aliased_columns
from quartermill.functions.regression import predict
from quartermill.operators.features import (
    PERIOD_WINDOW,
    LOOKBACK,
    select_feature_columns,
    build_feature_rows,
    impute_missing_ratios,
    quarterly_series,
    with_growth,
)
from quartermill.operators.keys import first_per_key, symbol_filter
from quartermill.operators.merging import clean_staged_rows, filter_earliest_candidates
from quartermill.operators.shared_models import with_model
from quartermill.operators.symbol_models import IS_SCORABLE, next_eps
from quartermill.plans.forecasts import fit_symbol_models
from quartermill.schemas import (
    FEATURES_SCHEMA,
    METRIC_FIELDS,
    METRIC_COLUMNS,
    QUARTERLY,
    SERIES_KEY,
)
from quartermill.sources.inputs import DataFolder
from quartermill.sources.tables import KeyedTable, MergedTable
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming.arrivals import TriggerConfig, open_stream, run_stream

# Sentinel record id for stored quarters, so that no staged row can sort before them.
_STORED_RECORD_ID = -(2**63)


class IncrementalSeries:
    """The stored quarterly series, extended with the first staged row for each missing quarter."""

    def __init__(self, warehouse: Warehouse, name: str, facts_df: DataFrame):
        log = warehouse.table(
            name, f"symbol string, period date, {METRIC_FIELDS}, record_id bigint"
        )
        self.table = MergedTable(
            log, lambda df: first_per_key(df, SERIES_KEY, ["record_id"])
        )
        self.revised_until = warehouse.bookmark(name)
        if not self.table.exists():
            self.table.merge(
                quarterly_series(facts_df).selectExpr(
                    "*", f"{_STORED_RECORD_ID} AS record_id"
                )
            )

    def extend(
        self, staged_df: DataFrame, on_update: Callable[[DataFrame], None]
    ) -> None:
        """Merge staged rows with a new quarter or a lower record id, and pass affected feature rows to ``on_update``.

        The high watermark advances only afterwards, so a batch replayed after an interruption still updates those rows.
        """
        quarters_df = (
            clean_staged_rows(staged_df)
            .filter(f"period_type = '{QUARTERLY}'")
            .select(*SERIES_KEY, *METRIC_COLUMNS, "record_id")
        )
        log = self.table.log
        existing_df = log.read().transform(symbol_filter(quarters_df))
        self.table.merge(
            filter_earliest_candidates(
                quarters_df, existing_df, SERIES_KEY, "record_id"
            )
        )
        new_df = log.read(after_commit=self.revised_until.position() or 0).filter(
            f"record_id > {_STORED_RECORD_ID}"
        )
        on_update(
            _compute_affected_features(
                log.read().transform(symbol_filter(new_df)), new_df
            )
        )
        self.table.fold()
        self.revised_until.advance(log.last_commit())


def streamed_features(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``stream_features``."""
    return warehouse.keyed_table("streamed_features", FEATURES_SCHEMA, SERIES_KEY)


def streamed_forecasts(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``stream_score_forecasts``."""
    value_fields = "current_eps double, predicted_growth double, forecast_eps double, actual_eps double, residual double"
    return warehouse.keyed_table(
        "streamed_forecasts", f"symbol string, period date, {value_fields}", SERIES_KEY
    )


def stream_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update ``streamed_features`` as staged rows arrive, recomputing the rows affected by each new or late quarter."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    series = IncrementalSeries(warehouse, "feature_series", data.facts())
    table = streamed_features(warehouse)
    if not table.exists():
        table.upsert(build_feature_rows(series.table.log.read()))

    def upsert_features(affected_df: DataFrame) -> None:
        table.upsert(select_feature_columns(affected_df))

    stream_df = open_stream(data, "staged_metrics", warehouse, pace)
    run_stream(
        stream_df,
        lambda staged_df: series.extend(staged_df, upsert_features),
        warehouse,
        "features",
        pace,
    )
    return table.read()


def stream_score_forecasts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming quarters with the stored models, and backfill each residual when the next quarter arrives.

    Models are fitted only if the warehouse has none. Forecasts are upserted into ``streamed_forecasts``, and a
    forecast is deleted if a late quarter invalidates its features.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("symbol_models").exists():
        fit_symbol_models(spark, data_dir, warehouse.path)
    models_df = warehouse.table("symbol_models").read()
    series = IncrementalSeries(warehouse, "forecast_series", data.facts())
    table = streamed_forecasts(warehouse)

    def upsert_forecasts(affected_df: DataFrame) -> None:
        forecasts_df = (
            with_model(affected_df.filter("is_streamed"), models_df, ["symbol"])
            .filter("model IS NOT NULL")
            .selectExpr(
                "*", f"if({IS_SCORABLE}, {predict('model')}, NULL) AS predicted_growth"
            )
            .selectExpr(
                *SERIES_KEY,
                "current_eps",
                "predicted_growth",
                f"{next_eps('predicted_growth')} AS forecast_eps",
                "next_eps AS actual_eps",
            )
            .selectExpr("*", "actual_eps - forecast_eps AS residual")
        )
        table.upsert(forecasts_df, withdraw_if="predicted_growth IS NULL")

    stream_df = open_stream(data, "staged_metrics", warehouse, pace)
    run_stream(
        stream_df,
        lambda staged_df: series.extend(staged_df, upsert_forecasts),
        warehouse,
        "score_forecasts",
        pace,
    )
    return table.read()


def _compute_affected_features(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute features for each new row, the preceding row (whose target changes) and the four following rows."""
    aggregations = to_aliased_columns(
        **{name: f"min_by({name}, record_id)" for name in METRIC_COLUMNS},
        is_streamed=f"min(record_id) <> {_STORED_RECORD_ID}",
        is_arrival="min(record_id) <=> min(arrived_id)",
    )
    # Each commit has at most one row per symbol and date, so one shuffle by symbol covers all downstream steps.
    series_df = (
        existing_df.unionByName(
            new_df.selectExpr(*SERIES_KEY, "record_id AS arrived_id"),
            allowMissingColumns=True,
        )
        .repartition("symbol")
        .groupBy(*SERIES_KEY)
        .agg(*aggregations)
    )
    dependency_window = (
        f"{PERIOD_WINDOW} ROWS BETWEEN {LOOKBACK} PRECEDING AND 1 FOLLOWING"
    )
    flagged_df = with_growth(impute_missing_ratios(series_df)).selectExpr(
        "*", f"max(is_arrival) OVER ({dependency_window}) AS is_affected"
    )
    return flagged_df.filter("is_affected")
