"""Cross-symbol models and peer groups, so that symbols with short histories can benefit from their peers' data.

Models use the same train/test split as the per-symbol models, so their errors are comparable. Training rows whose
growth has overflowed are excluded from the fit and listed in ``unfittable_rows``; every test row is still scored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators import shared_models as models
from quartermill.operators.keys import last_per_key
from quartermill.operators.nearest_peers import find_nearest_peers
from quartermill.operators.peers import (
    compute_cluster_centres,
    cluster_points,
    build_peer_vectors,
)
from quartermill.operators.robust_models import fit_robust_models
from quartermill.operators.sectors import with_sector
from quartermill.operators.symbol_models import (
    IS_SCORABLE,
    coefficients,
    fitted,
    collect_histories,
)
from quartermill.operators.training import (
    get_test_rows,
    build_train_test_split,
    get_train_rows,
    with_split,
)
from quartermill.plans.features import read_features
from quartermill.sources.inputs import DataFolder
from quartermill.sources.scratch import materialize
from quartermill.sources.warehouse import Warehouse

_MODEL_TABLES = ("symbol_models", "sector_models", "pooled_model")


def pooled_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit one regression on all symbols' training quarters, save it as ``pooled_model``, and evaluate it."""
    return _fit_and_test(
        _read_split(spark, data_dir),
        [],
        Warehouse(spark, warehouse_dir),
        "pooled_model",
    )


def sector_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit one regression per sector, save them as ``sector_models``, and evaluate them."""
    return _fit_and_test(
        _read_split_with_sector(spark, data_dir),
        ["sector"],
        Warehouse(spark, warehouse_dir),
        "sector_models",
    )


def score_latest_quarters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each symbol's next quarter with its stored model, falling back to the sector and then the pooled model.

    The fallback covers symbols with too little history for a per-symbol model. Only models missing from the warehouse
    are fitted. The result is written to ``latest_scores``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    companies = DataFolder(spark, data_dir).companies()
    symbol_table, sector_table, pooled_table = tables = [
        warehouse.table(name) for name in _MODEL_TABLES
    ]
    features = read_features(spark, data_dir)
    if not all(table.exists() for table in tables):
        features = materialize(with_split(features), "features")
        train_df = get_train_rows(features)
        warehouse.publish("unfittable_rows", models.unfittable_rows(train_df))
        models_by_table = {
            symbol_table: coefficients(fitted(collect_histories(features))),
            sector_table: models.fit_linear_models(
                with_sector(train_df, companies), ["sector"]
            ),
            pooled_table: models.fit_linear_models(train_df, []),
        }
        for table, model_df in models_by_table.items():
            if not table.exists():
                table.replace(model_df)
    latest_df = with_sector(
        last_per_key(features, ["symbol"], ["period"]).filter(IS_SCORABLE), companies
    )
    return warehouse.publish(
        "latest_scores",
        models.score_with_fallback(latest_df, *(table.read() for table in tables)),
    )


def robust_sector_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a Huber regression per sector, which is robust to the growth outliers that follow near-zero earnings."""
    return fit_robust_models(
        _materialize_and_report_unfittable(
            get_train_rows(_read_split_with_sector(spark, data_dir)),
            Warehouse(spark, warehouse_dir),
        )
    )


def growth_direction_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_steps: int = 500,
) -> DataFrame:
    """Fit and save the logistic ``direction_model``, and predict the probability that earnings rise per test quarter.

    The job fails without saving a model if the fit does not converge within ``max_steps``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    split_df = _materialize_and_report_unfittable(
        _read_split(spark, data_dir), warehouse
    )
    model_df = warehouse.publish(
        "direction_model", models.direction_model(get_train_rows(split_df), max_steps)
    )
    return models.predict_increase_probabilities(get_test_rows(split_df), model_df)


def nonlinear_growth_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    seed: int = 42,
    growth_cap: float = 1.0,
    rows_per_task: int = models.ROWS_PER_TASK,
) -> DataFrame:
    """Forecast the test quarters with one random forest, for cases where linear models do not beat the baseline.

    The model is saved as ``growth_forest``, and model and baseline errors are written to ``growth_forest_errors``.
    The training target is clipped to +/- ``growth_cap``. The fit is deterministic for a given seed and ``rows_per_task``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    split_df = _materialize_and_report_unfittable(
        _read_split(spark, data_dir), warehouse
    )
    forest = models.growth_forest(
        get_train_rows(split_df), seed, growth_cap, rows_per_task
    )
    if forest:
        warehouse.save_model("growth_forest", forest)
    forecasts = warehouse.publish(
        "growth_forest_forecasts",
        models.predict_with_forest(get_test_rows(split_df), forest),
    )
    warehouse.publish("growth_forest_errors", models.compute_capped_errors(forecasts))
    return forecasts


def peer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clusters: int = 8,
    seed: int = 42,
    rows_per_task: int = models.ROWS_PER_TASK,
) -> DataFrame:
    """Cluster symbols by fundamentals with k-means, and write ``peer_clusters`` and ``peer_cluster_centres``."""
    warehouse = Warehouse(spark, warehouse_dir)
    peer_vectors = build_peer_vectors(read_features(spark, data_dir))
    assignments = warehouse.publish(
        "peer_clusters", cluster_points(peer_vectors, clusters, seed, rows_per_task)
    )
    warehouse.publish("peer_cluster_centres", compute_cluster_centres(assignments))
    return assignments


def approx_nearest_peers(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find each modelled symbol's nearest peers by fundamentals, as comparables for its forecast."""
    return find_nearest_peers(build_peer_vectors(read_features(spark, data_dir)), peers)


def _read_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_train_test_split(read_features(spark, data_dir))


def _read_split_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_sector(
        _read_split(spark, data_dir), DataFolder(spark, data_dir).companies()
    )


def _materialize_and_report_unfittable(
    split_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Materialize the split for a multi-pass fit, and publish the training rows that the fit will exclude."""
    split_df = materialize(split_df, "split-rows")
    warehouse.publish(
        "unfittable_rows", models.unfittable_rows(get_train_rows(split_df))
    )
    return split_df


def _fit_and_test(
    split_df: DataFrame, group_key: Sequence[str], warehouse: Warehouse, table_name: str
) -> DataFrame:
    split_df = _materialize_and_report_unfittable(split_df, warehouse)
    model_df = warehouse.publish(
        table_name, models.fit_linear_models(get_train_rows(split_df), group_key)
    )
    return models.with_holdout_errors(model_df, get_test_rows(split_df), group_key)
