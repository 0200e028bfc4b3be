"""Exploratory reports on the quarterly series, features and staged data volume."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.profiling import (
    find_heavy_hitters,
    estimate_monthly_redundancy,
    compute_pairwise_correlations,
)
from quartermill.operators.quality import (
    compute_series_coverage,
    compute_imputation_errors,
    find_irregular_intervals,
    count_exclusion_reasons,
)
from quartermill.operators.sectors import (
    compute_feature_quantiles,
    find_growth_leaders,
    compute_quarterly_medians,
    stratified_symbols,
)
from quartermill.plans.features import read_features, read_series
from quartermill.sources.inputs import DataFolder
from quartermill.sources.warehouse import Warehouse


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find irregular intervals between quarters, where momentum is null but the target still spans the gap.

    An interval is ``short`` below 80 days and a ``gap`` above 100. Where ``has_target`` is true, a model trains on a
    growth rate that does not span one quarter.
    """
    return find_irregular_intervals(read_series(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's date range, missing value counts and longest run of consecutive quarters.

    Missing values are counted before imputation. A run is a sequence of rows 80 to 100 days apart; ties for the
    longest run go to the most recent.
    """
    return compute_series_coverage(read_series(spark, data_dir))


def feature_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows by year and reason for exclusion from modelling.

    Each row is counted under the first check it fails, under ``too_few_rows`` if its symbol has no model, or otherwise
    as ``used``.
    """
    return count_exclusion_reasons(read_features(spark, data_dir))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trailing-mean imputation against forward-fill and zero-fill baselines.

    Every known margin and debt ratio that could have been imputed is estimated from the preceding four rows.
    """
    return compute_imputation_errors(read_series(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the target and predictors over all clean rows.

    Outliers are not removed, so a Spearman correlation far above the Pearson one means they mask the relationship.
    """
    return compute_pairwise_correlations(read_features(spark, data_dir))


def sector_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median growth, margin and debt by sector and calendar quarter, with totals for each dimension.

    Medians are exact, and totals are computed from the underlying rows. Totals are labelled ``(all)``, and unknown
    sectors ``(none)``.
    """
    return compute_quarterly_medians(
        read_features(spark, data_dir), DataFolder(spark, data_dir).companies()
    )


def sector_growth_leaders(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` companies by sales growth for each sector and calendar quarter.

    Each symbol is ranked on its latest period in the quarter. Ties are broken by symbol in ascending order.
    """
    return find_growth_leaders(
        read_features(spark, data_dir), DataFolder(spark, data_dir).companies(), places
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the target and predictors by sector to show their heavy tails.

    Counts, minimums and maximums are exact. Each quantile is an observed value with a rank error of at most 0.1% of
    the group size.
    """
    return compute_feature_quantiles(
        read_features(spark, data_dir), DataFolder(spark, data_dir).companies()
    )


def approx_fetch_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly staged row counts with approximate distinct counts of symbols and keys.

    The more the row count exceeds the key count, the more duplicate data the collectors are fetching.
    """
    return estimate_monthly_redundancy(DataFolder(spark, data_dir).staged())


def approx_heavy_symbols(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter symbols that dominate the staging table due to constant polling.

    These are the symbols with at least ``min_share`` of all staged rows, including duplicates.
    """
    return find_heavy_hitters(DataFolder(spark, data_dir).staged(), min_share)


def sample_symbols_by_sector(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Take a reproducible, sector-stratified sample of symbols and write their full histories to ``sampled_metrics``.

    Experiments can run on that table instead of the full one. ``weight`` is the number of symbols that each sampled
    symbol represents.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    facts = data.facts()
    sampled_symbols = warehouse.publish(
        "sampled_symbols", stratified_symbols(facts, data.companies(), one_in, seed)
    )
    warehouse.publish(
        "sampled_metrics",
        facts.join(sampled_symbols, "symbol", "left_semi").select(*facts.columns),
    )
    return sampled_symbols
