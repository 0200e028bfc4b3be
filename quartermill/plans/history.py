"""Company and metric version history, restatements and point-in-time views."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators.merging import (
    clean_staged_rows,
    get_latest_quarter_as_of,
    find_restatements,
)
from quartermill.operators.replies import decode_profiles, extract_profiles
from quartermill.operators.runs import (
    build_skewed_symbol_filter,
    build_unchanged_run_spec,
)
from quartermill.schemas import FACT_KEY, METRIC_COLUMNS, INDUSTRY_KEY
from quartermill.sources.inputs import DataFolder
from quartermill.sources.warehouse import Warehouse

# The first day of each calendar quarter from April 2024 to January 2026.
CUTOFFS = tuple(
    date(2024 + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(1, 9)
)


def company_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Write each company's name and industry history to ``company_history`` as SCD Type 2 versions.

    A version runs from its first valid profile until the name or industry changes. Market cap changes daily, so it
    does not trigger a new version.
    """
    responses = DataFolder(spark, data_dir).profile_replies()
    run_spec = build_unchanged_run_spec(["symbol"], "response_id", ["name", "industry"])
    versions = run_spec.runs(
        extract_profiles(decode_profiles(responses, industry_key)),
        build_skewed_symbol_filter(responses),
    ).selectExpr(
        "symbol",
        "version",
        "opening.name",
        "opening.industry",
        "opening.fetched_at AS valid_from",
        "next_start AS valid_to",
        "size AS replies",
    )
    return Warehouse(spark, warehouse_dir).publish("company_history", versions)


def metric_revision_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every version of each period's metrics to ``metric_revisions``, with the interval when it was current.

    Late-arriving rows are ordered by fetch time.
    """
    staged = DataFolder(spark, data_dir).staged()
    run_spec = build_unchanged_run_spec(FACT_KEY, "record_id", METRIC_COLUMNS)
    versions = run_spec.runs(
        clean_staged_rows(staged), build_skewed_symbol_filter(staged)
    ).selectExpr(
        *FACT_KEY,
        "version",
        *(f"opening.{name}" for name in METRIC_COLUMNS),
        "opening.fetched_at AS known_from",
        "next_start AS known_to",
        "size AS sightings",
    )
    return Warehouse(spark, warehouse_dir).publish("metric_revisions", versions)


def ignored_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored metrics that collectors have since restated or backfilled, which insert-only loads ignore.

    Each metric is compared with its latest non-null staged value. Use this to preview what an upsert would correct.
    """
    data = DataFolder(spark, data_dir)
    return find_restatements(data.facts(), data.staged())


def metrics_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS
) -> DataFrame:
    """Return each symbol's latest quarter as of each cutoff, for backtests without look-ahead bias.

    Each cutoff is at midnight UTC and includes only staged rows fetched before it.
    """
    return get_latest_quarter_as_of(DataFolder(spark, data_dir).staged(), cutoffs)
