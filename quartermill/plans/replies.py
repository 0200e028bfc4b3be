"""Inspect and validate raw API responses before loading.

A profile response is valid if its status is 200 and its body is a JSON object with the key ``name``. A metric response
is valid if its status is 200 and ``series.quarterly`` in its body is an object containing only arrays. Duplicate
responses are counted once.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from quartermill.operators import replies
from quartermill.operators.features import compute_metric_growth
from quartermill.schemas import (
    INVALID_PERIODS_SCHEMA,
    INDUSTRY_KEY,
    MARKET_CAP_KEY,
    NAME_KEY,
    OK,
    REJECTED_RESPONSES_SCHEMA,
    RESPONSE_TABLES,
)
from quartermill.sources.inputs import DataFolder, repartition_small_scan
from quartermill.sources.tables import Table
from quartermill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def parse_company_profiles(
    spark: SparkSession, data_dir: str, industry_key: str = INDUSTRY_KEY
) -> DataFrame:
    """Extract company attributes from each valid profile response, using the same parsing as the loads."""
    responses = replies.deduplicate_responses(
        DataFolder(spark, data_dir).profile_replies()
    )
    return replies.extract_profiles(replies.decode_profiles(responses, industry_key))


def audit_profile_fields(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    industry_key: str = INDUSTRY_KEY,
) -> DataFrame:
    """Write the profile feed's fields and value types to ``profile_fields``, flagging the fields that loads read.

    Logs a warning if such a field is missing from all responses: a misnamed industry key would leave every sector empty.
    """
    loaded_fields = (NAME_KEY, industry_key, MARKET_CAP_KEY)
    type_counts = replies.count_field_types(
        DataFolder(spark, data_dir).profile_replies(), loaded_fields
    )
    fields = Warehouse(spark, warehouse_dir).publish("profile_fields", type_counts)
    for missing in fields.filter("is_loaded AND first_seen_at IS NULL").collect():
        logger.warning(
            "loads read the profile field %r, which no reply has", missing.field
        )
    return fields


def list_metric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the provider's quarterly metrics with response and symbol counts, flagging those that are loaded.

    Use this to choose additional metrics or to detect that the provider has renamed one.
    """
    return replies.count_metric_keys(
        replies.decode_outlines(_read_metric_responses(spark, data_dir))
    )


def flatten_metric_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all quarterly values from valid responses to the long-format table ``metric_points``.

    Includes data that the loads drop: other metrics, duplicate periods and periods that are not valid dates.
    """
    successful_responses = replies.deduplicate_responses(
        DataFolder(spark, data_dir).metric_replies().filter(f"status = {OK}")
    )
    return Warehouse(spark, warehouse_dir).publish(
        "metric_points",
        replies.explode_metric_points(replies.decode_points(successful_responses)),
    )


def pivot_quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each valid response into candidate fact rows, one per date in its EPS array."""
    decoded = replies.filter_valid_responses(
        replies.decode_offers(_read_metric_responses(spark, data_dir))
    )
    return replies.extract_candidates(replies.deduplicate_responses(decoded))


def periods_without_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarters that have sales, margin or debt values but are dropped by loads because EPS is never reported."""
    return replies.find_periods_without_eps(
        replies.decode_points(_read_metric_responses(spark, data_dir), dates_only=True)
    )


def growth_for_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QoQ and YoY growth for every metric in each symbol's latest valid response, checking for period gaps."""
    return compute_metric_growth(
        replies.explode_metric_points(
            replies.get_latest_valid_responses(
                DataFolder(spark, data_dir).metric_replies()
            )
        )
    )


def reject_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses in ``rejected_replies`` with reason and body, and return them without the body."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.quarantine_lines(data.unreadable_lines(*RESPONSE_TABLES.values()))
    decoded_profiles = replies.decode_profiles(data.profile_replies())
    decoded_metrics = replies.decode_outlines(_read_metric_responses(spark, data_dir))
    rejected_responses = replies.get_rejected_responses(
        decoded_profiles, "profile"
    ).union(replies.get_rejected_responses(decoded_metrics, "metric"))
    return quarantine_responses(warehouse, rejected_responses).read().drop("body")


def quarantine_bad_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine EPS entries whose period is not a valid date in ``bad_periods`` with the reason, and return them."""
    invalid_periods = replies.bad_periods(
        replies.decode_offers(_read_metric_responses(spark, data_dir))
    )
    return quarantine_periods(Warehouse(spark, warehouse_dir), invalid_periods).read()


def quarantine_responses(warehouse: Warehouse, rejected_responses: DataFrame) -> Table:
    """Append rejected responses that are not already in the quarantine table."""
    table = warehouse.table("rejected_replies", REJECTED_RESPONSES_SCHEMA)
    table.append_absent(rejected_responses, ["source", "response_id"])
    return table


def quarantine_periods(warehouse: Warehouse, invalid_periods: DataFrame) -> Table:
    """Append invalid periods that are not already in the quarantine table."""
    table = warehouse.table("bad_periods", INVALID_PERIODS_SCHEMA)
    table.append_absent(invalid_periods, ["response_id", "position"])
    return table


def _read_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DataFolder(spark, data_dir).metric_replies())
