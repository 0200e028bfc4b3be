"""Parse raw API responses into profiles, metric points, candidate fact rows and rejected records.

Each ``decode_`` function adds a ``reason``, which is null for valid responses, and keeps the ``body`` only for invalid
ones. A response may be ingested more than once; rows with the same ``response_id`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quartermill.functions.dates import parse_period, period_error_reason
from quartermill.functions.expressions import (
    array_of,
    to_column_map,
    is_in,
    let,
    to_aliased_columns,
    struct_of,
    text,
)
from quartermill.functions.numbers import finite, nullify_non_finite_metrics
from quartermill.functions.payloads import (
    allow_duplicate_keys,
    parse_profile,
    parse_series,
    parse_series_keys,
    top_level_fields,
    json_type,
)
from quartermill.functions.points import split_dated_and_undated
from quartermill.operators.keys import last_per_key
from quartermill.operators.merging import RESPONSE_ORDER
from quartermill.schemas import (
    METRIC_COLUMNS,
    INDUSTRY_KEY,
    METRIC_KEYS,
    OK,
    QUARTERLY,
    RATE_LIMITED,
    SERIES_KEY,
)
from quartermill.sources.scratch import materialize

ENVELOPE_COLUMNS = ("response_id", "symbol", "fetched_at")

_SUCCESS_BODY = f"if(status = {OK}, body, NULL)"
_EPS_KEY = METRIC_KEYS["eps"]


def deduplicate_responses(replies: DataFrame) -> DataFrame:
    return replies.dropDuplicates(["response_id"])


def build_call_log(
    profile_responses: DataFrame, metric_responses: DataFrame
) -> DataFrame:
    """Union profile and metric responses without their bodies, tagged by ``source``."""
    return profile_responses.selectExpr(
        "'profile' AS source", *ENVELOPE_COLUMNS, "status"
    ).union(
        metric_responses.selectExpr("'metric' AS source", *ENVELOPE_COLUMNS, "status")
    )


def decode_profiles(replies: DataFrame, industry_key: str = INDUSTRY_KEY) -> DataFrame:
    """Add ``name``, ``industry`` and ``market_cap`` to profile responses."""
    return _decode(replies, parse_profile(_SUCCESS_BODY, industry_key))


def decode_outlines(replies: DataFrame) -> DataFrame:
    """Add ``metrics``, the quarterly metric keys, to metric responses."""
    return _decode(replies, parse_series_keys(_SUCCESS_BODY, QUARTERLY))


def decode_points(replies: DataFrame, dates_only: bool = False) -> DataFrame:
    """Add the quarterly ``metrics`` map to metric responses. ``dates_only`` is cheaper if non-date periods are unused."""
    return _decode(
        replies,
        parse_series(_SUCCESS_BODY, QUARTERLY, _EPS_KEY if dates_only else None),
    )


def decode_offers(replies: DataFrame, period_type: str = QUARTERLY) -> DataFrame:
    """Prepare metric responses for loading by adding candidate rows (``offers``) and ``undated`` EPS points."""
    document_expr = parse_series(_SUCCESS_BODY, period_type, _EPS_KEY)
    result_struct = struct_of(
        problem="document.problem", earnings=split_dated_and_undated("document.metrics")
    )
    return _decode(replies, let("document", document_expr, result_struct)).selectExpr(
        "* EXCEPT (earnings)", "earnings.*"
    )


def filter_valid_responses(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL")


def get_rejected_responses(decoded: DataFrame, source: str) -> DataFrame:
    """Return deduplicated invalid responses with their rejection reason and body."""
    rejected = decoded.filter("reason IS NOT NULL")
    return deduplicate_responses(
        rejected.selectExpr(
            f"'{source}' AS source", *ENVELOPE_COLUMNS, "status", "reason", "body"
        )
    )


def extract_profiles(decoded_profiles: DataFrame) -> DataFrame:
    """Extract company attributes from valid profile responses. The provider's industry is also used as the sector."""
    return filter_valid_responses(decoded_profiles).selectExpr(
        *ENVELOPE_COLUMNS, "name", "industry AS sector", "industry", "market_cap"
    )


def count_field_types(replies: DataFrame, loaded_keys: Sequence[str]) -> DataFrame:
    """Count JSON objects by value type for each top-level key, including ``loaded_keys`` that never occur."""
    field_types = f"transform_values({top_level_fields(_SUCCESS_BODY)}, (field, value) -> {json_type('value')})"
    decoded = _decode(
        replies, struct_of(problem="string(NULL)", kinds=field_types)
    ).filter("kinds IS NOT NULL")
    json_objects = materialize(
        deduplicate_responses(decoded.select("response_id", "fetched_at", "kinds")),
        "profile-fields",
    )
    loaded_keys_expr = array_of(map(text, loaded_keys))
    count_aggs = {
        f"{type_name}s": f"count_if(kind = '{type_name}')"
        for type_name in ("null", "string", "number", "other")
    }
    timestamp_aggs = {
        "first_seen_at": "min(fetched_at)",
        "last_seen_at": "max(fetched_at)",
    }
    return (
        json_objects.selectExpr("fetched_at", "explode(kinds) AS (field, kind)")
        .unionByName(
            replies.sparkSession.sql(f"SELECT explode({loaded_keys_expr}) AS field"),
            allowMissingColumns=True,
        )
        .groupBy("field")
        .agg(*to_aliased_columns(present="count(kind)", **count_aggs, **timestamp_aggs))
        .withColumn("total", json_objects.selectExpr("count(*)").scalar())
        .withColumns(
            to_column_map(
                is_loaded=f"array_contains({loaded_keys_expr}, field)",
                absent="total - present",
            )
        )
        .select("field", "is_loaded", "absent", *count_aggs, *timestamp_aggs)
    )


def get_latest_valid_responses(replies: DataFrame) -> DataFrame:
    """Return each symbol's latest valid metric response. Only the dated points in ``metrics`` are safe to use.

    Older responses are decoded only for symbols whose latest successful response is invalid.
    """
    successful = replies.filter(f"status = {OK}")
    latest = materialize(
        decode_points(
            last_per_key(successful, ["symbol"], RESPONSE_ORDER), dates_only=True
        ),
        "newest",
    )
    fallback_symbols = materialize(
        latest.filter("reason IS NOT NULL").select("symbol"), "symbols-to-search"
    )
    fallback_responses = filter_valid_responses(
        decode_points(
            successful.join(fallback_symbols, "symbol", "left_semi"), dates_only=True
        )
    )
    return filter_valid_responses(latest).unionByName(
        last_per_key(fallback_responses, ["symbol"], RESPONSE_ORDER)
    )


def count_metric_keys(decoded_keys: DataFrame) -> DataFrame:
    """Count the responses and symbols that have each metric key, regardless of its value."""
    return (
        decoded_keys.filter("metrics IS NOT NULL")
        .select("response_id", "symbol", "metrics")
        .distinct()
        .selectExpr("symbol", "explode(metrics) AS metric")
        .groupBy("metric")
        .agg(*to_aliased_columns(replies="count(*)", symbols="count(DISTINCT symbol)"))
        .withColumns(to_column_map(is_loaded=is_in("metric", METRIC_KEYS.values())))
    )


def explode_metric_points(decoded_points: DataFrame) -> DataFrame:
    """Explode the metric arrays of valid responses into one row per data point."""
    return (
        filter_valid_responses(decoded_points)
        .selectExpr(*ENVELOPE_COLUMNS, "explode(metrics) AS (metric, points)")
        .selectExpr(
            *ENVELOPE_COLUMNS, "metric", "posexplode(points) AS (position, point)"
        )
        .selectExpr(
            *ENVELOPE_COLUMNS,
            "metric",
            "position",
            "point.period AS period_text",
            f"{parse_period('point.period')} AS period",
            f"{finite('point.v')} AS v",
        )
    )


def find_periods_without_eps(decoded_points: DataFrame) -> DataFrame:
    """Find periods for which a symbol's responses report sales, margin or debt, but none reports EPS."""
    metric_flags = {
        "has_sales": "sales_per_share",
        "has_margin": "net_margin",
        "has_debt": "total_debt_to_equity",
    }
    loaded_metrics = f"map_filter(metrics, (metric, points) -> {is_in('metric', METRIC_KEYS.values())})"
    # Most periods have EPS in the same response, so those only need to be emitted for the EPS metric.
    unmatched_periods = (
        f"array_except(points.period, coalesce(metrics['{_EPS_KEY}'].period, array()))"
    )
    periods_by_metric = f"transform_values({loaded_metrics}, (metric, points) -> if(metric = '{_EPS_KEY}', points.period, {unmatched_periods}))"
    return (
        filter_valid_responses(decoded_points)
        .selectExpr(
            "symbol", "response_id", f"explode({periods_by_metric}) AS (metric, texts)"
        )
        .selectExpr(
            "*",
            f"if(metric = '{_EPS_KEY}', NULL, response_id) AS lister",
            "explode(texts) AS text",
        )
        .groupBy("symbol", *to_aliased_columns(period=parse_period("text")))
        .agg(
            *to_aliased_columns(
                **{
                    flag: f"bool_or(metric = '{METRIC_KEYS[name]}')"
                    for flag, name in metric_flags.items()
                }
            ),
            *to_aliased_columns(
                replies="count(DISTINCT lister)", has_earnings="bool_or(lister IS NULL)"
            ),
        )
        .filter("if(has_earnings, NULL, period) IS NOT NULL")
        .drop("has_earnings")
    )


def extract_candidates(decoded_candidates: DataFrame) -> DataFrame:
    """Return one candidate fact row per valid response and date in its EPS array."""
    candidates = filter_valid_responses(decoded_candidates).selectExpr(
        *ENVELOPE_COLUMNS, "inline(offers)"
    )
    return candidates.withColumns(nullify_non_finite_metrics()).drop("period_text")


def extract_candidate_facts(
    decoded_candidates: DataFrame, period_type: str = QUARTERLY
) -> DataFrame:
    """Return the ``extract_candidates`` rows with the fact table's key and their source ``response_id``."""
    return extract_candidates(decoded_candidates).selectExpr(
        *SERIES_KEY, f"'{period_type}' AS period_type", *METRIC_COLUMNS, "response_id"
    )


def bad_periods(decoded_candidates: DataFrame) -> DataFrame:
    """Return the distinct EPS points whose period is not a valid date, with the reason."""
    undated = filter_valid_responses(decoded_candidates).selectExpr(
        "response_id", "symbol", "inline(undated)"
    )
    return undated.distinct().withColumns(
        to_column_map(reason=period_error_reason("period_text"))
    )


def _decode(replies: DataFrame, document_expr: str) -> DataFrame:
    """Flatten the parsed document's fields into columns.

    The fields are produced by a generator. Catalyst cannot push filters on them below it, so each body is parsed once.
    """
    allow_duplicate_keys(replies.sparkSession)
    reason = f"CASE status WHEN {OK} THEN problem WHEN {RATE_LIMITED} THEN 'rate_limited' ELSE 'http_error' END"
    return (
        replies.selectExpr("*", f"inline(array({document_expr}))")
        .withColumns(
            to_column_map(reason=reason, body=f"if({reason} IS NULL, NULL, body)")
        )
        .drop("problem")
    )
