"""Fetch diagnostics from landed API responses: retries, rate limiting, hourly health and symbols to refetch."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.dates import to_micros, time_bucket_start, is_within_duration
from quartermill.functions.expressions import comma_separated, to_aliased_columns
from quartermill.operators.merging import RESPONSE_ORDER
from quartermill.operators.replies import ENVELOPE_COLUMNS
from quartermill.operators.runs import RunSpec
from quartermill.schemas import OK, RATE_LIMITED

HOUR = timedelta(hours=1)

# Twice the client's one-minute backoff after a rate-limited call.
RETRY_WINDOW = timedelta(seconds=120)


def build_retry_chains(calls: DataFrame, is_hot_key: Column | None) -> DataFrame:
    """Return one row per retry chain, made up of an initial rate-limited call and its retries."""

    def is_retry(previous: str, current: str) -> str:
        in_retry_window = is_within_duration(
            f"{previous}.fetched_at", f"{current}.fetched_at", RETRY_WINDOW
        )
        return f"({previous}.status = {RATE_LIMITED} AND {in_retry_window})"

    outcome = f"CASE closing.status WHEN {OK} THEN 'recovered' WHEN {RATE_LIMITED} THEN 'abandoned' ELSE 'failed' END"
    return (
        RunSpec(["source", "symbol"], "response_id", ["status"], is_retry)
        .runs(calls, is_hot_key)
        .filter(f"opening.status = {RATE_LIMITED}")
        .selectExpr(
            "source",
            "opening.response_id AS first_response_id",
            "symbol",
            "opening.fetched_at AS started_at",
            "closing.fetched_at AS ended_at",
            "size AS attempts",
            "closing.status AS final_status",
            f"{outcome} AS outcome",
        )
    )


def find_unanswered_calls(calls: DataFrame) -> DataFrame:
    """Return the source and symbol pairs for which every call was rate limited."""
    agg_exprs = to_aliased_columns(
        attempts="count(*)",
        given_up_at="max(fetched_at)",
        refused=f"bool_and(status <=> {RATE_LIMITED})",
    )
    return (
        calls.groupBy("source", "symbol")
        .agg(*agg_exprs)
        .filter("refused")
        .drop("refused")
    )


def aggregate_hourly_health(calls: DataFrame) -> DataFrame:
    """Count distinct successful, rate-limited and failed calls per source and UTC hour."""
    counts = to_aliased_columns(
        replies="count(*)",
        ok=f"count_if(status = {OK})",
        rate_limited=f"count_if(status = {RATE_LIMITED})",
    )
    return (
        calls.selectExpr(
            "source",
            "response_id",
            f"{time_bucket_start('fetched_at', HOUR)} AS hour_start",
            "status",
        )
        .distinct()
        .groupBy("source", "hour_start")
        .agg(*counts)
        .selectExpr("*", "replies - ok - rate_limited AS failed")
    )


def sessionize_refusals(rate_limited_calls: DataFrame) -> DataFrame:
    """Sessionize each source's rate-limited calls into bursts, using the retry window as the maximum gap.

    Calls in the same time bucket of that duration always belong to the same burst. The window function that detects
    gaps therefore processes one row per bucket, so its input is bounded by the time range rather than the call volume.
    """
    bucketed = rate_limited_calls.selectExpr(
        "source",
        *ENVELOPE_COLUMNS,
        f"{time_bucket_start('fetched_at', RETRY_WINDOW)} AS slot",
    )
    window = "PARTITION BY source ORDER BY slot"
    burst_start = f"if({is_within_duration('previous', 'earliest', RETRY_WINDOW)}, NULL, earliest)"
    bucket_to_burst = (
        bucketed.groupBy("source", "slot")
        .agg(*to_aliased_columns(earliest="min(fetched_at)", latest="max(fetched_at)"))
        .selectExpr("*", f"lag(latest) OVER ({window}) AS previous")
        .selectExpr(
            "source", "slot", f"max({burst_start}) OVER ({window}) AS started_at"
        )
    )
    return (
        bucketed.groupBy("source", "slot", "symbol")
        .agg(
            *to_aliased_columns(
                latest="max(fetched_at)", refusals="count(DISTINCT response_id)"
            )
        )
        .join(bucket_to_burst, ["source", "slot"])
        .groupBy("source", "started_at")
        .agg(
            *to_aliased_columns(
                ended_at="max(latest)",
                refusals="sum(refusals)",
                symbols="count(DISTINCT symbol)",
            )
        )
    )


def filter_to_shared_time_buckets(
    calls: DataFrame, reference_df: DataFrame, bucket_size: timedelta
) -> DataFrame:
    """Keep the calls whose source and time bucket also appear in ``reference_df``."""
    bucket_expr = f"{time_bucket_start('fetched_at', bucket_size)} AS slot"
    buckets = reference_df.selectExpr("source", bucket_expr).distinct()
    return (
        calls.selectExpr("*", bucket_expr)
        .join(buckets, ["source", "slot"], "left_semi")
        .drop("slot")
    )


def explode_burst_windows(bursts: DataFrame, margin: timedelta) -> DataFrame:
    """Explode each burst, padded by ``margin`` on both sides, into one row per retry window it spans.

    Each row has a ``fetched_at`` timestamp within its window.
    """
    step = to_micros(RETRY_WINDOW)
    start = f"unix_micros({time_bucket_start('started_at', RETRY_WINDOW)}) - {to_micros(margin)}"
    timestamps = (
        f"sequence({start}, unix_micros(ended_at) + {to_micros(margin)}, {step})"
    )
    return bursts.selectExpr(
        "*",
        f"explode(transform({timestamps}, moment -> timestamp_micros(moment))) AS fetched_at",
    )


def find_symbols_to_refetch(
    watchlist: DataFrame, decoded: DataFrame, run_at: datetime, max_age: timedelta
) -> DataFrame:
    """Return watchlist symbols whose metric responses are missing, all unusable or older than ``max_age`` at ``run_at``."""
    agg_exprs = to_aliased_columns(
        replies="count(DISTINCT response_id)",
        last_usable_at="max(if(reason IS NULL, fetched_at, NULL))",
        last_status=f"max_by(status, struct({comma_separated(*RESPONSE_ORDER)}))",
    )
    reason = f"""CASE WHEN replies IS NULL THEN 'never_fetched'
                      WHEN last_usable_at IS NULL THEN 'never_usable'
                      WHEN NOT {is_within_duration("last_usable_at", "run_at", max_age)} THEN 'stale' END"""
    return (
        watchlist.select("symbol")
        .distinct()
        .join(decoded.groupBy("symbol").agg(*agg_exprs), "symbol", "left")
        .withColumn("run_at", F.lit(run_at))
        .selectExpr(
            "symbol",
            f"{reason} AS reason",
            "coalesce(replies, 0) AS replies",
            "last_usable_at",
            "last_status",
        )
        .filter("reason IS NOT NULL")
    )


def summarise_load_outcomes(
    watchlist: DataFrame,
    decoded_profiles: DataFrame,
    added_companies: DataFrame,
    decoded_metrics: DataFrame,
    first_candidates: DataFrame,
) -> DataFrame:
    """Summarise the profile and metric load outcomes for each symbol that is on the watchlist or has a response.

    The inputs are unioned as events and aggregated once, which avoids four outer joins.
    """
    events = (
        watchlist.selectExpr("symbol", "'listed' AS event")
        .union(
            decoded_profiles.selectExpr(
                "symbol", "if(reason IS NULL, 'valid_profile', 'invalid_profile')"
            )
        )
        .union(added_companies.selectExpr("symbol", "'new_company'"))
        .union(
            decoded_metrics.selectExpr(
                "symbol", "if(reason IS NULL, 'usable_reply', 'unusable_reply')"
            )
        )
        .union(
            first_candidates.selectExpr(
                "symbol", "if(is_stored, 'stored_period', 'new_period')"
            )
        )
    )
    outcomes = to_aliased_columns(
        company_status="""CASE WHEN bool_or(event = 'new_company') THEN 'added'
                               WHEN bool_or(event = 'valid_profile') THEN 'exists'
                               ELSE 'no_profile' END""",
        metric_status="""CASE WHEN bool_or(event = 'usable_reply') THEN 'ok'
                              WHEN bool_or(event = 'unusable_reply') THEN 'no_data'
                              ELSE 'no_reply' END""",
        periods_found="count_if(event IN ('new_period', 'stored_period'))",
        new_records="count_if(event = 'new_period')",
        already_stored="count_if(event = 'stored_period')",
    )
    return events.groupBy("symbol").agg(*outcomes)


def summarise_reply_outcomes(
    decoded_responses: DataFrame, added_facts: DataFrame
) -> DataFrame:
    """Summarise the load outcome of each response. Rows in ``added_facts`` must carry their source ``response_id``."""
    candidate_count = "if(reason IS NULL, coalesce(array_size(offers), 0), 0)"
    outcome = "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN rows_added > 0 THEN 'loaded' ELSE 'nothing_new' END"
    return (
        decoded_responses.selectExpr(
            *ENVELOPE_COLUMNS, "reason", f"bigint({candidate_count}) AS periods_offered"
        )
        .distinct()
        .join(
            added_facts.groupBy("response_id").agg(
                *to_aliased_columns(rows_added="count(*)")
            ),
            "response_id",
            "left",
        )
        .selectExpr(
            *ENVELOPE_COLUMNS,
            f"{outcome} AS outcome",
            "periods_offered",
            "coalesce(rows_added, 0) AS rows_added",
        )
    )
