"""DuckDB reference queries for the fetch reports."""

from quartermill.plans.replies_sql import build_series_clauses

CALLS_CLAUSE = """
calls AS (
    SELECT 'profile' AS source, * EXCLUDE (body) FROM profile_responses
    UNION SELECT 'metric', * EXCLUDE (body) FROM metric_responses
)"""

SYMBOLS_DUE = f"""
WITH {build_series_clauses()}, histories AS (
    SELECT symbol, count(response_id) AS replies, max(fetched_at) FILTER (reason IS NULL) AS last_usable_at,
           last(status ORDER BY fetched_at, response_id) AS last_status
    FROM (SELECT DISTINCT symbol FROM watchlist) LEFT JOIN judged_replies USING (symbol) GROUP BY symbol
)
SELECT symbol,
       CASE WHEN replies = 0 THEN 'never_fetched' WHEN last_usable_at IS NULL THEN 'never_usable'
            ELSE 'stale' END AS reason,
       replies, last_usable_at, last_status
FROM histories
WHERE last_usable_at IS NULL OR last_usable_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 2400 HOUR
"""

RETRY_CHAINS = f"""
WITH {CALLS_CLAUSE}, marked AS (
    SELECT *, lag(status) OVER w = 429 AND fetched_at <= lag(fetched_at) OVER w + INTERVAL 120 SECOND AS is_retry
    FROM calls WINDOW w AS (PARTITION BY source, symbol ORDER BY fetched_at, response_id)
), chained AS (
    SELECT *,
           count_if(is_retry IS NOT TRUE) OVER (PARTITION BY source, symbol ORDER BY fetched_at, response_id) AS chain
    FROM marked
)
SELECT source, first(response_id ORDER BY fetched_at, response_id) AS first_response_id, symbol,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
       last(status ORDER BY fetched_at, response_id) AS final_status,
       CASE final_status WHEN 200 THEN 'recovered' WHEN 429 THEN 'abandoned' ELSE 'failed' END AS outcome
FROM chained GROUP BY source, symbol, chain HAVING first(status ORDER BY fetched_at, response_id) = 429
"""
