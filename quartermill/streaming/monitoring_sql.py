"""DuckDB reference queries for the final state of the provider monitoring tables."""

from quartermill.plans.fetching_sql import CALLS_CLAUSE

HOURLY_HEALTH = f"""
WITH {CALLS_CLAUSE}
SELECT source, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS replies,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 429)) AS failed
FROM calls GROUP BY ALL
"""

RATE_LIMIT_BURSTS = f"""
WITH {CALLS_CLAUSE}, marked AS (
    SELECT *, fetched_at <= lag(fetched_at) OVER (PARTITION BY source ORDER BY fetched_at)
                            + INTERVAL 120 SECOND AS follows
    FROM calls WHERE status = 429
)
SELECT source, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS refusals,
       count(DISTINCT symbol) AS symbols
FROM (SELECT *, count_if(follows IS NOT TRUE) OVER (PARTITION BY source ORDER BY fetched_at) AS burst FROM marked)
GROUP BY source, burst
"""
