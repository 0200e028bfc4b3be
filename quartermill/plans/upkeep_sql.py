"""DuckDB SQL equivalents of the maintenance jobs, plus the CTEs that clean and deduplicate stored and staged rows."""

from quartermill.plans.replies_sql import PROFILE_CLAUSES
from quartermill.schemas import FACT_KEY, METRIC_COLUMNS

KEY = ", ".join(FACT_KEY)
METRIC_COLUMN_LIST = ", ".join(METRIC_COLUMNS)
FINITE_METRICS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in METRIC_COLUMNS
)

STORED_CLAUSES = f"""
finite_facts AS (SELECT * REPLACE ({FINITE_METRICS}) FROM financial_metrics),
stored AS (FROM finite_facts QUALIFY id = min(id) OVER (PARTITION BY {KEY}))"""

STAGED_CLAUSES = f"""
staged AS (SELECT DISTINCT * REPLACE ({FINITE_METRICS}) FROM staged_metrics WHERE period IS NOT NULL),
latest_staged AS (
    FROM staged QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fetched_at DESC, record_id DESC) = 1
), appended AS (
    SELECT {KEY}, {METRIC_COLUMN_LIST}, record_id FROM staged ANTI JOIN financial_metrics USING ({KEY})
    QUALIFY record_id = min(record_id) OVER (PARTITION BY {KEY})
)"""

MERGED_FACTS = f"""
WITH {STORED_CLAUSES}, {STAGED_CLAUSES}
SELECT {KEY}, {METRIC_COLUMN_LIST},
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM [{METRIC_COLUMN_LIST}] THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest_staged LEFT JOIN (SELECT {KEY}, [{METRIC_COLUMN_LIST}] AS earlier FROM stored) USING ({KEY})
UNION ALL SELECT {KEY}, {METRIC_COLUMN_LIST}, 'unchanged' FROM stored ANTI JOIN staged USING ({KEY})
"""

MERGED_COMPANIES = f"""
WITH {PROFILE_CLAUSES}, newest AS (
    FROM profiles QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT n.symbol, n.name, n.sector, n.industry, n.market_cap,
       CASE WHEN c.symbol IS NULL THEN 'inserted'
            WHEN (n.name, n.sector, n.industry, n.market_cap)
                 IS DISTINCT FROM (c.name, c.sector, c.industry, c.market_cap)
            THEN 'updated' ELSE 'unchanged' END AS action
FROM newest n LEFT JOIN companies c ON n.symbol = c.symbol
UNION ALL SELECT *, 'unchanged' FROM companies ANTI JOIN newest USING (symbol)
"""

DEDUPLICATED_FACTS = f"""
WITH {STORED_CLAUSES}
SELECT stored.*, copies, conflicting
FROM stored JOIN (
    SELECT {KEY}, count(*) AS copies, count(DISTINCT [{METRIC_COLUMN_LIST}]) > 1 AS conflicting FROM finite_facts GROUP BY ALL
) USING ({KEY})
"""

FACTS_WITH_COMPANY = """
SELECT f.*, c.* EXCLUDE (symbol), c.symbol IS NOT NULL AS has_company
FROM financial_metrics f LEFT JOIN companies c ON f.symbol = c.symbol
"""

ORPHAN_SYMBOLS = f"""
WITH {PROFILE_CLAUSES}
SELECT symbol, count(*) AS fact_rows, min(period) AS first_period, max(period) AS last_period,
       (SELECT count(*) FROM profile_replies r WHERE r.symbol = f.symbol) AS profile_replies,
       symbol IN (SELECT symbol FROM profiles) AS repairable
FROM financial_metrics f ANTI JOIN companies USING (symbol) GROUP BY symbol
"""

RULE_COUNTS = f"""
SELECT *, failed = 0 AS passed FROM (
    SELECT 'repeated_key' AS rule, count(*) AS checked, count(*) - count(DISTINCT ({KEY})) AS failed
    FROM financial_metrics
    UNION ALL SELECT 'unknown_company', count(*), count(*) FILTER (symbol NOT IN (SELECT symbol FROM companies))
              FROM financial_metrics
    UNION ALL SELECT 'unknown_period_type', count(*), count(*) FILTER (period_type NOT IN ('quarterly', 'annual'))
              FROM financial_metrics
    UNION ALL SELECT 'missing_eps', count(*), count(*) FILTER (eps IS NULL OR NOT isfinite(eps)) FROM financial_metrics
    UNION ALL SELECT 'non_finite_figure', count(*),
                     count(*) FILTER ({" OR ".join(f"NOT isfinite({name})" for name in METRIC_COLUMNS)})
              FROM financial_metrics
    UNION ALL SELECT 'no_metrics', count(*), count(*) FILTER (symbol NOT IN (SELECT symbol FROM financial_metrics))
              FROM companies
    UNION ALL SELECT 'missing_name', count(*), count(*) FILTER (name IS NULL OR name = '') FROM companies
)
"""

ANNUAL_RECONCILIATION = f"""
WITH {STORED_CLAUSES}, years AS (
    SELECT a.symbol, a.period, a.eps AS annual_eps, count(q.eps) AS quarters,
           CASE WHEN a.eps IS NOT NULL AND count(q.eps) = 4 THEN sum(q.eps ORDER BY q.period) END AS summed
    FROM (FROM stored WHERE period_type = 'annual') a
    LEFT JOIN (FROM stored WHERE period_type = 'quarterly') q
           ON a.symbol = q.symbol AND a.period - q.period BETWEEN 0 AND 349
    GROUP BY a.symbol, a.period, a.eps
)
SELECT symbol, period, annual_eps, quarters, round(summed, 6) AS quarterly_eps,
       round(annual_eps - summed, 6) AS difference,
       CASE WHEN summed IS NULL THEN 'incomplete' WHEN abs(difference) <= 0.02 THEN 'match'
            ELSE 'mismatch' END AS status
FROM years
"""

_NORMALIZED_SYMBOL = (
    r"upper(regexp_replace(symbol, '^[\t-\r\pZ]+|[\t-\r\pZ]+$', '', 'g'))"
)

MISTYPED_SYMBOLS = f"""
SELECT source, symbol, likely_symbol, mentions
FROM (SELECT 'watchlist' AS source, symbol, count(*) AS mentions FROM watchlist GROUP BY symbol
      UNION ALL SELECT 'staged_metrics', symbol, count(*) FROM staged_metrics GROUP BY symbol
      UNION ALL SELECT 'financial_metrics', symbol, count(*) FROM financial_metrics GROUP BY symbol)
JOIN (SELECT {_NORMALIZED_SYMBOL} AS plain, min(symbol) AS likely_symbol FROM companies GROUP BY plain)
  ON plain = {_NORMALIZED_SYMBOL}
WHERE symbol NOT IN (SELECT symbol FROM companies)
"""

SHARE_SPLITS = f"""
WITH {STORED_CLAUSES}, {STAGED_CLAUSES}, rescaled AS (
    SELECT symbol, period, fetched_at, s.sales_per_share / nullif(l.sales_per_share, 0) AS ratio,
           (1 + ratio) * 0.005 / abs(l.sales_per_share) AS slack
    FROM stored s JOIN latest_staged l USING ({KEY})
    WHERE period_type = 'quarterly' AND ratio > 0 AND greatest(ratio, 1 / ratio) * 1.01 >= 1.2
      AND abs(s.eps - ratio * l.eps) <= (1 + ratio) * 0.005 + slack * abs(l.eps)
), factors AS (
    SELECT symbol, coalesce(arg_min(fraction, whole) FILTER (abs(fraction / middle - 1) <= 0.01), middle) AS factor
    FROM (SELECT *, if(middle >= 1, round(middle * whole) / whole, whole / round(whole / middle)) AS fraction
          FROM (SELECT symbol, median(ratio) AS middle, unnest([1, 2, 3, 4, 5]) AS whole FROM rescaled GROUP BY symbol))
    GROUP BY symbol, middle
)
SELECT symbol, factor, count(*) AS quarters, min(period) AS first_period, max(period) AS last_period,
       min(fetched_at) AS seen_at
FROM rescaled JOIN factors USING (symbol) WHERE abs(ratio - factor) <= slack + factor * 0.01
GROUP BY symbol, factor HAVING count(*) >= 4
"""
