"""DuckDB SQL equivalents of the forecast reports that do not require matrix algebra."""

from quartermill.plans.features_sql import FEATURE_CLAUSES

BASELINE_ERRORS = f"""
WITH {FEATURE_CLAUSES}, cases AS (
    SELECT q.symbol, q.eps AS actual, q.eps - a.eps AS naive_miss, q.eps - b.eps AS seasonal_miss
    FROM series q
    JOIN series a ON a.symbol = q.symbol AND a.n = q.n - 1 AND q.period - a.period BETWEEN 80 AND 100
    JOIN series b ON b.symbol = q.symbol AND b.n = q.n - 4 AND q.period - b.period BETWEEN 350 AND 380
)
SELECT symbol, count(*) AS cases,
       sqrt(avg(naive_miss ** 2)) AS rmse_naive, sqrt(avg(seasonal_miss ** 2)) AS rmse_seasonal,
       100 * avg(abs(naive_miss / actual)) FILTER (actual <> 0) AS mape_naive,
       100 * avg(abs(seasonal_miss / actual)) FILTER (actual <> 0) AS mape_seasonal
FROM cases WHERE naive_miss IS NOT NULL AND seasonal_miss IS NOT NULL GROUP BY symbol
"""

GROWTH_CHART = f"""
WITH {FEATURE_CLAUSES} SELECT symbol, period, position, target_eps_growth, 0::DOUBLE AS zero_line FROM split_rows
"""

DICKEY_FULLER = f"""
WITH {FEATURE_CLAUSES}, steps AS (
    SELECT a.symbol, a.target_eps_growth AS x, b.target_eps_growth - a.target_eps_growth AS y
    FROM split_rows a JOIN split_rows b ON b.symbol = a.symbol AND b.position = a.position + 1
), lines AS (
    SELECT symbol, count(*) AS pairs, regr_slope(y, x) AS rise, regr_intercept(y, x) AS base, regr_sxx(y, x) AS spread
    FROM steps GROUP BY symbol
), fits AS (
    SELECT symbol, pairs, rise, spread, sum((y - base - rise * x) ** 2) AS squares,
           max(x) - min(x) >= 1e-9 AND squares >= 1e-12 AS is_defined
    FROM steps JOIN lines USING (symbol) GROUP BY symbol, pairs, rise, spread
)
SELECT symbol, pairs, CASE WHEN is_defined THEN rise END AS slope,
       slope / sqrt(squares / (pairs - 2) / spread) AS statistic, statistic < -2.86 AS stationary
FROM fits
"""
