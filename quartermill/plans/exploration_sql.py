"""DuckDB reference queries for the exploratory reports that have exact results."""

from quartermill.plans.features_sql import FEATURE_CLAUSES
from quartermill.schemas import PREDICTORS

_SECTOR_ROWS = """
SELECT features.*, name, coalesce(sector, '(none)') AS sector, year(period) || 'Q' || quarter(period) AS quarter
FROM features LEFT JOIN companies USING (symbol)
"""

SERIES_GAPS = f"""
WITH {FEATURE_CLAUSES}
SELECT a.symbol, a.period, b.period AS next_period, (b.period - a.period)::INT AS days,
       CASE WHEN days < 80 THEN 'short' ELSE 'gap' END AS kind, (a.eps <> 0 AND b.eps IS NOT NULL) IS TRUE AS has_target
FROM series a JOIN series b ON b.symbol = a.symbol AND b.n = a.n + 1 WHERE days NOT BETWEEN 80 AND 100
"""

SERIES_COVERAGE = f"""
WITH {FEATURE_CLAUSES}, starts AS (
    SELECT symbol, period, n, count(*) OVER (PARTITION BY symbol) AS quarters FROM series
    QUALIFY (period - lag(period) OVER (PARTITION BY symbol ORDER BY n) BETWEEN 80 AND 100) IS NOT TRUE
), run_summaries AS (
    SELECT symbol, count(*) AS runs, max(size) AS longest_run, last(period ORDER BY size, period) AS longest_run_start
    FROM (SELECT *, coalesce(lead(n) OVER (PARTITION BY symbol ORDER BY n), quarters + 1) - n AS size FROM starts)
    GROUP BY symbol
)
SELECT * FROM (
    SELECT symbol, count(*) AS quarters, min(period) AS first_period, max(period) AS last_period,
           quarters - count(sales_per_share) AS missing_sales, quarters - count(eps) AS missing_eps,
           quarters - count(net_margin) AS missing_margin, quarters - count(total_debt_to_equity) AS missing_debt
    FROM series GROUP BY symbol
) JOIN run_summaries USING (symbol)
"""

EXCLUSION_REASONS = f"""
WITH {FEATURE_CLAUSES}, judged AS (
    SELECT symbol, year(period)::INT AS year,
           CASE WHEN current_eps IS NULL THEN 'no_eps' WHEN current_eps = 0 THEN 'zero_eps'
                WHEN target_eps_growth IS NULL THEN 'no_target' WHEN sales_growth_yoy IS NULL THEN 'no_yoy'
                WHEN eps_momentum_qoq IS NULL THEN 'no_qoq' WHEN net_margin IS NULL THEN 'no_margin'
                WHEN total_debt_to_equity IS NULL THEN 'no_debt'
                WHEN symbol IN (SELECT symbol FROM split_rows) THEN 'used' ELSE 'too_few_rows' END AS reason
    FROM features
)
SELECT year, reason, count(*) AS feature_rows, count(DISTINCT symbol) AS symbols,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM judged GROUP BY year, reason
"""


def _imputation_errors_sql(metric: str, method: str, estimate_expr: str) -> str:
    return f"""
    SELECT '{metric}' AS figure, '{method}' AS method, count(*) AS cases, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT {estimate_expr} - q.{metric} AS miss
          FROM series q JOIN series b ON b.symbol = q.symbol AND q.n - b.n BETWEEN 1 AND 4
          WHERE q.{metric} IS NOT NULL AND b.{metric} IS NOT NULL GROUP BY q.symbol, q.n, q.{metric})
    """


IMPUTATION_ERRORS = f"WITH {FEATURE_CLAUSES}" + "UNION ALL".join(
    _imputation_errors_sql(metric, method, estimate_expr)
    for metric in ("net_margin", "total_debt_to_equity")
    for method, estimate_expr in (
        ("trailing_mean", f"avg(b.{metric})"),
        ("last_value", f"arg_max(b.{metric}, b.n)"),
        ("zero", "0"),
    )
)

FEATURE_CORRELATIONS = f"""
WITH {FEATURE_CLAUSES}, ranked AS (
    SELECT symbol, period, name, value, rank() OVER (PARTITION BY name ORDER BY round(value, 9))
           + (count(*) OVER (PARTITION BY name, round(value, 9)) - 1) / 2 AS place
    FROM clean UNPIVOT (value FOR name IN (target_eps_growth, {", ".join(PREDICTORS)}))
), names AS (
    SELECT unnest({["target_eps_growth", *PREDICTORS]}) AS name
)
SELECT x.name AS column_a, y.name AS column_b, count(a.value) AS clean_rows,
       nullif(corr(a.value, b.value), 'NaN') AS pearson, nullif(corr(a.place, b.place), 'NaN') AS spearman
FROM names x JOIN names y ON x.name < y.name
LEFT JOIN (ranked a JOIN ranked b USING (symbol, period)) ON a.name = x.name AND b.name = y.name
GROUP BY ALL
"""

SECTOR_QUARTER_MEDIANS = f"""
WITH {FEATURE_CLAUSES}
SELECT coalesce(r.sector, '(all)') AS sector, coalesce(r.quarter, '(all)') AS quarter, count(*) AS feature_rows,
       count(DISTINCT symbol) AS symbols, {", ".join(f"median({name}) AS median_{name}" for name in PREDICTORS)}
FROM ({_SECTOR_ROWS}) r GROUP BY CUBE (r.sector, r.quarter)
"""

GROWTH_LEADERS = f"""
WITH {FEATURE_CLAUSES}, entrants AS (
    FROM ({_SECTOR_ROWS}) WHERE sales_growth_yoy IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY symbol, quarter)
)
SELECT sector, quarter,
       (row_number() OVER (PARTITION BY sector, quarter ORDER BY sales_growth_yoy DESC, symbol))::INT AS place,
       symbol, name, period, sales_growth_yoy, count(*) OVER (PARTITION BY sector, quarter) AS candidates
FROM entrants QUALIFY place <= 10
"""

HEAVY_HITTERS = """
SELECT symbol, approx_rows, approx_rows / total_rows AS approx_share, total_rows
FROM (SELECT symbol, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
      FROM staged_metrics GROUP BY symbol)
WHERE approx_share >= 0.002
"""
