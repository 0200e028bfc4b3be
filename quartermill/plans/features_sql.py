"""DuckDB reference queries for the feature jobs.

Adjacent quarters are found by self-joining on row numbers, keeping these queries independent of the jobs' window logic.
"""

from quartermill.plans.upkeep_sql import (
    METRIC_COLUMN_LIST,
    STAGED_CLAUSES,
    STORED_CLAUSES,
)
from quartermill.schemas import FEATURE_VALUES, METRIC_COLUMNS, PREDICTORS

_VALUES = ", ".join(FEATURE_VALUES)


def _build_feature_clauses(fact_table: str) -> str:
    return f"""
series AS (
    SELECT symbol, period, {METRIC_COLUMN_LIST}, row_number() OVER (PARTITION BY symbol ORDER BY period) AS n
    FROM {fact_table} WHERE period_type = 'quarterly'
), fallbacks AS (
    SELECT q.symbol, q.n, avg(b.net_margin ORDER BY b.n) AS margin, avg(b.total_debt_to_equity ORDER BY b.n) AS debt
    FROM series q LEFT JOIN series b ON b.symbol = q.symbol AND q.n - b.n BETWEEN 1 AND 4 GROUP BY ALL
), features AS (
    SELECT q.symbol, q.period, q.eps AS current_eps, (ahead.eps - q.eps) / q.eps AS target_eps_growth,
           (q.sales_per_share - year_ago.sales_per_share) / year_ago.sales_per_share AS sales_growth_yoy,
           (q.eps - quarter_ago.eps) / quarter_ago.eps AS eps_momentum_qoq,
           coalesce(q.net_margin, margin) AS net_margin, coalesce(q.total_debt_to_equity, debt) AS total_debt_to_equity
    FROM series q JOIN fallbacks USING (symbol, n)
    LEFT JOIN series ahead ON ahead.symbol = q.symbol AND ahead.n = q.n + 1 AND q.eps <> 0
    LEFT JOIN series year_ago ON year_ago.symbol = q.symbol AND year_ago.n = q.n - 4
         AND q.period - year_ago.period BETWEEN 350 AND 380 AND year_ago.sales_per_share <> 0
    LEFT JOIN series quarter_ago ON quarter_ago.symbol = q.symbol AND quarter_ago.n = q.n - 1
         AND q.period - quarter_ago.period BETWEEN 80 AND 100 AND quarter_ago.eps <> 0
)"""


FEATURE_CLAUSES = f"""{STORED_CLAUSES}, {_build_feature_clauses("stored")},
clean AS (FROM features WHERE COLUMNS(*) IS NOT NULL),
split_rows AS (
    SELECT symbol, period, (row_number() OVER (PARTITION BY symbol ORDER BY period))::INT AS position,
           CASE WHEN position <= count(*) OVER (PARTITION BY symbol) * 4 // 5 THEN 'train' ELSE 'test' END AS split,
           {_VALUES}
    FROM clean QUALIFY count(*) OVER (PARTITION BY symbol) >= 10
)"""

MODEL_FEATURES = f"WITH {FEATURE_CLAUSES} SELECT * FROM features"

FEATURES_WITH_STAGED_ROWS = f"""
WITH {STORED_CLAUSES}, {STAGED_CLAUSES}, {_build_feature_clauses("(FROM stored UNION ALL BY NAME FROM appended)")}
SELECT * FROM features
"""

IMPUTED_ROWS = f"""
WITH {FEATURE_CLAUSES}
SELECT symbol, period, s.sales_per_share, s.eps, f.net_margin, f.total_debt_to_equity,
       f.net_margin IS DISTINCT FROM s.net_margin AS margin_imputed,
       f.total_debt_to_equity IS DISTINCT FROM s.total_debt_to_equity AS debt_imputed
FROM series s JOIN features f USING (symbol, period)
"""

TRAILING_AVERAGES = f"""
WITH {FEATURE_CLAUSES}
SELECT q.symbol, q.period, count(*)::INT AS frame_rows,
       {", ".join(f"avg(b.{name} ORDER BY b.n) AS avg_{name}" for name in METRIC_COLUMNS)}
FROM series q JOIN series b ON b.symbol = q.symbol AND q.n - b.n BETWEEN 0 AND 4 GROUP BY ALL
"""

LATEST_FEATURES = f"""
WITH {FEATURE_CLAUSES}
SELECT * EXCLUDE (current_eps, net_margin, total_debt_to_equity) FROM features WHERE sales_growth_yoy IS NOT NULL
QUALIFY row_number() OVER (ORDER BY period DESC, symbol) <= 5
"""

ONE_SYMBOL_FEATURES = f"""
WITH {FEATURE_CLAUSES}
SELECT (row_number() OVER (ORDER BY period))::INT AS position, period, {_VALUES} FROM features WHERE symbol = 'QOVRA.XA'
"""

ROWS_WITH_KNOWN_GROWTH = f"WITH {FEATURE_CLAUSES} SELECT * FROM features WHERE COLUMNS('growth|momentum') IS NOT NULL"

CLEAN_ROWS = f"WITH {FEATURE_CLAUSES} SELECT * FROM clean"

LATEST_CLEAN_ROWS = f"""
WITH {FEATURE_CLAUSES}
SELECT symbol, period, (row_number() OVER (PARTITION BY symbol ORDER BY period DESC))::INT AS recency, {_VALUES}
FROM clean QUALIFY recency <= 5
"""

MODEL_READINESS = f"""
WITH {FEATURE_CLAUSES}
SELECT symbol, count(*) AS total_rows, count(clean.current_eps) AS clean_rows, clean_rows >= 10 AS is_modelled
FROM features LEFT JOIN clean USING (symbol, period) GROUP BY symbol
"""

SPLIT_ROWS = f"WITH {FEATURE_CLAUSES} SELECT * FROM split_rows"


def _standard_score_expr(name: str) -> str:
    mean, stddev = (
        f"{agg_func}({name}) FILTER (split = 'train') OVER own"
        for agg_func in ("avg", "stddev_pop")
    )
    return f"CASE WHEN {stddev} < 1e-9 THEN 0 ELSE ({name} - {mean}) / {stddev} END AS z_{name}"


STANDARD_SCORES = f"""
WITH {FEATURE_CLAUSES}
SELECT symbol, period, split, {", ".join(map(_standard_score_expr, PREDICTORS))}, target_eps_growth
FROM split_rows WINDOW own AS (PARTITION BY symbol)
"""

_FEATURES_DIFFER = " OR ".join(
    f"(a.{name} IS NULL) <> (b.{name} IS NULL) OR abs(a.{name} - b.{name}) > 1e-9"
    for name in FEATURE_VALUES
)

FEATURE_CHANGES = f"""
SELECT a.symbol, a.period, CASE WHEN b.symbol IS NULL THEN 'added' ELSE 'changed' END AS change,
       a.* EXCLUDE (symbol, period)
FROM ({FEATURES_WITH_STAGED_ROWS}) a LEFT JOIN ({MODEL_FEATURES}) b ON a.symbol = b.symbol AND a.period = b.period
WHERE b.symbol IS NULL OR {_FEATURES_DIFFER}
"""
