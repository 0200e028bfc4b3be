"""DuckDB SQL queries that reproduce the result of each load's first run."""

from quartermill.plans.replies_sql import PROFILE_CLAUSES, build_series_clauses
from quartermill.plans.upkeep_sql import METRIC_COLUMN_LIST, KEY, STAGED_CLAUSES

_SELECT_NEW_FACTS = f"SELECT {KEY}, {METRIC_COLUMN_LIST} FROM first_offers ANTI JOIN financial_metrics USING ({KEY})"

ADDED_QUARTERS = f"WITH {build_series_clauses()} {_SELECT_NEW_FACTS}"

ADDED_YEARS = f"WITH {build_series_clauses('annual')} {_SELECT_NEW_FACTS}"

ADDED_STAGED_ROWS = f"WITH {STAGED_CLAUSES} SELECT * FROM appended"

LOADED_COMPANIES = f"""
WITH {PROFILE_CLAUSES}
SELECT *, false AS is_new FROM companies
UNION ALL SELECT symbol, name, sector, industry, market_cap, true FROM profiles ANTI JOIN companies USING (symbol)
          QUALIFY response_id = min(response_id) OVER (PARTITION BY symbol)
"""

LOAD_REPORT = f"""
WITH {PROFILE_CLAUSES}, {build_series_clauses()}, added AS ({_SELECT_NEW_FACTS})
SELECT symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM profiles) THEN 'no_profile'
            WHEN symbol IN (SELECT symbol FROM companies) THEN 'exists' ELSE 'added' END AS company_status,
       CASE WHEN symbol IN (SELECT symbol FROM judged_replies WHERE reason IS NULL) THEN 'ok'
            WHEN symbol IN (SELECT symbol FROM metric_responses) THEN 'no_data' ELSE 'no_reply' END AS metric_status,
       (SELECT count(*) FROM first_offers o WHERE o.symbol = s.symbol) AS periods_found,
       (SELECT count(*) FROM added a WHERE a.symbol = s.symbol) AS new_records,
       (SELECT count(*) FROM first_offers o SEMI JOIN financial_metrics USING ({KEY}) WHERE o.symbol = s.symbol)
           AS already_stored
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM profile_responses
      UNION SELECT symbol FROM metric_responses) s
"""

ROWS_AFTER_LOAD = f"""
WITH {build_series_clauses()}
SELECT symbol, count(id) AS stored_rows, count(*) - count(id) AS added_rows, max(period) AS last_period
FROM (FROM financial_metrics UNION ALL BY NAME {_SELECT_NEW_FACTS}) GROUP BY symbol
"""
