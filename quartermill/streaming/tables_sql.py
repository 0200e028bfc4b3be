"""DuckDB reference queries for the final state of the streaming tables."""

from quartermill.plans.replies_sql import PROFILE_CLAUSES, build_series_clauses
from quartermill.plans.upkeep_sql import (
    METRIC_COLUMN_LIST,
    KEY,
    STAGED_CLAUSES,
    STORED_CLAUSES,
)

FIRST_REPORTED_METRICS = f"WITH {build_series_clauses()} SELECT {KEY}, {METRIC_COLUMN_LIST}, response_id FROM first_offers"

CURRENT_PROFILES = f"""
WITH {PROFILE_CLAUSES}
SELECT symbol, name, sector, industry, market_cap, fetched_at,
       min(fetched_at) OVER (PARTITION BY symbol) AS first_seen_at
FROM profiles QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
"""

LATEST_METRICS = f"""
WITH {STAGED_CLAUSES}
SELECT {KEY}, {METRIC_COLUMN_LIST}, record_id, fetched_at, first_fetched_at
FROM latest_staged JOIN (SELECT {KEY}, min(fetched_at) AS first_fetched_at FROM staged GROUP BY ALL) USING ({KEY})
"""

RESTATEMENT_ALERTS = f"""
WITH {STORED_CLAUSES}, {STAGED_CLAUSES}
SELECT {KEY}, staged.eps AS new_eps, stored.eps AS stored_eps, min(fetched_at) AS first_seen_at,
       least(staged.eps, stored.eps) < 0 AND greatest(staged.eps, stored.eps) > 0 AS sign_changed
FROM staged JOIN stored USING ({KEY}) WHERE staged.eps <> stored.eps GROUP BY {KEY}, staged.eps, stored.eps
"""
