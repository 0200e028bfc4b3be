"""DuckDB SQL equivalents of the version histories and point-in-time views."""

from quartermill.plans.replies_sql import PROFILE_CLAUSES
from quartermill.plans.upkeep_sql import (
    METRIC_COLUMN_LIST,
    KEY,
    STAGED_CLAUSES,
    STORED_CLAUSES,
)


def _versioned_rows_sql(
    table: str, key_columns: str, id_column: str, tracked_columns: str
) -> str:
    """Build a query that adds a per-key ``version``, incremented whenever a tracked column changes."""
    window_spec = f"PARTITION BY {key_columns} ORDER BY fetched_at, {id_column}"
    return f"""
    SELECT *, (count_if(changes) OVER ({window_spec}))::INT AS version
    FROM (SELECT *, [{tracked_columns}] IS DISTINCT FROM lag([{tracked_columns}]) OVER ({window_spec}) AS changes FROM {table})
    """


COMPANY_VERSIONS = f"""
WITH {PROFILE_CLAUSES}
SELECT symbol, version, name, industry, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, count(*) AS replies
FROM ({_versioned_rows_sql("profiles", "symbol", "response_id", "name, industry")})
GROUP BY symbol, version, name, industry
"""

METRIC_VERSIONS = f"""
WITH {STAGED_CLAUSES}
SELECT {KEY}, version, {METRIC_COLUMN_LIST}, min(fetched_at) AS known_from,
       lead(min(fetched_at)) OVER (PARTITION BY {KEY} ORDER BY version) AS known_to, count(*) AS sightings
FROM ({_versioned_rows_sql("staged", KEY, "record_id", METRIC_COLUMN_LIST)})
GROUP BY {KEY}, version, {METRIC_COLUMN_LIST}
"""

IGNORED_RESTATEMENTS = f"""
WITH {STORED_CLAUSES}, {STAGED_CLAUSES}, latest AS (
    FROM staged UNPIVOT (latest_value FOR figure IN ({METRIC_COLUMN_LIST}))
    QUALIFY row_number() OVER (PARTITION BY {KEY}, figure ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT {KEY}, figure, stored_value, latest_value, fetched_at,
       CASE WHEN stored_value IS NULL THEN 'filled' ELSE 'restated' END AS kind,
       (latest_value - stored_value) / nullif(abs(stored_value), 0) AS relative_change
FROM (FROM stored UNPIVOT INCLUDE NULLS (stored_value FOR figure IN ({METRIC_COLUMN_LIST}))) JOIN latest USING ({KEY}, figure)
WHERE latest_value IS DISTINCT FROM stored_value
"""

LATEST_QUARTER_AS_OF = f"""
WITH {STAGED_CLAUSES}, cutoffs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2026-01-01', INTERVAL 3 MONTH)) AS cutoff
)
SELECT cutoff::DATE AS as_of, symbol, period, {METRIC_COLUMN_LIST}, fetched_at,
       count(DISTINCT period) OVER (PARTITION BY cutoff, symbol) AS periods_known
FROM staged JOIN cutoffs ON epoch_us(fetched_at) < epoch_us(cutoff) WHERE period_type = 'quarterly'
QUALIFY row_number() OVER (PARTITION BY cutoff, symbol ORDER BY period DESC, fetched_at DESC, record_id DESC) = 1
"""
