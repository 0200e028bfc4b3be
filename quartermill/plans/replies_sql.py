"""DuckDB SQL equivalents of the API response reports, plus the JSON parsing CTEs shared with other queries."""


def _json_object_expr(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END"


def _json_member_expr(value: str, key: str) -> str:
    """Build SQL that extracts a JSON key's last value. DuckDB's built-in lookup returns the first for duplicate keys."""
    return f"list_reverse(json_extract({value}, '$.*'))[list_position(list_reverse(json_keys({value})), '{key}')]"


def _json_string_expr(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def _json_number_expr(value: str) -> str:
    number = f"TRY_CAST({value}::VARCHAR AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def _parsed_responses_sql(table: str) -> str:
    return f"""
    SELECT *, {_json_object_expr("parsed")} AS document,
           CASE WHEN status = 429 THEN 'rate_limited' WHEN status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN document IS NULL THEN 'malformed' END AS failure
    FROM (SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS parsed FROM {table})
    """


PROFILE_CLAUSES = f"""
profile_replies AS (
    SELECT *, {_json_member_expr("document", "name")} AS name_value, {_json_member_expr("document", "industry")} AS industry_value,
           {_json_member_expr("document", "marketCapitalization")} AS cap_value,
           coalesce(failure, CASE WHEN NOT list_contains(json_keys(document), 'name') THEN 'no_name' END) AS reason
    FROM ({_parsed_responses_sql("profile_responses")})
), profiles AS (
    SELECT response_id, symbol, fetched_at, {_json_string_expr("name_value")} AS name, {_json_string_expr("industry_value")} AS sector,
           sector AS industry, {_json_number_expr("cap_value")} AS market_cap
    FROM profile_replies WHERE reason IS NULL
)"""


def build_series_clauses(period_type: str = "quarterly") -> str:
    """Build the CTEs for ``metric_replies``, their exploded ``points`` and the resulting candidate fact rows."""
    return f"""
metric_replies AS (
    SELECT *, {_json_member_expr("document", "series")} AS series_value, {_json_object_expr("series_value")} AS series,
           {_json_member_expr("series", period_type)} AS metrics_value, {_json_object_expr("metrics_value")} AS metrics
    FROM ({_parsed_responses_sql("metric_responses")})
), listings AS (
    SELECT response_id, symbol, metric, elements
    FROM (SELECT response_id, symbol, unnest(json_keys(metrics)) AS metric,
                 unnest(json_extract(metrics, '$.*')) AS elements, generate_subscripts(json_keys(metrics), 1) AS place
          FROM metric_replies)
    QUALIFY place = max(place) OVER (PARTITION BY response_id, metric)
), judged_replies AS (
    SELECT response_id, symbol, fetched_at, status,
           CASE WHEN failure IS NOT NULL THEN failure WHEN series IS NULL THEN 'no_series'
                WHEN metrics IS NULL THEN 'no_{period_type}'
                WHEN response_id IN (SELECT response_id FROM listings
                                     WHERE json_type(elements) IS DISTINCT FROM 'ARRAY')
                THEN 'bad_metric' END AS reason
    FROM metric_replies
), entries AS (
    SELECT *, {_json_member_expr("element", "period")} AS period_value, {_json_member_expr("element", "v")} AS v_value
    FROM (SELECT response_id, symbol, fetched_at, metric, unnest(json_extract(elements, '$[*]')) AS element,
                 unnest(range(json_array_length(elements)::BIGINT))::INT AS position
          FROM listings JOIN judged_replies USING (response_id, symbol) WHERE reason IS NULL)
), points AS (
    SELECT response_id, symbol, fetched_at, metric, position, {_json_string_expr("period_value")} AS period_text,
           CASE WHEN period_text SIMILAR TO '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?' AND period_text NOT LIKE '0000%'
                THEN TRY_CAST(period_text AS DATE) END AS period,
           {_json_number_expr("v_value")} AS v
    FROM entries
), offers AS (
    SELECT response_id, symbol, fetched_at, period, '{period_type}' AS period_type,
           first(v ORDER BY position) FILTER (metric = 'salesPerShare') AS sales_per_share,
           first(v ORDER BY position) FILTER (metric = 'eps') AS eps,
           first(v ORDER BY position) FILTER (metric = 'netMargin') AS net_margin,
           first(v ORDER BY position) FILTER (metric = 'totalDebtToEquity') AS total_debt_to_equity
    FROM points WHERE period IS NOT NULL
    GROUP BY response_id, symbol, fetched_at, period, period_text HAVING bool_or(metric = 'eps')
    QUALIFY period_text = min(period_text) OVER (PARTITION BY response_id, period)
), first_offers AS (
    FROM offers QUALIFY response_id = min(response_id) OVER (PARTITION BY symbol, period)
)"""


COMPANY_PROFILES = f"WITH {PROFILE_CLAUSES} SELECT * FROM profiles"

METRIC_KEY_COUNTS = f"""
WITH {build_series_clauses()}
SELECT metric, count(*) AS replies, count(DISTINCT symbol) AS symbols,
       metric IN ('salesPerShare', 'eps', 'netMargin', 'totalDebtToEquity') AS is_loaded
FROM listings GROUP BY metric
"""

METRIC_POINTS = f"WITH {build_series_clauses()} SELECT * FROM points"

CANDIDATE_QUARTERS = (
    f"WITH {build_series_clauses()} SELECT * EXCLUDE (period_type) FROM offers"
)

PERIODS_WITHOUT_EPS = f"""
WITH {build_series_clauses()}
SELECT symbol, period, bool_or(metric = 'salesPerShare') AS has_sales, bool_or(metric = 'netMargin') AS has_margin,
       bool_or(metric = 'totalDebtToEquity') AS has_debt, count(DISTINCT response_id) AS replies
FROM points ANTI JOIN (FROM points WHERE metric = 'eps') USING (symbol, period)
WHERE period IS NOT NULL AND metric IN ('salesPerShare', 'netMargin', 'totalDebtToEquity')
GROUP BY symbol, period
"""

METRIC_GROWTH = f"""
WITH {build_series_clauses()}, latest AS (
    SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM judged_replies WHERE reason IS NULL GROUP BY symbol
), kept AS (
    SELECT symbol, metric, period, first(v ORDER BY position) AS v
    FROM points SEMI JOIN latest USING (response_id) WHERE period IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN period - lag(period) OVER w BETWEEN 80 AND 100 AND lag(v) OVER w <> 0
            THEN (v - lag(v) OVER w) / lag(v) OVER w END AS growth_qoq,
       CASE WHEN period - lag(period, 4) OVER w BETWEEN 350 AND 380 AND lag(v, 4) OVER w <> 0
            THEN (v - lag(v, 4) OVER w) / lag(v, 4) OVER w END AS growth_yoy
FROM kept WINDOW w AS (PARTITION BY symbol, metric ORDER BY period)
"""

REJECTED_RESPONSES = f"""
WITH {PROFILE_CLAUSES}, {build_series_clauses()}
SELECT 'profile' AS source, response_id, symbol, fetched_at, status, reason
FROM profile_replies WHERE reason IS NOT NULL
UNION ALL SELECT 'metric', * FROM judged_replies WHERE reason IS NOT NULL
"""

INVALID_PERIODS = f"""
WITH {build_series_clauses()}
SELECT response_id, symbol, position, period_text, v,
       CASE WHEN period_text IS NULL THEN 'missing'
            WHEN period_text SIMILAR TO '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?' THEN 'no_such_date'
            ELSE 'bad_format' END AS reason
FROM points WHERE metric = 'eps' AND period IS NULL
"""
