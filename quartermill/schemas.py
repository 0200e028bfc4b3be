"""Table schemas and column groups shared across jobs."""

QUARTERLY = "quarterly"
ANNUAL = "annual"

# HTTP status codes for successful and rate-limited requests.
OK = 200
RATE_LIMITED = 429

FACT_KEY = ("symbol", "period", "period_type")
SERIES_KEY = ("symbol", "period")
METRIC_COLUMNS = ("sales_per_share", "eps", "net_margin", "total_debt_to_equity")
COMPANY_ATTRIBUTES = ("name", "sector", "industry", "market_cap")

# Profile JSON keys read by the load jobs. The industry key varies by provider, so it is configurable.
NAME_KEY = "name"
INDUSTRY_KEY = "industry"
MARKET_CAP_KEY = "marketCapitalization"

# Maps each metric column to the provider's metric key.
METRIC_KEYS = {
    "sales_per_share": "salesPerShare",
    "eps": "eps",
    "net_margin": "netMargin",
    "total_debt_to_equity": "totalDebtToEquity",
}

# Target and feature columns for the models.
TARGET = "target_eps_growth"
PREDICTORS = (
    "sales_growth_yoy",
    "eps_momentum_qoq",
    "net_margin",
    "total_debt_to_equity",
)
FEATURE_VALUES = ("current_eps", TARGET, *PREDICTORS)
COEFFICIENTS = ("intercept", *(f"coef_{name}" for name in PREDICTORS))

METRIC_FIELDS = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
MODEL_FIELDS = ", ".join(f"{name} double" for name in COEFFICIENTS)

WATCHLIST_SCHEMA = "symbol string, added_on date"
RESPONSES_SCHEMA = (
    "response_id bigint, symbol string, fetched_at timestamp, status int, body string"
)
STAGED_SCHEMA = f"record_id bigint, symbol string, fetched_at timestamp, period date, period_type string, {METRIC_FIELDS}"
COMPANIES_SCHEMA = (
    "symbol string, name string, sector string, industry string, market_cap double"
)
FACTS_SCHEMA = (
    f"id bigint, symbol string, period date, period_type string, {METRIC_FIELDS}"
)
FEATURES_SCHEMA = "symbol string, period date, " + ", ".join(
    f"{name} double" for name in FEATURE_VALUES
)
REJECTED_RESPONSES_SCHEMA = "source string, response_id bigint, symbol string, fetched_at timestamp, status int, reason string, body string"
INVALID_PERIODS_SCHEMA = "response_id bigint, symbol string, position int, period_text string, v double, reason string"
CORRUPT_RECORDS_SCHEMA = "file string, line string"
PROCESSED_RESPONSES_SCHEMA = "response_id bigint, symbol string, fetched_at timestamp, outcome string, periods_offered bigint, rows_added bigint"

# Columns that must be non-null in every input table that has them.
REQUIRED_COLUMNS = (
    "id",
    "record_id",
    "response_id",
    "symbol",
    "fetched_at",
    "period_type",
)

INPUT_SCHEMAS = {
    "watchlist": WATCHLIST_SCHEMA,
    "profile_responses": RESPONSES_SCHEMA,
    "metric_responses": RESPONSES_SCHEMA,
    "staged_metrics": STAGED_SCHEMA,
    "companies": COMPANIES_SCHEMA,
    "financial_metrics": FACTS_SCHEMA,
}

# Landing table for each provider endpoint's responses.
RESPONSE_TABLES = {"profile": "profile_responses", "metric": "metric_responses"}
