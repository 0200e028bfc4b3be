"""SQL expressions for reporting periods and UTC time buckets. Results do not depend on the session time zone."""

from datetime import timedelta

# Inclusive ranges of days between two reports that count as one quarter and as one year.
QUARTER_DAYS = (80, 100)
YEAR_DAYS = (350, 380)

PERIOD_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_period(text: str) -> str:
    """Parse a year-month-day string as a date, with optional zero padding. Any other input yields null."""
    return f"if({text} RLIKE r'{PERIOD_PATTERN}' AND NOT startswith({text}, '0000'), try_cast({text} AS date), NULL)"


def period_error_reason(text: str) -> str:
    """Return the error reason for a string that ``parse_period`` could not parse."""
    return f"""CASE WHEN {text} IS NULL THEN 'missing'
                    WHEN {text} RLIKE r'{PERIOD_PATTERN}' THEN 'no_such_date'
                    ELSE 'bad_format' END"""


def is_days_in_range(days: str, bounds: tuple[int, int]) -> str:
    """Check whether a day count is within inclusive bounds, such as ``QUARTER_DAYS`` or ``YEAR_DAYS``."""
    return f"({days} >= {bounds[0]} AND {days} <= {bounds[1]})"


def quarter_label(period: str) -> str:
    """Format a period as its calendar quarter, e.g. ``2023Q4``."""
    return f"concat(string(year({period})), 'Q', string(quarter({period})))"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(timestamp: str, bucket_size: timedelta) -> str:
    """Round a timestamp down to the start of its epoch-aligned time bucket."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(bucket_size)}))"


def is_within_duration(start: str, end: str, duration: timedelta) -> str:
    """Check whether ``end`` is at most ``duration`` after ``start``."""
    return f"(unix_micros({end}) - unix_micros({start}) <= {to_micros(duration)})"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
