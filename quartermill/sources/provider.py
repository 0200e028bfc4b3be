"""Rate-limited client for calling the data provider's API from Spark tasks."""

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from quartermill.functions.shipping import register_module_by_value
from quartermill.schemas import RATE_LIMITED

register_module_by_value(__name__)

# The access token is read from this environment variable to keep it out of command lines and code.
TOKEN_ENV_VAR = "QUARTERMILL_TOKEN"

# Takes a URL and returns (status, body); both are None if no response was received.
Transport = Callable[[str], tuple[int | None, str | None]]

_CALL_FIELDS = (
    "source string, symbol string, fetched_at timestamp, status int, body string"
)
_CALL_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "symbol": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, timeout: float = 30) -> tuple[int | None, str | None]:
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Provider:
    """API endpoints, rate limit and retry policy. The URLs are templates with ``{symbol}`` and optionally ``{token}``.

    Each worker waits ``symbol_pause`` seconds before each symbol and retries rate-limited requests after ``retry_pause``
    seconds. Retries are unlimited unless ``max_attempts`` is set. The combined rate stays within ``requests_per_second``.
    """

    profile_url: str
    metric_url: str
    token: str = field(
        default_factory=lambda: os.environ.get(TOKEN_ENV_VAR, ""), repr=False
    )
    requests_per_second: float = 20
    symbol_pause: float = 1
    retry_pause: float = 60
    max_attempts: int | None = None
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    @property
    def callers(self) -> int:
        """Number of concurrent workers the rate limit allows, given two requests per worker per ``symbol_pause``."""
        return max(int(self.requests_per_second * self.symbol_pause / 2), 1)

    def calls_for(self, symbol: str) -> Iterator[dict]:
        """Fetch a symbol's profile and metrics, and yield every response, including rate-limited ones."""
        self.sleep(max(self.symbol_pause, 2 / self.requests_per_second))
        url_params = {
            "symbol": urllib.parse.quote(symbol, safe=""),
            "token": urllib.parse.quote(self.token, safe=""),
        }
        for source, template in (
            ("profile", self.profile_url),
            ("metric", self.metric_url),
        ):
            for attempt in islice(count(), self.max_attempts):
                if attempt:
                    self.sleep(self.retry_pause)
                fetched_at = datetime.now(timezone.utc)
                status, body = self.transport(template.format(**url_params))
                yield {
                    "source": source,
                    "symbol": symbol,
                    "fetched_at": fetched_at,
                    "status": status,
                    "body": body,
                }
                if status != RATE_LIMITED:
                    break


def fetch(symbols: DataFrame, provider: Provider) -> DataFrame:
    """Fetch the API responses for each symbol, using ``provider.callers`` tasks to bound the request rate.

    Every action on the result repeats the API requests, so materialize it before any other use.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbol in batch["symbol"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(provider.calls_for(symbol)), _CALL_SCHEMA
                )

    return (
        symbols.select("symbol")
        .repartition(provider.callers)
        .mapInArrow(fetch_partition, _CALL_FIELDS)
    )
