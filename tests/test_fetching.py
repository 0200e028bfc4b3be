"""Tests for fetching from a provider. The provider, token and responses are fake, so no network calls are made."""

import io
import urllib.error
import urllib.request

import pytest

from quartermill.plans import fetching, loads
from quartermill.sources.inputs import DataFolder
from quartermill.sources.provider import Provider, fetch, http_get
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import (
    make_metric_body,
    make_profile_body,
    quarter,
    write_tables,
)

NO_RESPONSE = (None, None)


def _make_scripted_provider(
    statuses: list[int | None], **settings
) -> tuple[Provider, list]:
    """Return a provider that responds with the given statuses, and a log of its requested URLs and sleep durations."""
    events, remaining_statuses = [], iter(statuses)

    def fake_transport(url: str) -> tuple[int | None, str]:
        events.append(url)
        return next(remaining_statuses), "{}"

    return (
        Provider(
            "p?s={symbol}&t={token}",
            "m?s={symbol}",
            transport=fake_transport,
            sleep=events.append,
            **settings,
        ),
        events,
    )


def test_only_rate_limited_requests_are_retried_after_one_minute():
    provider, events = _make_scripted_provider([429, 429, 200, 500], token="made up")
    calls = [(call["source"], call["status"]) for call in provider.calls_for("A&B")]
    assert calls == [
        ("profile", 429),
        ("profile", 429),
        ("profile", 200),
        ("metric", 500),
    ]
    profile_url = "p?s=A%26B&t=made%20up"
    assert events == [1, profile_url, 60, profile_url, 60, profile_url, "m?s=A%26B"]


def _make_no_wait_provider(transport, **settings) -> Provider:
    """Return a provider with two concurrent workers and sleeping disabled."""
    return Provider(
        "p/{symbol}",
        "m/{symbol}",
        "",
        4,
        transport=transport,
        sleep=lambda _: None,
        **settings,
    )


def test_retries_are_unlimited_by_default():
    provider, _ = _make_scripted_provider([429] * 25 + [200, 200])
    assert [
        call["status"]
        for call in provider.calls_for("A")
        if call["source"] == "profile"
    ] == [429] * 25 + [200]


def test_calls_abandoned_after_max_attempts_are_recorded(spark, tmp_path):
    provider = _make_no_wait_provider(
        lambda url: (429, None) if url == "p/A" else NO_RESPONSE, max_attempts=2
    )
    data_dir = write_tables(tmp_path, watchlist=[("A", None), ("B", None)])
    assert (
        fetching.fetch_provider_replies(spark, data_dir, provider, data_dir).count()
        == 5
    )
    abandoned_df = DataFolder(spark, data_dir).read("abandoned_calls")
    assert collect_sorted_tuples(abandoned_df, "source", "symbol", "attempts") == [
        ("profile", "A", 2)
    ]


def test_token_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    monkeypatch.setenv("QUARTERMILL_TOKEN", "made-up-token")
    provider = Provider("p", "m")
    assert provider.token == "made-up-token" and "made-up-token" not in repr(provider)


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            urllib.error.HTTPError("url", 429, "", {}, io.BytesIO(b"slow")),
            (429, "slow"),
        ),
        (TimeoutError(), NO_RESPONSE),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, failure, expected):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("https://provider.invalid/") == expected


@pytest.mark.parametrize(
    ("rate", "pause", "callers", "wait"), [(0.5, 1, 1, 4), (16, 1, 8, 1), (2, 3, 3, 3)]
)
def test_parallelism_and_delay_are_derived_from_rate_limit(
    spark, rate, pause, callers, wait
):
    rate_settings = {"requests_per_second": rate, "symbol_pause": pause}
    symbols_df = spark.range(100).selectExpr("string(id) AS symbol")
    assert (
        fetch(symbols_df, Provider("p", "m", **rate_settings)).rdd.getNumPartitions()
        == callers
    )
    provider, events = _make_scripted_provider([200, 200], **rate_settings)
    list(provider.calls_for("A"))
    assert events[0] == wait


def test_fetched_responses_are_landed_with_sequential_ids_and_loaded(
    spark, warehouse, tmp_path
):
    responses = {
        "p/A": (200, make_profile_body("Ä Inc")),
        "m/A": (200, make_metric_body(eps=[(quarter(0), 2)])),
    }
    provider = _make_no_wait_provider(lambda url: responses.get(url, NO_RESPONSE))
    data_dir = write_tables(
        tmp_path / "data", watchlist=[("A", None), ("A", None), ("B", None)]
    )
    for _ in range(2):
        assert (
            fetching.fetch_provider_replies(spark, data_dir, provider, data_dir).count()
            == 4
        )
    ids, timestamps = zip(
        *collect_sorted_tuples(
            DataFolder(spark, data_dir).metric_replies(), "response_id", "fetched_at"
        )
    )
    assert ids == (1, 2, 3, 4) and list(timestamps) == sorted(timestamps)
    assert collect_sorted_tuples(
        loads.extract_and_load(spark, data_dir, warehouse.path)
    ) == [
        ("A", "added", "ok", 1, 1, 0),
        ("B", "no_profile", "no_data", 0, 0, 0),
    ]


def test_batched_fetch_lands_every_symbol(spark, tmp_path):
    provider = _make_no_wait_provider(lambda url: (200, url))
    symbols = [f"S{index:02d}" for index in range(30)]
    data_dir = write_tables(tmp_path, watchlist=[(symbol, None) for symbol in symbols])
    fetched_df = fetching.fetch_provider_replies(
        spark, data_dir, provider, data_dir, symbols_per_task=5
    )
    ids, bodies = zip(
        *collect_sorted_tuples(
            DataFolder(spark, data_dir).profile_replies(), "response_id", "body"
        )
    )
    assert ids == tuple(range(1, 31)) and sorted(bodies) == [
        f"p/{symbol}" for symbol in symbols
    ]
    assert fetched_df.count() == 60


def test_interrupted_fetch_resumes_with_pending_symbols(spark, tmp_path, monkeypatch):
    provider = _make_no_wait_provider(lambda url: (200, url))
    batch_files = []
    data_dir = write_tables(
        tmp_path, watchlist=[(f"S{index:02d}", None) for index in range(30)]
    )

    def fail_on_third_batch(symbols_df, *args):
        batch_files.append(set(symbols_df.inputFiles()))
        if len(batch_files) == 3:
            raise InterruptedError
        return fetch(symbols_df, *args)

    monkeypatch.setattr(fetching, "fetch", fail_on_third_batch)
    with pytest.raises(InterruptedError):
        fetching.fetch_provider_replies(
            spark, data_dir, provider, data_dir, symbols_per_task=5
        )
    assert not batch_files[0] & batch_files[1]
    assert (
        0
        < fetching.fetch_provider_replies(spark, data_dir, provider, data_dir).count()
        < 40
    )
    data = DataFolder(spark, data_dir)
    assert collect_sorted_tuples(
        data.metric_replies(), "symbol"
    ) == collect_sorted_tuples(data.watchlist(), "symbol")


def test_response_ids_stay_sequential_after_concurrent_fetch(
    spark, tmp_path, monkeypatch
):
    provider = _make_no_wait_provider(lambda url: (200, url))
    data_dir = write_tables(tmp_path, watchlist=[("A", None), ("B", None)])

    def fetch_after_concurrent_run(*args):
        monkeypatch.undo()
        fetching.fetch_provider_replies(spark, data_dir, provider, data_dir)
        return fetch(*args)

    monkeypatch.setattr(fetching, "fetch", fetch_after_concurrent_run)
    fetching.fetch_provider_replies(spark, data_dir, provider, data_dir)
    assert collect_sorted_tuples(
        DataFolder(spark, data_dir).metric_replies(), "response_id"
    ) == [(1,), (2,), (3,), (4,)]
