"""Boundary tests that check reports against hand-computed values on both sides of each threshold."""

import math
from datetime import date, timedelta
from itertools import accumulate

import pytest

from quartermill.plans import (
    exploration,
    features,
    fetching,
    forecasts,
    history,
    replies,
)
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import (
    make_timestamp,
    make_metric_body,
    quarter,
    write_tables,
)

EARNINGS = (1, 2, 3, 4, 6)
SALES = (10, 10, 10, 10, 15)

# Five dates per symbol. Each symbol is named "<days from fourth to last date>/<days from first to last date>".
DATES = {
    f"{qoq_days}/{yoy_days}": [
        date(2020, 1, 1) + timedelta(offset)
        for offset in (0, 90, 180, yoy_days - qoq_days, yoy_days)
    ]
    for qoq_days, yoy_days in ((79, 349), (80, 350), (100, 380), (101, 381))
}


def _make_fact_rows(*rows: tuple) -> list[tuple]:
    """Prepend a sequential ID to each (symbol, period, period type, *metrics) row and pad omitted metrics with nulls."""
    return [(row_id, *row, *[None] * (7 - len(row))) for row_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def spaced_dir(tmp_path_factory) -> str:
    rows = [
        (symbol, period, "quarterly", sales, eps)
        for symbol in DATES
        for period, sales, eps in zip(DATES[symbol], SALES, EARNINGS)
    ]
    responses = [
        (
            symbol,
            make_timestamp(1),
            200,
            make_metric_body(roe=list(zip(periods, EARNINGS))),
        )
        for symbol, periods in DATES.items()
    ]
    responses += [
        ("80/350", make_timestamp(2), 200, "cut off"),
        ("100/380", make_timestamp(), 200, make_metric_body(old=[(quarter(0), 1)])),
    ]
    response_rows = [
        (response_id, *response) for response_id, response in enumerate(responses)
    ]
    data_dir = tmp_path_factory.mktemp("spaced")
    return write_tables(
        data_dir,
        financial_metrics=_make_fact_rows(*rows),
        metric_responses=response_rows,
        companies=[],
    )


def test_series_gaps_and_runs_at_interval_boundaries(spark, spaced_dir):
    gaps = collect_sorted_tuples(
        exploration.series_gaps(spark, spaced_dir),
        "symbol",
        "days",
        "kind",
        "has_target",
    )
    assert gaps == [("101/381", 101, "gap", True), ("79/349", 79, "short", True)]
    runs = collect_sorted_tuples(
        exploration.series_coverage(spark, spaced_dir),
        "symbol",
        "runs",
        "longest_run",
        "missing_debt",
    )
    assert runs == [
        ("100/380", 1, 5, 5),
        ("101/381", 2, 4, 5),
        ("79/349", 2, 4, 5),
        ("80/350", 1, 5, 5),
    ]


def test_metric_growth_uses_latest_valid_response(spark, spaced_dir):
    growth_df = replies.growth_for_all_metrics(spark, spaced_dir).filter(
        "v = 6 OR metric <> 'roe'"
    )
    assert collect_sorted_tuples(growth_df, "symbol", "growth_qoq", "growth_yoy") == [
        ("100/380", 0.5, 5),
        ("101/381", None, None),
        ("79/349", None, None),
        ("80/350", 0.5, 5),
    ]


def test_baseline_errors(spark, spaced_dir):
    expected_errors = pytest.approx((1, 2, 5, 100 * 2 / 6, 100 * 5 / 6))
    actual = collect_sorted_tuples(forecasts.baseline_errors(spark, spaced_dir))
    assert {row[0]: row[1:] for row in actual} == {
        "100/380": expected_errors,
        "80/350": expected_errors,
    }


def test_growth_leaders(spark, spaced_dir, tmp_path):
    columns = ("quarter", "place", "symbol", "sales_growth_yoy", "candidates")
    actual = collect_sorted_tuples(
        exploration.sector_growth_leaders(spark, spaced_dir), *columns
    )
    assert actual == [("2020Q4", 1, "80/350", 0.5, 1), ("2021Q1", 1, "100/380", 0.5, 1)]
    sales = {"A": 3, "B": 3, "C": 4}
    rows = [
        (symbol, quarter(n), "quarterly", sales[symbol] if n == 4 else 2)
        for symbol in sales
        for n in range(5)
    ]
    tied_dir = write_tables(
        tmp_path, financial_metrics=_make_fact_rows(*rows), companies=[]
    )
    actual = collect_sorted_tuples(
        exploration.sector_growth_leaders(spark, tied_dir, places=2), *columns
    )
    assert actual == [("2011Q1", 1, "C", 1, 3), ("2011Q1", 2, "A", 0.5, 3)]


def test_trailing_averages_and_imputation_errors(spark, tmp_path):
    rows = [
        ("A", quarter(n), "quarterly", None, None, margin)
        for n, margin in enumerate([1, 3, None, None, 8, 4])
    ]
    data_dir = write_tables(tmp_path, financial_metrics=_make_fact_rows(*rows))
    averages = collect_sorted_tuples(
        features.trailing_averages(spark, data_dir),
        "period",
        "frame_rows",
        "avg_net_margin",
    )
    assert [row[1:] for row in averages] == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 4),
        (5, 5),
    ]
    errors_df = exploration.imputation_backtest(spark, data_dir).filter(
        "figure = 'net_margin'"
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(errors_df, "method", "cases", "mae", "rmse")
    } == {
        "trailing_mean": pytest.approx(
            (3, (2 + 6 + 1.5) / 3, math.sqrt((4 + 36 + 2.25) / 3))
        ),
        "last_value": pytest.approx((3, (2 + 5 + 4) / 3, math.sqrt((4 + 25 + 16) / 3))),
        "zero": pytest.approx((3, (3 + 8 + 4) / 3, math.sqrt((9 + 64 + 16) / 3))),
    }


def test_symbol_requires_at_least_ten_clean_rows(spark, tmp_path):
    rows = [
        (str(length), quarter(n), "quarterly", 1, 1, 1, 1)
        for length in (14, 15)
        for n in range(length)
    ]
    reasons_df = exploration.feature_loss_reasons(
        spark, write_tables(tmp_path, financial_metrics=_make_fact_rows(*rows))
    )
    assert collect_sorted_tuples(reasons_df) == [
        (2010, "no_yoy", 8, 2, 1),
        *(
            (year, reason, 4, 1, 0.5)
            for year in (2011, 2012)
            for reason in ("too_few_rows", "used")
        ),
        (2013, "no_target", 2, 2, 2 / 5),
        (2013, "too_few_rows", 1, 1, 1 / 5),
        (2013, "used", 2, 1, 2 / 5),
    ]


def test_stationarity_statistic(spark, tmp_path):
    # The mean change is 3/5 after growth 0 and -1/2 after growth 1. The residual sum of squares is 2.2.
    growth = [0, 0, 0, 0] + [0, 0, 1, 1, 0, 0, 1, 1, 0, 1]
    earnings = accumulate(growth, lambda eps, rate: eps * (1 + rate), initial=1)
    rows = [
        ("A", quarter(n), "quarterly", 1, eps, 1, 1) for n, eps in enumerate(earnings)
    ]
    actual = collect_sorted_tuples(
        forecasts.stationarity_test(
            spark, write_tables(tmp_path, financial_metrics=_make_fact_rows(*rows))
        )
    )
    expected_statistic = -1.1 / math.sqrt(2.2 / 7 * (1 / 5 + 1 / 4))
    assert actual == [
        ("A", 9, pytest.approx(-1.1), pytest.approx(expected_statistic), True)
    ]


def test_as_of_cutoff_is_exclusive(spark, tmp_path):
    fetches = [
        (make_timestamp(-0.000001, days=31), quarter(0), 1),
        (make_timestamp(days=31), quarter(1), 2),
        (make_timestamp(days=31), quarter(1), 3),
    ]
    staged_rows = [
        (n, "A", fetched_at, period, "quarterly", 0, eps, 0, 0)
        for n, (fetched_at, period, eps) in enumerate(fetches)
    ]
    cutoffs = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 2)]
    snapshots_df = history.metrics_as_of(
        spark, write_tables(tmp_path, staged_metrics=staged_rows), cutoffs
    )
    assert collect_sorted_tuples(snapshots_df, "as_of", "eps", "periods_known") == [
        (cutoffs[1], 1, 1),
        (cutoffs[2], 3, 2),
    ]


def test_restatements_use_latest_non_missing_value(spark, tmp_path):
    key = ("A", quarter(0), "quarterly")
    staged_rows = [
        (1, "A", make_timestamp(0), *key[1:], 9, -1, 0.5, 7),
        (2, "A", make_timestamp(1), *key[1:], 10, math.nan, None, 7),
    ]
    fact_rows = _make_fact_rows((*key, 10, -2, None, 7), (*key, 1))
    restatements_df = history.ignored_restatements(
        spark,
        write_tables(tmp_path, financial_metrics=fact_rows, staged_metrics=staged_rows),
    )
    actual = collect_sorted_tuples(
        restatements_df, "figure", "latest_value", "kind", "relative_change"
    )
    assert actual == [("eps", -1, "restated", 0.5), ("net_margin", 0.5, "filled", None)]


def test_period_is_flagged_only_if_no_response_has_an_eps_entry(spark, tmp_path):
    first_body = make_metric_body(
        netMargin=[("2024-03-31", 1), ("2024-6-30", 1)],
        salesPerShare=[("2024-06-30", None)],
    )
    second_body = make_metric_body(
        eps=[("2024-3-31", None)],
        netMargin=[("2024-06-30", 1)],
        roe=[("2024-09-30", 1)],
    )
    response_rows = [
        (1, "A", make_timestamp(), 200, first_body),
        (1, "A", make_timestamp(), 200, first_body),
        (2, "A", make_timestamp(), 200, second_body),
    ]
    missing_eps_df = replies.periods_without_eps(
        spark, write_tables(tmp_path, metric_responses=response_rows)
    )
    assert collect_sorted_tuples(missing_eps_df) == [
        ("A", date(2024, 6, 30), True, True, False, 2)
    ]


def test_response_is_stale_only_when_older_than_100_days(spark, tmp_path):
    response_rows = [
        (1, "FRESH", make_timestamp(), 200, make_metric_body()),
        (2, "STALE", make_timestamp(-0.000001), 200, make_metric_body()),
    ]
    response_rows += [
        (3, "STALE", make_timestamp(days=99), 429, None),
        (4, "BROKEN", make_timestamp(days=99), 200, "[]"),
    ]
    watchlist_rows = [
        (symbol, None) for symbol in ("FRESH", "STALE", "BROKEN", "NEW", "NEW")
    ]
    data_dir = write_tables(
        tmp_path, metric_responses=response_rows, watchlist=watchlist_rows
    )
    assert collect_sorted_tuples(
        fetching.refetch_worklist(spark, data_dir, run_at=make_timestamp(days=100))
    ) == [
        ("BROKEN", "never_usable", 1, None, 200),
        ("NEW", "never_fetched", 0, None, None),
        ("STALE", "stale", 2, make_timestamp(-0.000001), 429),
    ]
