"""Small, edge-case-heavy versions of every input table. All data, including the malformed bodies, is synthetic."""

import math
import random
from datetime import date, timedelta
from itertools import accumulate

from tests.support.made_up import (
    make_timestamp,
    make_metric_body,
    make_profile_body,
    quarter,
)

BASE_SYMBOLS = [f"S{index:02d}" for index in range(24)] + [
    "QOVRA.XA",
    "s00",
    "S00 ",
    "Ｚ",
    "𝐙",
    "O'K%<&",
]
SECTORS = ["Tools", "Tools", "Tools", "Tools", "Banks", "Banks", "", "N/A", None]

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "null",
    '"text"',
    "<html>busy</html>",
    '{"name":"Cut","series":{"quar',
]
EDGE_CASE_PROFILE_BODIES = [
    '{"name":null}',
    '{"Name":"Wrong case"}',
    '{"name":7,"industry":["Tools"],"marketCapitalization":"12"}',
    '{"name":"First","name":"Last","marketCapitalization":NaN}',
    '{"name":"Caf\\u00e9 \\"Z\\" ",\n"industry":"Bänke","marketCapitalization":12}',
    '{"name":"Huge","marketCapitalization":-Infinity}',
    '{"name":"Trailing"} and more',
    '[{"name":"In an array"}]',
]
EDGE_CASE_METRIC_BODIES = [
    '{"series":null}',
    '{"series":[]}',
    '{"series":{}}',
    '{"series":{"quarterly":[]}}',
    '{"series":{"quarterly":{}}}',
    '{"series":{"quarterly":{"eps":null}}}',
    '{"series":{"quarterly":{"eps":[{"period":"2024-03-31","v":1}],"roe":"[]"}}}',
    '{"series":{"annual":{"eps":5},"quarterly":{"EPS":[{"period":"2024-03-31","v":1}],'
    '"netMargin":[{"period":"2024-3-31"}]}}}',
    '{"series":{"quarterly":{"eps":5,"eps":[{"period":"2024-03-31","v":1,"v":2}]}}}',
    '{"series":{"quarterly":{"eps":[7,null,{},{"v":1},{"period":2024,"v":2},{"period":"2024-06-30","v":"3"}]}}}',
    make_metric_body(
        eps=[
            (text, 1)
            for text in (
                "2025-02-30",
                "2024-Q4",
                " 2024-03-31",
                "2024-03-31T00:00",
                "0000-01-01",
            )
        ]
    ),
    make_metric_body(
        eps=[("2024-6-30", 1), ("2024-06-30", None), ("2024-06-30", 3)],
        netMargin=[("2024-6-30", 0.5)],
    ),
    make_metric_body(
        eps=[("2024-9-30", math.nan)],
        salesPerShare=[("2024-09-30", 1), ("2024-9-30", 2), ("2024-12-31", 3)],
    ),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    series = _generate_series(rng)
    watchlist_symbols = [*BASE_SYMBOLS[:12], "S00", "NEW0", "NEW1", "NEVER"]
    return {
        "watchlist": [
            (symbol, rng.choice([None, date(2024, 1, 1)]))
            for symbol in watchlist_symbols
        ],
        "companies": _generate_companies([*list(series)[3:], "NO_METRICS"]),
        "financial_metrics": _generate_facts(series, rng),
        "staged_metrics": _simulate_ingestion(_generate_staged_rows(series, rng), rng),
        "profile_responses": _simulate_ingestion(_generate_profile_calls(rng), rng),
        "metric_responses": _simulate_ingestion(_generate_metric_calls(rng), rng),
    }


def _generate_figures(rng: random.Random) -> list[float]:
    ranges = ((8, 12), (0.5, 1.5), (-0.1, 0.3), (0, 2))
    return [round(rng.uniform(*bounds), 4) for bounds in ranges]


def _inject_anomalies(figures: list[float], rng: random.Random) -> list[float | None]:
    anomalies = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.001, -0.7]
    return [
        rng.choice(anomalies) if rng.random() < 0.05 else value for value in figures
    ]


def _generate_series(rng: random.Random) -> dict[str, list[list]]:
    def make_series(length: int) -> list[list]:
        return [[quarter(index), *_generate_figures(rng)] for index in range(length)]

    series = {
        symbol: [
            [row[0], *_inject_anomalies(row[1:], rng)]
            for row in make_series(rng.randint(20, 50))
            if rng.random() > 0.02
        ]
        for symbol in BASE_SYMBOLS
    }
    # A regular quarterly series needs count + 5 input rows to yield count clean rows.
    series |= {
        f"CLEAN{count}": make_series(count + 5) for count in (0, 1, 2, 3, 5, 9, 10, 11)
    }
    series["TWIN"] = series["CLEAN11"]
    series["LONE"] = make_series(1)
    series["NO_DEBT"] = [[*row[:4], 0.0] for row in make_series(24)]
    series["DEBT_UNKNOWN"] = [[*row[:4], None] for row in make_series(24)]
    series["SAME_MARGIN"] = [
        [*row[:3], None if n % 4 == 3 else 0.1, row[4]]
        for n, row in enumerate(make_series(24))
    ]
    series["COLLINEAR"] = [[*row[:4], 2 * row[3]] for row in make_series(24)]
    series["FLAT"] = [[*row[:2], 0.25, *row[3:]] for row in make_series(20)]
    series["ENDS_AT_ZERO"] = [*make_series(19), [quarter(19), 9.0, 0.0, 0.1, 0.5]]
    gap_days = [
        79,
        80,
        100,
        101,
        69,
        80,
        100,
        100,
        100,
        81,
        100,
        99,
        99,
        20,
        30,
        100,
        100,
        119,
    ]
    series["UNEVEN"] = [
        [quarter(0) + timedelta(days), *_generate_figures(rng)]
        for days in accumulate(gap_days, initial=0)
    ]
    series["TWICE_A_QUARTER"] = [
        [date(2010, 1, 20) + timedelta(88 * step), *_generate_figures(rng)]
        for step in range(24)
    ]
    return series


def _generate_companies(symbols: list[str]) -> list[tuple]:
    names = [None, "", "Alpha Works", "Beta Works", "Größe AG"]
    return [
        (
            symbol,
            names[index % 5],
            SECTORS[index % 9],
            SECTORS[index % 9],
            [10.5, 0.0, None][index % 3],
        )
        for index, symbol in enumerate(symbols)
    ]


def _generate_facts(series: dict[str, list[list]], rng: random.Random) -> list[tuple]:
    rows = [
        (symbol, period, "quarterly", *figures)
        for symbol, history in series.items()
        for period, *figures in history
    ]
    base_rows = [row for row in rows if row[0] in BASE_SYMBOLS]
    rows += [
        (*row[:3], *rng.choice([row[3:], _generate_figures(rng), [None, *row[4:]]]))
        for row in rng.sample(base_rows, 60)
    ]
    for symbol in BASE_SYMBOLS[:8]:
        for end in range(3, len(series[symbol]), 4):
            total = sum(row[2] or 0 for row in series[symbol][end - 3 : end + 1])
            total += rng.choice([0, 0.02, -0.02, 0.0201])
            rows.append(
                (
                    symbol,
                    series[symbol][end][0],
                    "annual",
                    40.0,
                    round(total, 4),
                    0.1,
                    None,
                )
            )
    rows += [
        ("YEARLY", quarter(3), "annual", 1.0, 1.0, 1.0, 1.0),
        ("S00", quarter(2), "Quarterly", 1.0, 9.0, 1.0, 1.0),
    ]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_staged_rows(
    series: dict[str, list[list]], rng: random.Random
) -> list[tuple]:
    rows = []
    for symbol in [*BASE_SYMBOLS[::2], *["QOVRA.XA"] * 12, "NEW0"]:
        figures_by_period = {
            period: figures for period, *figures in series.get(symbol, [])
        }
        for _ in range(3):
            # Day 31 is exactly the start of a calendar quarter.
            fetched_at = make_timestamp(
                days=rng.choice([0, 31, 31, 100, 400, 700, rng.uniform(0, 600)])
            )
            for period in map(
                quarter, range(len(figures_by_period) - 3, len(figures_by_period) + 6)
            ):
                figures = _inject_anomalies(
                    figures_by_period.setdefault(period, _generate_figures(rng)), rng
                )
                period_type = rng.choice(["quarterly"] * 9 + ["annual"])
                rows.append(
                    (
                        symbol,
                        fetched_at,
                        None if rng.random() < 0.03 else period,
                        period_type,
                        *figures,
                    )
                )
    for symbol in BASE_SYMBOLS[:10]:
        late_periods = [
            *map(quarter, range(15)),
            quarter(len(series[symbol]) + 2) + timedelta(40),
        ]
        rows += [
            (
                symbol,
                make_timestamp(days=500),
                period,
                "quarterly",
                *_generate_figures(rng),
            )
            for period in late_periods
        ]
    return rows


def _generate_calls(
    symbols: list[str], bodies: list[str | None], rng: random.Random
) -> list[tuple]:
    """Generate one HTTP 200 call per body, often preceded by failed attempts spaced around the retry window."""
    calls = []
    for body in bodies:
        symbol = rng.choice(symbols)
        fetched_at = make_timestamp(
            rng.randrange(0, 7200, 60), days=rng.choice([0, 300, 571, 650])
        )
        while rng.random() < 0.45:
            calls.append(
                (
                    symbol,
                    fetched_at,
                    rng.choice([429, 429, 429, 429, 500, None]),
                    rng.choice([None, body]),
                )
            )
            fetched_at += timedelta(seconds=rng.choice([0, 60, 60, 120, 120.000001]))
        calls.append((symbol, fetched_at, 200, body))
    rng.shuffle(calls)
    return calls


def _generate_profile_calls(rng: random.Random) -> list[tuple]:
    names = ["Alpha Works"] * 3 + ["Beta Works"]
    bodies = [
        make_profile_body(rng.choice(names), rng.choice(SECTORS[:5])) for _ in range(70)
    ]
    calls = _generate_calls(
        [*BASE_SYMBOLS[1:14], *["QOVRA.XA"] * 6, "NEW0"],
        bodies + EDGE_CASE_PROFILE_BODIES + MALFORMED_BODIES,
        rng,
    )
    return calls + [
        (f"ODD{index}", make_timestamp(), 200, body)
        for index, body in enumerate(EDGE_CASE_PROFILE_BODIES)
    ]


def _generate_metric_calls(rng: random.Random) -> list[tuple]:
    def generate_body() -> str:
        start = rng.randrange(15, 50)
        keys = rng.sample(
            ["eps", "salesPerShare", "netMargin", "totalDebtToEquity", "roe"], 4
        )
        periods = {
            key: [
                quarter(start + step) for step in range(9, 0, -1) if rng.random() > 0.1
            ]
            for key in keys
        }
        points = {
            key: [
                (period, _inject_anomalies(_generate_figures(rng), rng)[1])
                for period in periods[key]
            ]
            for key in keys
        }
        return make_metric_body(rng.choice(["quarterly"] * 4 + ["annual"]), **points)

    bodies = (
        [generate_body() for _ in range(50)]
        + EDGE_CASE_METRIC_BODIES
        + MALFORMED_BODIES
    )
    calls = _generate_calls(
        [*BASE_SYMBOLS[2:12], *["QOVRA.XA"] * 5, "NEW0", "s00"], bodies, rng
    )
    edge_case_calls = [
        (f"ODD{index}", make_timestamp(), 200, body)
        for index, body in enumerate(EDGE_CASE_METRIC_BODIES)
    ]
    return [*calls, *edge_case_calls, ("NEW1", make_timestamp(), 429, None)]


def _simulate_ingestion(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Assign row IDs, duplicate some rows and shuffle them to simulate unordered, at-least-once delivery."""
    ingested_rows = [(2**32 + index, *row) for index, row in enumerate(rows)]
    ingested_rows += rng.choices(ingested_rows, k=len(rows) // 5)
    rng.shuffle(ingested_rows)
    return ingested_rows
