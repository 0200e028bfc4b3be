"""Tests that sketches, bootstrap estimates and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from quartermill.operators.sectors import QUANTILES, stratified_symbols
from quartermill.plans import exploration, forecasts
from quartermill.schemas import COMPANIES_SCHEMA, FACTS_SCHEMA, PREDICTORS, TARGET
from tests.support import brute_force
from tests.support.comparison import (
    assert_same_rows,
    collect_rows,
    query_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import make_dataframe, quarter


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, sample_root) -> str:
    """Return the edge-case dataset or the larger sample, which is needed because sketches are exact on small inputs."""
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    sector_by_symbol = brute_force.load_sectors(data_dir)
    for symbol, rows in brute_force.feature_series(data_dir).items():
        for column in (TARGET, *PREDICTORS):
            groups[sector_by_symbol[symbol], column] += [
                row[column] for row in rows if row[column] is not None
            ]
    actual = collect_rows(exploration.approx_feature_quantiles(spark, data_dir))
    assert sorted((row["sector"], row["feature"]) for row in actual) == sorted(
        filter(groups.get, groups)
    )
    for row in actual:
        values = sorted(groups[row["sector"], row["feature"]])
        assert row["value_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == pytest.approx(
            (values[0], values[-1])
        )
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[column] - 1e-12) + 1
            max_rank = bisect_right(values, row[column] + 1e-12)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_month = defaultdict(list)
    for row in query_rows("FROM staged_metrics WHERE period IS NOT NULL", data_dir):
        keys_by_month[row["fetched_at"].date().replace(day=1)].append(
            (row["symbol"], row["period"], row["period_type"])
        )
    actual = collect_sorted_tuples(exploration.approx_fetch_redundancy(spark, data_dir))
    cumulative_keys = set()
    assert [row[:2] for row in actual] == sorted(
        (month, len(keys)) for month, keys in keys_by_month.items()
    )
    for month, _, *estimates in actual:
        cumulative_keys.update(keys_by_month[month])
        exact_counts = [
            len({key[0] for key in keys_by_month[month]}),
            len(set(keys_by_month[month])),
            len(cumulative_keys),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_win_probabilities_match_bootstrap_with_more_resamples(spark, data_dir):
    gains_by_symbol = defaultdict(list)
    for row in brute_force.holdout_forecasts(data_dir):
        gains_by_symbol[row["symbol"]].append(
            (row["actual_eps"] - row["forecast_naive"]) ** 2 - row["residual"] ** 2
        )
    actual = collect_sorted_tuples(
        forecasts.bootstrap_verdict_confidence(spark, data_dir)
    )
    assert [row[:2] for row in actual] == sorted(
        (symbol, len(gains)) for symbol, gains in gains_by_symbol.items()
    )
    for symbol, test_size, mean_gain, probability in actual:
        bootstrap_means = (
            np.random.default_rng(0)
            .choice(gains_by_symbol[symbol], (40_000, test_size))
            .mean(axis=1)
        )
        assert mean_gain == pytest.approx(
            np.mean(gains_by_symbol[symbol]), abs=1e-9, rel=1e-7
        )
        assert probability == pytest.approx((bootstrap_means > 1e-12).mean(), abs=0.04)


def test_stratified_sample_selects_ten_percent_per_sector_with_full_histories(
    spark, data_dir, warehouse
):
    series = brute_force.feature_series(data_dir)
    sector_by_symbol = brute_force.load_sectors(data_dir)
    sector_sizes = Counter(sector_by_symbol[symbol] for symbol in series)
    sampled_rows = collect_sorted_tuples(
        exploration.sample_symbols_by_sector(spark, data_dir, warehouse.path)
    )
    sample_sizes = Counter(row[1] for row in sampled_rows)
    assert sample_sizes == {
        sector: -(-size // 10) for sector, size in sector_sizes.items()
    }
    for symbol, *details in sampled_rows:
        sector = sector_by_symbol[symbol]
        assert details == [
            sector,
            sector_sizes[sector],
            len(series[symbol]),
            sector_sizes[sector] / sample_sizes[sector],
        ]
    sampled_symbols = {row[0] for row in sampled_rows}
    expected_rows = [
        row
        for row in query_rows("FROM financial_metrics", data_dir)
        if row["symbol"] in sampled_symbols
    ]
    assert_same_rows(
        collect_rows(warehouse.table("sampled_metrics").read()), expected_rows
    )


def test_stratified_sample_is_deterministic_per_seed_and_unbiased_by_name(spark):
    facts_df = make_dataframe(
        spark,
        FACTS_SCHEMA,
        [
            (n, f"{n:04d}", quarter(0), "quarterly", 1.0, 1.0, 1.0, 1.0)
            for n in range(5000)
        ],
    )
    companies_df = make_dataframe(spark, COMPANIES_SCHEMA, [])
    base_sample, repartitioned_sample, reseeded_sample = (
        collect_sorted_tuples(
            stratified_symbols(
                facts_df.repartition(num_partitions), companies_df, 10, seed
            ),
            "symbol",
        )
        for num_partitions, seed in ((1, 42), (7, 42), (1, 43))
    )
    assert base_sample == repartitioned_sample != reseeded_sample
    assert all(
        60 < count < 140
        for count in Counter(symbol[0] for (symbol,) in base_sample).values()
    )
