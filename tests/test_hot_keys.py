"""Tests that the code paths for skewed keys return the same results as the default paths."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quartermill.operators import runs
from quartermill.operators.fetch_log import build_retry_chains
from quartermill.operators.keys import symbol_filter
from quartermill.operators.ranking import compute_average_ranks, compute_exact_medians
from quartermill.plans import features_sql
from quartermill.plans.features import refresh_changed_features
from quartermill.streaming.features import stream_features
from tests.support.comparison import assert_matches_sql, collect_sorted_tuples
from tests.support.made_up import make_timestamp, make_dataframe

CALLS_SCHEMA = (
    "source string, response_id bigint, symbol string, fetched_at timestamp, status int"
)


@pytest.fixture(scope="module")
def calls(spark):
    """Ten hours of synthetic API calls, with duplicates, a third of calls at one timestamp, and a long retry chain."""
    rng = random.Random(3)
    rows = []
    for response_id in range(3000):
        minute = rng.choice([400, rng.randrange(600), rng.randrange(600)])
        status = 429 if 100 < minute < 300 else rng.choice([429, 429, 429, 200, None])
        rows.append(
            (
                "metric",
                response_id,
                rng.choice(["HOT"] * 8 + ["A", "B"]),
                make_timestamp(minute * 60),
                status,
            )
        )
    # Adaptive query execution would otherwise coalesce these small partitions into one.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return make_dataframe(session, CALLS_SCHEMA, rows + rows[:200])


def test_skew_filter_selects_only_skewed_symbols(calls, monkeypatch):
    assert runs.build_skewed_symbol_filter(calls) is None
    assert collect_sorted_tuples(
        calls.filter(runs.build_skewed_symbol_filter(calls, 1000))
        .select("symbol")
        .distinct()
    ) == [("HOT",)]
    monkeypatch.setattr(runs, "MAX_LISTED_SYMBOLS", 0)
    assert (
        calls.filter(runs.build_skewed_symbol_filter(calls, 1000)).count()
        == calls.count()
    )


def test_symbol_filter_applies_only_within_broadcast_limit(calls):
    incoming_df = calls.filter("symbol = 'A'")
    assert calls.transform(symbol_filter(incoming_df)).count() == incoming_df.count()
    assert calls.transform(symbol_filter(incoming_df, max_bytes=10)) is calls


def test_symbol_filter_broadcasts_many_symbols_but_not_an_oversized_symbol(spark):
    df = spark.range(4000).selectExpr("concat('O\\'', id) AS symbol", "id")
    assert [
        df.transform(symbol_filter(df.filter(f"id < {size}"))).count()
        for size in (0, 3000)
    ] == [0, 3000]
    assert df.transform(symbol_filter(df.selectExpr("repeat('A', 65) AS symbol"))) is df


def test_retry_chains_are_merged_across_partitions(calls):
    assert collect_sorted_tuples(
        build_retry_chains(calls, F.col("symbol") == "HOT")
    ) == collect_sorted_tuples(build_retry_chains(calls, None))


def test_versions_are_merged_across_partitions(calls):
    run_spec = runs.build_unchanged_run_spec(["symbol"], "response_id", ["status"])
    columns = (
        "symbol",
        "version",
        "opening.response_id",
        "closing.fetched_at",
        "size",
        "next_start",
    )
    assert collect_sorted_tuples(
        run_spec.runs(calls, F.lit(True)), *columns
    ) == collect_sorted_tuples(run_spec.runs(calls, None), *columns)


def _generate_value_groups() -> dict[str, list[float]]:
    rng = random.Random(4)
    return {
        "spread": [rng.gauss(1, 1) for _ in range(3000)],
        "narrow": [1 + rng.random() * 1e-6 for _ in range(501)] + [1.1],
        "mostly one value": [0.1] * 900
        + [rng.uniform(0.099, 0.101) for _ in range(100)],
        "around zero": [-2.0, -0.0, 0.0, 5e-324, 1e300, 1e308],
        "far apart": [-1e9, 3.0],
        "single": [7.0],
    }


@pytest.fixture(scope="module")
def values(spark):
    return make_dataframe(
        spark,
        "name string, value double",
        [
            (name, value)
            for name, group in _generate_value_groups().items()
            for value in group
        ],
    )


@pytest.mark.parametrize("max_band", [5, 100_000])
def test_medians_are_exact_for_any_max_band_size(values, max_band):
    groups = _generate_value_groups() | {
        "all": [value for group in _generate_value_groups().values() for value in group]
    }
    actual_df = compute_exact_medians(values, ["name"], "array(name, 'all')", max_band)
    assert collect_sorted_tuples(actual_df) == sorted(
        (name, statistics.median(group)) for name, group in groups.items()
    )


def test_median_treats_nan_and_infinity_as_largest(spark):
    values_df = make_dataframe(
        spark,
        "name string, value double",
        [("A", value) for value in (math.nan, 1.0, 2.0, 3.0, math.inf)],
    )
    assert collect_sorted_tuples(
        compute_exact_medians(values_df, ["name"], "array(name)")
    ) == [("A", 3.0)]


def test_tied_values_get_average_rank(values):
    sorted_groups = {
        name: sorted(group) for name, group in _generate_value_groups().items()
    }
    expected = {
        (name, value, group.index(value) + (group.count(value) + 1) / 2)
        for name, group in sorted_groups.items()
        for value in group
    }
    assert collect_sorted_tuples(compute_average_ranks(values, ["name"])) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (refresh_changed_features, features_sql.FEATURE_CHANGES),
        (stream_features, features_sql.FEATURES_WITH_STAGED_ROWS),
    ],
    ids=["batch", "stream"],
)
def test_features_are_correct_when_changed_symbols_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(symbol_filter, "__defaults__", (0,))
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)
