"""Tests for the feature views, using a small hand-verified dataset."""

import pytest

from quartermill.operators.features import build_feature_rows, quarterly_series
from quartermill.plans import features
from quartermill.schemas import FACTS_SCHEMA, FEATURE_VALUES, PREDICTORS, SERIES_KEY
from tests.support.comparison import (
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import make_dataframe, quarter

# (quarter index, sales, earnings, margin, debt). Quarter 6 is missing.
REPORTED_FIGURES = [
    (0, 10.0, 1.0, None, 0.5),
    (1, 11.0, 1.1, 0.2, None),
    (2, 12.0, 0.0, None, None),
    (3, 13.0, -0.5, 0.3, 0.7),
    (4, 12.0, -0.25, None, 0.8),
    (5, 0.0, 0.5, 0.4, None),
    (7, 15.0, 1.0, None, 0.9),
    (8, 16.0, 1.5, None, None),
    (9, 18.0, None, None, None),
    (10, 20.0, 2.0, None, None),
    (11, 24.0, 3.0, None, None),
]

# (earnings, target, year-over-year sales growth, earnings momentum, margin, debt) for the same quarters.
EXPECTED_FEATURES = [
    (1.0, 0.1, None, None, None, 0.5),
    (1.1, -1.0, None, 0.1, 0.2, 0.5),
    (0.0, None, None, -1.0, 0.2, 0.5),
    (-0.5, -0.5, None, None, 0.3, 0.7),
    (-0.25, -3.0, 0.2, -0.5, 0.25, 0.8),
    (0.5, 1.0, -1.0, -3.0, 0.4, 0.75),
    (1.0, 0.5, None, None, 0.35, 0.9),
    (1.5, None, None, 0.5, 0.35, 0.8),
    (None, None, None, None, 0.4, 0.85),
    (2.0, 0.5, None, None, 0.4, 0.9),
    (3.0, None, 0.6, 0.5, None, 0.9),
]

FACT_ROWS = [
    (10 + index, "A", quarter(index), "quarterly", *metrics)
    for index, *metrics in REPORTED_FIGURES
]
FEATURE_ROWS = [
    dict(zip((*SERIES_KEY, *FEATURE_VALUES), ("A", quarter(reported[0]), *values)))
    for reported, values in zip(REPORTED_FIGURES, EXPECTED_FEATURES)
]


def _compute_features(spark, fact_rows: list[tuple]):
    return build_feature_rows(
        quarterly_series(make_dataframe(spark, FACTS_SCHEMA, fact_rows))
    )


def test_features_match_hand_computed_values(spark):
    assert_same_rows(collect_rows(_compute_features(spark, FACT_ROWS)), FEATURE_ROWS)


def test_features_ignore_annual_rows_duplicates_other_symbols_and_row_order(spark):
    extra_rows = [
        (1, "A", quarter(3), "annual", 46.0, 1.6, 0.9, 0.1),
        (99, "A", quarter(2), "quarterly", 5.0, 5.0, 5.0, 5.0),
        (2, "a", quarter(6), "quarterly", 5.0, 5.0, 5.0, 5.0),
    ]
    actual_df = _compute_features(spark, extra_rows + FACT_ROWS[::-1])
    assert_same_rows(
        [row for row in collect_rows(actual_df) if row["symbol"] == "A"], FEATURE_ROWS
    )


@pytest.mark.parametrize("known", [3, 7])
def test_predictors_do_not_leak_future_quarters(spark, known):
    columns = (*SERIES_KEY, *PREDICTORS)
    as_of_df = _compute_features(spark, FACT_ROWS[:known]).select(*columns)
    assert_same_rows(
        collect_rows(as_of_df),
        [{name: row[name] for name in columns} for row in FEATURE_ROWS[:known]],
    )


def test_views_are_queryable_and_replaced_on_rerun(spark):
    for rows in (FACT_ROWS, FACT_ROWS[:3]):
        features.publish_views(make_dataframe(spark, FACTS_SCHEMA, rows))
        assert spark.sql("SELECT * FROM v_model_features").count() == len(rows)
    assert collect_sorted_tuples(
        spark.sql("SELECT eps, net_margin FROM v_preprocessed_data")
    ) == [(0, 0.2), (1, None), (1.1, 0.2)]


@pytest.mark.parametrize(
    ("job", "newest_first"),
    [
        (features.preview_latest_features, True),
        (features.symbol_features, False),
        (features.select_training_rows, False),
    ],
)
def test_rows_are_sorted_by_period(spark, awkward_dir, job, newest_first):
    periods = [row.period for row in job(spark, awkward_dir).collect()]
    assert periods and periods == sorted(periods, reverse=newest_first)


@pytest.mark.parametrize(
    ("symbol", "is_known"),
    [("O'K%<&", True), ("S0%", False), ("x' OR '1' = '1", False)],
)
def test_symbol_lookup_treats_input_as_literal(spark, awkward_dir, symbol, is_known):
    assert (
        bool(features.symbol_features(spark, awkward_dir, symbol).collect()) == is_known
    )


def test_temporal_split_writes_train_test_and_excluded_symbols(
    spark, awkward_dir, warehouse
):
    features.temporal_split(spark, awkward_dir, warehouse.path)
    train_df, test_df = (
        warehouse.table(name).read().filter("symbol = 'CLEAN10'")
        for name in ("train_set", "test_set")
    )
    assert train_df.count() == 8
    assert collect_sorted_tuples(test_df, "position") == [(9,), (10,)]
    excluded = dict(
        collect_sorted_tuples(
            warehouse.table("symbols_left_out").read(), "symbol", "clean_rows"
        )
    )
    assert (excluded["CLEAN9"], excluded["LONE"]) == (9, 0)
    assert "CLEAN10" not in excluded


def test_scaling_statistics_are_saved_for_scoring(spark, awkward_dir, warehouse):
    scaled_df = features.standardized_features(spark, awkward_dir, warehouse.path)
    stats_df = warehouse.table("feature_scaling").read()
    assert collect_sorted_tuples(stats_df, "symbol") == collect_sorted_tuples(
        scaled_df.select("symbol").distinct()
    )
    assert collect_sorted_tuples(
        stats_df.filter("symbol = 'NO_DEBT'"), "deviation_total_debt_to_equity"
    ) == [(0,)]
