"""Tests that incremental evaluation refits only changed symbols and matches a full refresh. All data is synthetic."""

import random

import pytest

from quartermill.operators import symbol_models
from quartermill.plans import forecasts
from quartermill.plans.features import publish_views
from quartermill.schemas import FACTS_SCHEMA
from quartermill.sources.warehouse import Warehouse
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.made_up import make_dataframe, quarter


def _make_quarterly_facts_df(spark, symbols: str, quarter_indices: range):
    rng = random.Random(f"{symbols} {quarter_indices}")
    keys = [
        (ord(symbol) * 100 + index, symbol, quarter(index))
        for symbol in symbols
        for index in quarter_indices
    ]
    return make_dataframe(
        spark,
        FACTS_SCHEMA,
        [(*key, "quarterly", *(rng.uniform(1, 2) for _ in range(4))) for key in keys],
    )


def _assert_matches_full_refresh(facts, warehouse) -> None:
    expected_warehouse = Warehouse(warehouse.spark)
    forecasts.evaluate(publish_views(facts.read()), expected_warehouse)
    for name in forecasts.EVALUATION_TABLES:
        assert_same_rows(
            collect_rows(warehouse.table(name).read()),
            collect_rows(expected_warehouse.table(name).read()),
        )


@pytest.fixture
def facts(spark, warehouse):
    """Create a fact table with three symbols and run the initial evaluation."""
    table = warehouse.table("financial_metrics")
    table.replace(_make_quarterly_facts_df(spark, "ABC", range(20)))
    forecasts.refresh_evaluation(table, warehouse)
    return table


def test_only_symbols_with_new_quarters_are_refitted(
    spark, facts, warehouse, monkeypatch
):
    refitted_symbols = []
    original_fit = symbol_models.fitted

    def fit_spy(histories_df):
        refitted_symbols.append(
            {row.symbol for row in histories_df.select("symbol").collect()}
        )
        return original_fit(histories_df)

    monkeypatch.setattr(symbol_models, "fitted", fit_spy)
    facts.append(_make_quarterly_facts_df(spark, "BD", range(20, 26)))
    forecasts.refresh_evaluation(facts, warehouse)
    forecasts.refresh_evaluation(facts, warehouse)
    assert refitted_symbols == [{"B", "D"}, set()]
    _assert_matches_full_refresh(facts, warehouse)


def test_overwritten_fact_table_triggers_full_refresh(facts, warehouse):
    facts.replace(facts.read().filter("symbol <> 'A'"))
    forecasts.refresh_evaluation(facts, warehouse)
    _assert_matches_full_refresh(facts, warehouse)


def test_refresh_overwrites_results_written_by_another_job(facts, warehouse):
    warehouse.publish("growth_chart", warehouse.table("growth_chart").read().limit(1))
    forecasts.refresh_evaluation(facts, warehouse)
    _assert_matches_full_refresh(facts, warehouse)
