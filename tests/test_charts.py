"""Tests for the evaluation's chart tables and the SVG images rendered from them."""

from collections import Counter
from xml.etree import ElementTree

from quartermill.operators.charts import Chart
from quartermill.plans import forecasts, forecasts_sql
from tests.support import brute_force
from tests.support.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.made_up import make_dataframe, quarter


def _parse_polylines(svg: str) -> list[list[str]]:
    return [
        line.get("points").split()
        for line in ElementTree.fromstring(svg).iterfind("{*}polyline")
    ]


def test_evaluation_writes_three_chart_tables(spark, awkward_dir, warehouse):
    forecasts.evaluate_forecasts(spark, awkward_dir, warehouse.path)
    assert_matches_sql(
        warehouse.table("growth_chart").read(), forecasts_sql.GROWTH_CHART, awkward_dir
    )
    holdout_rows = list(brute_force.holdout_forecasts(awkward_dir))
    assert_same_rows(
        collect_rows(warehouse.table("forecast_chart").read()),
        holdout_rows,
        relative=1e-7,
    )
    residuals = [
        {name: row[name] for name in ("symbol", "period", "residual")}
        | {"zero_line": 0.0}
        for row in holdout_rows
    ]
    assert_same_rows(
        collect_rows(warehouse.table("residual_chart").read()), residuals, relative=1e-7
    )


def test_single_symbol_evaluation_treats_rmse_tie_as_failure(spark, awkward_dir):
    evaluation_df = forecasts.evaluate_forecasts(spark, awkward_dir, symbol="FLAT")
    assert collect_sorted_tuples(
        evaluation_df, "symbol", "rmse_lr", "rmse_naive", "verdict"
    ) == [("FLAT", 0, 0, "FAILS")]


def test_values_are_scaled_to_plot_area(spark):
    rows = [
        ("A", quarter(8), 3.0),
        ("A", quarter(0), -1.0),
        ("A", quarter(4), 1.0),
        ("FLAT", quarter(0), 0.0),
    ]
    images_df = Chart("test", "A title", {"v": "Value"}).draw(
        make_dataframe(spark, "symbol string, period date, v double", rows)
    )
    polylines_by_symbol = {
        symbol: _parse_polylines(svg)
        for symbol, svg in collect_sorted_tuples(images_df, "symbol", "svg")
    }
    assert polylines_by_symbol == {
        "A": [["80,360", "429,215", "780,70"]],
        "FLAT": [["80,215"]],
    }


def test_renders_three_well_formed_svgs_per_modelled_symbol(spark, awkward_dir):
    histories = brute_force.load_histories(awkward_dir)
    images = collect_sorted_tuples(forecasts.draw_charts(spark, awkward_dir))
    assert Counter(row[0] for row in images) == dict.fromkeys(histories, 3)
    for symbol, chart, point_count, svg in images:
        assert point_count == len(
            histories[symbol]
            if chart == "growth"
            else brute_force.split(histories[symbol])[1]
        )
        assert list(map(len, _parse_polylines(svg))) == [point_count] * (
            3 if chart == "forecast" else 1
        )
        assert ElementTree.fromstring(svg).findtext("{*}text").startswith(f"{symbol}: ")
