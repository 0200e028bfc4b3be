"""Tests that charts are exported as PNG files and that single-symbol runs preserve other symbols' results."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quartermill.functions.pictures import Sheet
from quartermill.operators.chart_files import write_chart_files
from quartermill.operators.charts import HEIGHT, LEFT, STYLES, TOP, WIDTH
from quartermill.plans import forecasts
from quartermill.schemas import TARGET
from tests.support import brute_force
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.comparison import collect_rows, collect_sorted_tuples
from tests.support.made_up import make_dataframe, quarter, write_tables

SYMBOLS = ["ABC", "abc", "ABC ", "../A/B", "日本"]


def _read_pixel_colours(path: Path) -> np.ndarray:
    """Validate a palette PNG's signature and checksums, then return its pixels as ``#rrggbb`` strings."""
    content, chunks, offset = path.read_bytes(), {}, 8
    assert content[:offset] == b"\x89PNG\r\n\x1a\n"
    while offset < len(content):
        end = offset + 8 + int.from_bytes(content[offset : offset + 4], "big")
        assert zlib.crc32(content[offset + 4 : end]) == int.from_bytes(
            content[end : end + 4], "big"
        )
        chunks[content[offset + 4 : offset + 8]], offset = (
            content[offset + 8 : end],
            end + 4,
        )
    width, height = struct.unpack_from(">2I", chunks[b"IHDR"])
    palette = np.array([f"#{colour}" for colour in chunks[b"PLTE"].hex(" ", 3).split()])
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, width + 1
        )[:, 1:]
    ]


@pytest.fixture(scope="module")
def twins_dir(tmp_path_factory) -> str:
    history = [
        row
        for row in generate_edge_case_tables()["financial_metrics"]
        if row[1] == "NO_DEBT"
    ]
    fact_rows = [
        (row[0] * 10 + index, symbol, *row[2:])
        for row in history
        for index, symbol in enumerate(SYMBOLS)
    ]
    return write_tables(tmp_path_factory.mktemp("twins"), financial_metrics=fact_rows)


def test_exports_three_chart_files_per_symbol(spark, twins_dir, tmp_path):
    output_dir = tmp_path / "my charts"
    index_rows = collect_rows(
        forecasts.export_chart_files(spark, twins_dir, str(output_dir))
    )
    chart_index = {(row["symbol"], row["chart"]): row for row in index_rows}
    assert (
        len({row["path"].lower() for row in chart_index.values()})
        == len(list(output_dir.rglob("*.png")))
        == 3 * len(SYMBOLS)
    )
    assert all(
        (output_dir / row["path"]).stat().st_size == row["file_bytes"]
        for row in chart_index.values()
    )

    holdout_rows = [
        row
        for row in brute_force.holdout_forecasts(twins_dir)
        if row["symbol"] == "ABC"
    ]
    expected_charts = {
        "eda_stationarity": (brute_force.load_histories(twins_dir)["ABC"], [TARGET]),
        "ml_residuals": (holdout_rows, ["residual"]),
        "ml_forecast": (holdout_rows, ["actual_eps", "forecast_lr", "forecast_naive"]),
    }
    for chart, (rows, columns) in expected_charts.items():
        entry = chart_index["ABC", chart]
        values = [row[name] for row in rows for name in columns]
        first_period, last_period, y_min, y_max = (
            rows[0]["period"],
            rows[-1]["period"],
            min(0, *values),
            max(0, *values),
        )
        assert entry["path"].endswith(f"/{chart}.png")
        assert (entry["first_period"], entry["last_period"]) == (
            first_period,
            last_period,
        )
        stats = entry["points"], entry["min_value"], entry["max_value"]
        assert stats == pytest.approx((len(values), min(values), max(values)))
        pixels = _read_pixel_colours(output_dir / entry["path"])
        for row in rows:
            x = int(
                LEFT
                + WIDTH * (row["period"] - first_period) / (last_period - first_period)
            )
            y_coords = [
                int(TOP + HEIGHT * (y_max - row[name]) / (y_max - y_min))
                for name in columns
            ]
            assert set(pixels[y_coords, x]) <= {colour for colour, _ in STYLES}


def test_single_symbol_run_preserves_other_results(spark, twins_dir, warehouse):
    def run_jobs(symbol: str | None) -> list[list[tuple]]:
        for job in (
            forecasts.evaluate_forecasts,
            forecasts.draw_charts,
            forecasts.export_chart_files,
        ):
            actual = collect_sorted_tuples(
                job(spark, twins_dir, warehouse.path, symbol), "symbol"
            )
            assert {name for (name,) in actual} == (
                {symbol} if symbol else set(SYMBOLS)
            )
        table_names = (
            "evaluation",
            "growth_chart",
            "forecast_chart",
            "residual_chart",
            "chart_images",
            "chart_index",
        )
        return [
            collect_sorted_tuples(warehouse.table(name).read()) for name in table_names
        ]

    assert run_jobs(None) == run_jobs("abc")
    assert collect_sorted_tuples(
        warehouse.of_symbol("abc").table("evaluation").read(), "symbol"
    ) == [("abc",)]


def test_rendering_small_inputs_uses_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    residuals_df = spark.range(100 * num_cores).selectExpr(
        "concat('S', id) AS symbol", "date'2020-03-31' period", "1D residual"
    )
    index_df = write_chart_files(
        forecasts.RESIDUAL_CHART, residuals_df, "dots", tmp_path.as_uri()
    )
    charts_per_partition = Counter(
        collect_sorted_tuples(index_df.selectExpr("spark_partition_id() AS task"))
    )
    assert (
        charts_per_partition.total()
        == len(list(tmp_path.rglob("dots.png")))
        == 100 * num_cores
    )
    assert max(charts_per_partition.values()) < 100


def test_rendering_does_not_leak_state_between_charts(spark, tmp_path):
    def render_charts(rows: list[tuple], name: str) -> dict[str, bytes]:
        schema = "symbol string, period date, actual_eps double, forecast_lr double, forecast_naive double"
        index_df = write_chart_files(
            forecasts.FORECAST_CHART,
            make_dataframe(spark, schema, rows),
            name,
            tmp_path.as_uri(),
        )
        return {
            row["symbol"]: (tmp_path / row["path"]).read_bytes()
            for row in collect_rows(index_df)
        }

    rows = [
        (
            f"S{symbol_id}",
            quarter(step),
            float(symbol_id * step % 7 - 3),
            0.5 * step if symbol_id % 3 else None,
            float(symbol_id),
        )
        for symbol_id in range(200)
        for step in range(1 + symbol_id % 5)
    ]
    all_images = render_charts(rows, "together")
    subset_images = render_charts([row for row in rows if row[0] > "S95"], "apart")
    assert len(subset_images) == 4 and subset_images.items() <= all_images.items()


def test_drawing_is_clipped_to_canvas_bounds(tmp_path):
    def render_and_crop(margin: int) -> np.ndarray:
        canvas = Sheet(30 + 2 * margin, 20 + 2 * margin)
        path = tmp_path / f"{margin}.png"
        for left, top in ((-5, -3), (18, 15), (-28, 4)):
            canvas.caption(left + margin, top + margin, "AB8")
        canvas.dots(
            np.add([0, 29, -9], margin), np.add([19, 0, 9], margin), "#0072b2", 7
        )
        canvas.line(
            np.add([-6, 36], margin), np.add([10, 10], margin), "#d55e00", 2, (8, 4)
        )
        path.write_bytes(canvas.as_png())
        return _read_pixel_colours(path)[margin : margin + 20, margin : margin + 30]

    assert (render_and_crop(0) == render_and_crop(40)).all()
