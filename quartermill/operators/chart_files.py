"""Render chart tables as PNG files. Spark scales each symbol's points to pixels, then tasks draw and write them."""

from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from quartermill.functions.pictures import CHARACTER_WIDTH, Sheet
from quartermill.functions.shipping import register_module_by_value
from quartermill.operators.charts import HEIGHT, LEFT, STYLES, TOP, WIDTH, Chart
from quartermill.sources.files import get_symbol_folder

register_module_by_value(__name__)

_SUMMARY_COLUMNS = (
    "symbol",
    "chart",
    "points",
    "min_value",
    "max_value",
    "first_period",
    "last_period",
)
_CAPTION_COLUMNS = (
    "symbol",
    "first_period",
    "last_period",
    "high",
    "low",
    "zero_height",
)

_IMAGE_SIZE = (800, 400)
_RIGHT, _BOTTOM = LEFT + WIDTH, TOP + HEIGHT
_AXIS_COLOUR, _ZERO_COLOUR = "#cccccc", "#888888"

# Use more tasks than cores so that slow executors pick up less of the work.
_TASKS_PER_CORE = 2

# The x and y pixel coordinates of one line's points.
_Line = tuple[np.ndarray, np.ndarray]


def write_chart_files(
    chart: Chart, df: DataFrame, name: str, folder_uri: str
) -> DataFrame:
    """Write ``<name>.png`` to a separate folder for each symbol and return one metadata row per file.

    Every action on the result rewrites the files. The writes are idempotent, so tasks are safe to retry.

    Rendering cost barely depends on the number of points, so symbols are repartitioned evenly across all cores.
    Otherwise, Spark would size partitions by bytes and assign most images to a few tasks.
    """
    title = chart.title
    labels = list(chart.labels.values())
    is_scatter = chart.is_scatter

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        canvas = Sheet(*_IMAGE_SIZE)
        background = _draw_background(labels)
        for batch in batches:
            paths, sizes = [], []
            for layout, lines in zip(
                batch.select(_CAPTION_COLUMNS).to_pylist(), _iter_lines(batch["lines"])
            ):
                canvas.reset_to(background)
                _draw_chart(canvas, layout, lines, title, is_scatter)
                folder = get_symbol_folder(layout["symbol"])
                fs.create_dir(f"{root}/{folder}")
                paths.append(f"{folder}/{name}.png")
                with fs.open_output_stream(
                    f"{root}/{paths[-1]}", compression=None
                ) as file:
                    sizes.append(file.write(canvas.as_png()))
            yield pa.record_batch(
                {column: batch[column] for column in _SUMMARY_COLUMNS}
                | {"path": paths, "file_bytes": sizes}
            )

    repartitioned = df.repartition(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism, "symbol"
    )
    layouts = chart.layouts(repartitioned).selectExpr(
        "*", f"'{name}' AS chart", "bigint(size(flatten(lines))) AS points"
    )
    output_schema = layouts.selectExpr(
        *_SUMMARY_COLUMNS, "'' AS path", "0L AS file_bytes"
    ).schema
    return layouts.mapInArrow(write_partition, output_schema.toNullable())


def _iter_lines(column: pa.ListArray) -> Iterator[list[_Line]]:
    """Iterate over each layout's lines as views of the batch, avoiding a Python object per point."""
    lines = column.flatten()
    xs, ys = (lines.flatten().field(axis).to_numpy() for axis in ("x", "y"))
    offsets = accumulate(lines.value_lengths().to_pylist(), initial=0)
    line_views = ((xs[start:end], ys[start:end]) for start, end in pairwise(offsets))
    return (
        list(islice(line_views, count)) for count in column.value_lengths().to_pylist()
    )


def _draw_background(labels: list[str]) -> Sheet:
    """Draw the background shared by all images of a chart: the axes, plus a legend if there are multiple lines."""
    canvas = Sheet(*_IMAGE_SIZE, colours=(_AXIS_COLOUR, _ZERO_COLOUR))
    canvas.line([LEFT, LEFT, _RIGHT], [TOP, _BOTTOM, _BOTTOM], _AXIS_COLOUR, 1)
    if len(labels) > 1:
        for index, (label, (colour, dashes)) in enumerate(zip(labels, STYLES)):
            canvas.line(
                [LEFT + 150 * index, LEFT + 150 * index + 28],
                [46, 46],
                colour,
                2,
                dashes,
            )
            canvas.caption(LEFT + 150 * index + 36, 41, label)
    return canvas


def _draw_chart(
    canvas: Sheet, layout: dict, lines: list[_Line], title: str, is_scatter: bool
) -> None:
    canvas.caption(LEFT, 16, f"{layout['symbol'][:40]}: {title}")
    canvas.caption(LEFT, _BOTTOM + 14, str(layout["first_period"]))
    canvas.caption(
        _RIGHT - 10 * CHARACTER_WIDTH, _BOTTOM + 14, str(layout["last_period"])
    )
    for y, bound in ((TOP, "high"), (_BOTTOM, "low")):
        canvas.caption(0, y - 5, f"{layout[bound]:>9.3g}")
    canvas.rule(LEFT, _RIGHT, layout["zero_height"], _ZERO_COLOUR)
    for (xs, ys), (colour, dashes) in zip(lines, STYLES):
        if is_scatter:
            canvas.dots(xs, ys, colour, 7)
        elif len(xs):
            canvas.line(xs, ys, colour, 2, dashes)
