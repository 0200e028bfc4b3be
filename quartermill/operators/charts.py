"""Render chart tables as one SVG image per symbol, directly on the executors that hold the data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import (
    array_of,
    comma_separated,
    to_aliased_columns,
    struct_of,
)
from quartermill.functions.numbers import finite

# Colour and dash pattern of the first, second and third line. The styles are colour-blind safe.
STYLES = (("#0072b2", ()), ("#d55e00", (8, 4)), ("#009e73", (2, 3)))

# The plot area, in pixels, within an 800x400 image.
LEFT, TOP, WIDTH, HEIGHT = 80, 70, 700, 290

_ESCAPED_SYMBOL = r"regexp_replace(replace(replace(symbol, '&', '&amp;'), '<', '&lt;'), r'\p{Cntrl}', ' ')"


@dataclass(frozen=True)
class Chart:
    """A chart of up to three columns over ``period``, with a zero line. ``labels`` maps columns to legend labels."""

    name: str
    title: str
    labels: Mapping[str, str]
    is_scatter: bool = False

    def layouts(self, df: DataFrame) -> DataFrame:
        """Compute the extents of each symbol's finite values, and their pixel coordinates as ``lines``.

        Expects one input row per symbol and period.
        """
        values = comma_separated(*map(finite, self.labels))
        extents = to_aliased_columns(
            quarters=f"sort_array(collect_list(struct({comma_separated('period', *self.labels)})))",
            first_period="min(period)",
            last_period="max(period)",
            min_value=f"min(array_min(array({values})))",
            max_value=f"max(array_max(array({values})))",
        )
        return (
            df.groupBy("symbol")
            .agg(*extents)
            .selectExpr(
                "*", "least(min_value, 0D) AS low", "greatest(max_value, 0D) AS high"
            )
            .selectExpr(
                "*",
                f"{_to_y_coordinate('0')} AS zero_height",
                f"{array_of(map(_pixels, self.labels))} AS lines",
            )
            .withColumn("quarters", F.size("quarters"))
        )

    def draw(self, df: DataFrame) -> DataFrame:
        """Render the chart and return one row of ``symbol``, ``chart``, ``points`` and ``svg`` per symbol."""
        frame_exprs = (
            _ESCAPED_SYMBOL,
            "high",
            "low",
            "string(first_period)",
            "string(last_period)",
            "zero_height",
        )
        line_exprs = (
            f"array_join(transform(lines[{index}], pixel -> concat_ws(',', pixel.x, pixel.y)), ' ')"
            for index in range(len(self.labels))
        )
        svg = F.format_string(
            self._template(), *map(F.expr, (*frame_exprs, *line_exprs))
        ).alias("svg")
        return self.layouts(df).select(
            "symbol",
            F.lit(self.name).alias("chart"),
            *to_aliased_columns(points="quarters"),
            svg,
        )

    def _template(self) -> str:
        bottom, right = TOP + HEIGHT, LEFT + WIDTH
        parts = [
            '<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 800 400" font-family="sans-serif" font-size="12">',
            '<rect width="800" height="400" fill="white"/>',
            f'<text x="{LEFT}" y="26" font-size="16">%s: {self.title}</text>',
            f'<text x="{LEFT - 10}" y="{TOP + 4}" text-anchor="end">%.3g</text>',
            f'<text x="{LEFT - 10}" y="{bottom + 4}" text-anchor="end">%.3g</text>',
            f'<text x="{LEFT}" y="{bottom + 24}">%s</text>',
            f'<text x="{right}" y="{bottom + 24}" text-anchor="end">%s</text>',
            f'<path d="M{LEFT} {TOP}V{bottom}H{right}" fill="none" stroke="#ccc"/>',
            f'<path d="M{LEFT} %dH{right}" stroke="#888"/>',
        ]
        for index, (label, (colour, dashes)) in enumerate(
            zip(self.labels.values(), STYLES)
        ):
            pattern = " ".join(map(str, dashes)) or "none"
            style = f'fill="none" stroke="{colour}" stroke-width="2" stroke-dasharray="{pattern}"'
            if self.is_scatter:
                parts.append(
                    f'<marker id="dot{index}" overflow="visible"><circle r="4" fill="{colour}"/></marker>'
                )
                style = f'fill="none" style="marker:url(#dot{index})"'
            parts.append(f'<polyline points="%s" {style}/>')
            if len(self.labels) > 1:
                left = LEFT + 150 * index
                parts.append(
                    f'<path d="M{left} 46h28" {style}/><text x="{left + 36}" y="50">{label}</text>'
                )
        return "".join(parts) + "</svg>"


def _to_y_coordinate(value: str) -> str:
    return f"int({TOP} + {HEIGHT} * nanvl(coalesce(try_divide(high - {value}, high - low), 0.5D), 0.5D))"


def _pixels(column: str) -> str:
    x_fraction = "datediff(point.period, first_period) / greatest(datediff(last_period, first_period), 1)"
    pixel = struct_of(
        x=f"int({LEFT} + {x_fraction} * {WIDTH})", y=_to_y_coordinate(f"point.{column}")
    )
    return f"transform(filter(quarters, point -> {finite(f'point.{column}')} IS NOT NULL), point -> {pixel})"
