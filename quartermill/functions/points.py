"""Reshape the ``(period, v)`` data points of a response. All operations run within a single row, without a shuffle."""

from quartermill.functions.dates import parse_period
from quartermill.functions.expressions import let, comma_separated, struct_of
from quartermill.functions.numbers import finite
from quartermill.schemas import METRIC_FIELDS, METRIC_COLUMNS, METRIC_KEYS


def split_dated_and_undated(metrics: str) -> str:
    """Split a response's earnings points into a struct of two arrays, by whether their period is a valid date.

    ``offers`` holds one candidate record per date, with the ``period`` and the four metrics. ``undated`` holds the
    ``position``, ``period_text`` and ``v`` of points with an invalid period, and is null if every point produced a
    candidate.
    """
    earnings = f"{metrics}['{METRIC_KEYS['eps']}']"
    undated = (
        f"if(size(offered) < size({earnings}), {_get_undated_points(earnings)}, NULL)"
    )
    return let(
        "offered",
        _align_metrics_by_period(metrics),
        struct_of(offers="offered", undated=undated),
    )


def _align_metrics_by_period(metrics: str) -> str:
    """Left-join the other metrics to earnings on period text, keeping the smallest text for each parsed date.

    ``map_zip_with`` lists the keys of its first map first, so each metric's values align with the earnings keys.
    Values with unmatched keys come last, get a null date and are dropped.
    """
    metric_maps = {
        name: _first_value_by_period_text(f"{metrics}['{METRIC_KEYS[name]}']")
        for name in METRIC_COLUMNS
    }
    aligned = {
        name: f"map_zip_with(earnings, {metric_maps[name]}, (text, own, v) -> v)"
        for name in METRIC_COLUMNS
    }
    metric_values = (
        f"map_values({metric_map})"
        for metric_map in (aligned | {"eps": "earnings"}).values()
    )
    dates = f"transform(map_keys(earnings), text -> {parse_period('text')})"
    zipped = (
        f"arrays_zip({comma_separated(dates, 'map_keys(earnings)', *metric_values)})"
    )
    entries = f"cast({zipped} AS array<struct<period date, period_text string, {METRIC_FIELDS}>>)"
    return let("earnings", metric_maps["eps"], _deduplicate_by_period(entries))


def _get_undated_points(points: str) -> str:
    entry = struct_of(position="place", period_text="point.period", v=finite("point.v"))
    is_undated = f"{parse_period('point.period')} IS NULL"
    return f"array_compact(transform({points}, (point, place) -> if({is_undated}, {entry}, NULL)))"


def _first_value_by_period_text(points: str) -> str:
    """Map each period text to the value of its first point, even if that value is null and a later one is not."""
    indexed = "transform(points, (point, place) -> struct(point.period AS period, place, point.v AS v))"
    deduplicated = f"transform({_deduplicate_by_period(indexed)}, point -> struct(point.period AS period, point.v AS v))"
    has_unique_periods = "size(array_except(points.period, array(NULL))) = size(points)"
    return let(
        "points",
        f"coalesce({points}, array())",
        f"map_from_entries(if({has_unique_periods}, points, {deduplicated}))",
    )


def _deduplicate_by_period(entries: str) -> str:
    """Keep the smallest struct in an array for each non-null ``period``, which must be the first field."""
    is_first_in_period = "entry.period IS DISTINCT FROM get(ordered, place - 1).period"
    return let(
        "ordered",
        f"sort_array({entries})",
        f"filter(ordered, (entry, place) -> {is_first_in_period})",
    )
