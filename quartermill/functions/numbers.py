"""Numeric SQL expressions for metrics and forecast errors. None of them raises under ANSI mode."""

from pyspark.sql import Column

from quartermill.functions.expressions import to_column_map, let
from quartermill.schemas import METRIC_COLUMNS

# Differences and standard deviations below this are treated as floating-point error.
EPSILON = 1e-9


def finite(value: str) -> str:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def nullify_non_finite_metrics() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces non-finite metric values with null."""
    return to_column_map(**{name: finite(name) for name in METRIC_COLUMNS})


def growth_rate(old: str, new: str) -> str:
    """Compute the change relative to the signed old value, or null if that is zero."""
    return f"try_divide({new} - {old}, {old})"


def z_score(value: str, mean: str, stddev: str) -> str:
    """Compute the z-score, or 0 for a constant column."""
    return f"if({stddev} < {EPSILON}, 0D, ({value} - {mean}) / {stddev})"


def magnitude_bucket(value: str, buckets_per_doubling: int) -> str:
    """Map a value to a non-decreasing, log-scale integer bucket, with ``buckets_per_doubling`` per power of two."""
    positive_exponent = f"(least(log2(abs({value})), 1024D) + 1076)"
    return f"if({value} = 0, 0L, if({value} < 0, -1, 1) * floor({positive_exponent} * {buckets_per_doubling}))"


def array_median(values: str) -> str:
    """Compute the median of a non-empty array, averaging the middle two elements if its length is even."""
    median = "(get(ordered, int((size(ordered) - 1) / 2)) + get(ordered, int(size(ordered) / 2))) / 2"
    return let("ordered", f"sort_array({values})", median)


def last_with_min_error(candidates: str, error_field: str) -> str:
    """Return the last struct in an array whose ``error_field`` is within ``EPSILON`` of the minimum."""
    is_near_min = (
        f"candidate.{error_field} <= array_min({candidates}.{error_field}) + {EPSILON}"
    )
    return f"try_element_at(filter({candidates}, candidate -> {is_near_min}), -1)"


def rmse(actual: str, forecast: str) -> str:
    """Aggregate: root mean squared error."""
    return f"sqrt(avg(pow({actual} - {forecast}, 2)))"


def mape(actual: str, forecast: str) -> str:
    """Aggregate: mean absolute percentage error over the rows whose actual is not zero."""
    return f"(100 * avg(abs({growth_rate(actual, forecast)})))"


def has_variance(value: str) -> str:
    """Aggregate: true if the range of the values is at least ``EPSILON``."""
    return f"(max({value}) - min({value}) >= {EPSILON})"


def correlation(left: str, right: str) -> str:
    """Aggregate: Pearson correlation. Returns null for a constant column, where ``corr`` would raise."""
    return f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
