"""Exact ranks and medians for groups of any size.

A ranking window or ``median`` processes an entire group in a single task. This module first counts values in
order-preserving buckets, so a task only processes one bucket, or one count per bucket.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quartermill.functions.expressions import comma_separated, to_aliased_columns
from quartermill.functions.numbers import magnitude_bucket
from quartermill.sources.scratch import materialize

# Maximum number of values sorted in a single task to resolve a median.
MAX_BUCKET_ROWS = 200_000

_SPLITS_PER_PASS = 1024


def with_preceding_weight(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Add ``weight_before``, the sum of ``weight`` over the key's preceding rows, and the key's ``total_weight``.

    ``order_cols`` must be unique within a key, and ``bucket_expr`` must be non-decreasing in that order. ``df`` is
    scanned twice.
    """
    group_cols = [*key_cols, "bucket"]
    bucketed = df.selectExpr("*", f"{bucket_expr} AS bucket")
    offsets = _with_running_total(
        bucketed.groupBy(*group_cols).agg(*to_aliased_columns(size="sum(weight)")),
        key_cols,
    )
    bucket_window = f"PARTITION BY {comma_separated(*group_cols)} ORDER BY {comma_separated(*order_cols)} ROWS UNBOUNDED PRECEDING"
    return (
        bucketed.selectExpr(
            "*", f"sum(weight) OVER ({bucket_window}) - weight AS before_in_bucket"
        )
        .join(offsets, group_cols)
        .selectExpr(
            *df.columns,
            "below + before_in_bucket AS weight_before",
            "total AS total_weight",
        )
    )


def compute_average_ranks(values_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the 1-based ``rank`` of each distinct ``value`` per key. Ties get their average rank."""
    value_counts = materialize(
        values_df.groupBy(*key_cols, "value").agg(
            *to_aliased_columns(weight="count(*)")
        ),
        "value-counts",
    )
    ranked = with_preceding_weight(
        value_counts, key_cols, ["value"], magnitude_bucket("value", 1024)
    )
    return ranked.selectExpr(
        *key_cols, "value", "weight_before + (weight + 1) / 2 AS rank"
    )


def get_values_at_ranks(
    value_counts: DataFrame, key_cols: Sequence[str], ranks_expr: str
) -> DataFrame:
    """Return each key's ``total_weight`` and ``found``, an ascending array of the values at the given ranks.

    ``value_counts`` holds the ``weight`` of each distinct ``value``. ``ranks_expr`` is a SQL array of 1-based ranks and
    may reference ``total_weight``.
    """
    contains_rank = "weight_before < place AND place <= weight_before + weight"
    return (
        with_preceding_weight(
            value_counts, key_cols, ["value"], magnitude_bucket("value", 256)
        )
        .selectExpr(
            "*", f"explode(filter({ranks_expr}, place -> {contains_rank})) AS place"
        )
        .groupBy(*key_cols, "total_weight")
        .agg(*to_aliased_columns(found="sort_array(collect_list(value))"))
    )


def compute_exact_medians(
    values_df: DataFrame,
    key_cols: Sequence[str],
    groups_expr: str,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Compute the ``median`` of the non-null ``value`` rows for each ``group``. Groups may overlap, as in a rollup.

    ``key_cols`` must be non-null, and ``groups_expr`` maps them to the array of groups a row belongs to. Per-key
    histograms are merged to find the bucket containing each group's median. A bucket with more than ``max_bucket_rows``
    values is split repeatedly until it fits or holds a single distinct value, so only histograms and small buckets are
    shuffled. ``values_df`` is read two or three times and should be cheap to scan.
    """
    values_df = values_df.filter("value IS NOT NULL").selectExpr(
        "*", f"{magnitude_bucket('value', 8)} AS bucket"
    )
    key_histograms = materialize(
        _build_histogram(values_df, key_cols), "median-buckets"
    ).selectExpr("*", f"explode({groups_expr}) AS group")
    group_histograms = key_histograms.groupBy("group", "bucket").agg(
        *to_aliased_columns(size="sum(size)", low="min(low)", high="max(high)")
    )
    median_positions = ("(total - 1) DIV 2 AS lower", "total DIV 2 AS upper")
    median_buckets = _find_median_buckets(
        _with_running_total(group_histograms, ["group"]).selectExpr(
            "*", *median_positions
        )
    )
    # List each median bucket once per contributing key, so a single join finds all median buckets for a value.
    join_keys = [*key_cols, "bucket"]
    buckets_by_key = key_histograms.select(*join_keys, "group").join(
        median_buckets.hint("merge"), ["group", "bucket"]
    )
    median_buckets = materialize(buckets_by_key, "median-bands")
    medians = []
    while True:
        medians.append(
            _resolve_medians(
                values_df,
                median_buckets.filter(f"size <= {max_bucket_rows:d}"),
                join_keys,
            )
        )
        oversized = median_buckets.filter(f"size > {max_bucket_rows:d}")
        if oversized.isEmpty():
            return reduce(DataFrame.union, medians)
        normalized_value = "nanvl((value - low) / (high - low), double(value > low))"
        rebucket_exprs = (
            "group",
            "lower",
            "upper",
            "value",
            f"floor({normalized_value} * {_SPLITS_PER_PASS}) AS bucket",
        )
        remaining = materialize(
            values_df.join(oversized, join_keys).selectExpr(*rebucket_exprs),
            "median-candidates",
        )
        histogram = _with_running_total(
            _build_histogram(remaining, ["group", "lower", "upper"]), ["group"]
        )
        median_buckets = materialize(_find_median_buckets(histogram), "median-bands")
        values_df = remaining.drop("lower", "upper")
        join_keys = ["group", "bucket"]


def _build_histogram(values_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return values_df.groupBy(*key_cols, "bucket").agg(
        *to_aliased_columns(size="count(*)", low="min(value)", high="max(value)")
    )


def _with_running_total(buckets: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the sum of ``size`` over the key's preceding buckets (``below``) and over all its buckets (``total``)."""
    window_spec = f"PARTITION BY {comma_separated(*key_cols)} ORDER BY bucket"
    return buckets.selectExpr(
        "*",
        f"sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - size AS below",
        f"sum(size) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )


def _find_median_buckets(histogram: DataFrame) -> DataFrame:
    """Find the bucket containing each group's median positions, ``lower`` and ``upper``, and make them relative to it.

    If the positions span two buckets, or fall in a bucket of identical values, ``low`` and ``high`` are the two middle
    values and ``size`` is 0 because no further search is needed.
    """
    bucket_aggs = to_aliased_columns(
        bucket="min(bucket)",
        low="least(min(high), max(low))",
        high="greatest(min(high), max(low))",
        size="if(count(*) = 1 AND min(low) < max(high), sum(size), 0)",
        lower="max(lower - below)",
        upper="max(upper - below)",
    )
    return (
        histogram.filter("below <= upper AND lower < below + size")
        .groupBy("group")
        .agg(*bucket_aggs)
    )


def _resolve_medians(
    values_df: DataFrame, small_buckets: DataFrame, join_keys: list[str]
) -> DataFrame:
    medians_from_bounds = (
        small_buckets.filter("size = 0")
        .selectExpr("group", "low / 2 + high / 2 AS median")
        .distinct()
    )
    medians_from_sort = (
        values_df.join(small_buckets.filter("size > 0"), join_keys)
        .groupBy("group", "lower", "upper")
        .agg(*to_aliased_columns(band="sort_array(collect_list(value))"))
        .selectExpr("group", "band[int(lower)] / 2 + band[int(upper)] / 2 AS median")
    )
    return medians_from_bounds.union(medians_from_sort)
