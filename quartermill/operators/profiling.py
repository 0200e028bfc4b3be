"""Table-level profiling: feature correlations and staged row volumes."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.functions.dates import utc_date
from quartermill.functions.expressions import (
    array_of,
    comma_separated,
    to_aliased_columns,
    struct_of,
)
from quartermill.functions.numbers import correlation
from quartermill.operators.ranking import compute_average_ranks
from quartermill.operators.training import IS_CLEAN
from quartermill.schemas import FACT_KEY, PREDICTORS, TARGET
from quartermill.sources.scratch import materialize

# Values that are equal to this many decimal places are ranked as ties.
RANK_DECIMALS = 9

# HyperLogLog sketches of 2^15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15


def compute_pairwise_correlations(features_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair among the target and predictors, over all clean rows.

    Only distinct values are ranked, and the ranks are joined back, so any number of rows can share a value.
    """
    columns = sorted((TARGET, *PREDICTORS))
    column_pairs = list(combinations(columns, 2))
    correlations_expr = array_of(
        correlation(left, right) for left, right in column_pairs
    )
    clean_df = materialize(features_df.filter(IS_CLEAN).select(*columns), "clean-rows")
    rounded_df = clean_df.selectExpr(
        *(f"rint({name} * 1e{RANK_DECIMALS}) AS {name}" for name in columns)
    )
    result_structs = (
        struct_of(
            column_a=repr(left),
            column_b=repr(right),
            clean_rows="clean_rows",
            pearson=f"if(by_rank[{index}] IS NULL, NULL, by_value[{index}])",
            spearman=f"by_rank[{index}]",
        )
        for index, (left, right) in enumerate(column_pairs)
    )
    return (
        _replace_with_ranks(rounded_df)
        .agg(*to_aliased_columns(clean_rows="count(*)", by_rank=correlations_expr))
        .withColumn("by_value", clean_df.selectExpr(correlations_expr).scalar())
        .selectExpr(f"inline({array_of(result_structs)})")
    )


def estimate_monthly_redundancy(staged_df: DataFrame) -> DataFrame:
    """Return the delivered row count and approximate distinct symbol and key counts per UTC month.

    The monthly sketches are built in a single pass, then unioned to give the cumulative key count.
    """
    monthly_aggs = to_aliased_columns(
        delivered_rows="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
        keys=f"hll_sketch_agg(xxhash64({comma_separated(*FACT_KEY)}), {SKETCH_BITS})",
    )
    return (
        staged_df.filter("period IS NOT NULL")
        .groupBy(*to_aliased_columns(month=f"trunc({utc_date('fetched_at')}, 'month')"))
        .agg(*monthly_aggs)
        .selectExpr(
            "month",
            "delivered_rows",
            "hll_sketch_estimate(symbols) AS approx_symbols",
            "hll_sketch_estimate(keys) AS approx_keys",
            "hll_sketch_estimate(hll_union_agg(keys) OVER (ORDER BY month)) AS approx_keys_to_date",
        )
    )


def find_heavy_hitters(staged_df: DataFrame, min_share: float) -> DataFrame:
    """Find symbols with at least ``min_share`` of the rows. Exact counts combine map-side, so no sketch is needed."""
    return (
        staged_df.groupBy("symbol")
        .agg(*to_aliased_columns(approx_rows="count(*)"))
        .withColumn("total_rows", staged_df.selectExpr("count(*)").scalar())
        .selectExpr(
            "symbol",
            "approx_rows",
            "approx_rows / total_rows AS approx_share",
            "total_rows",
        )
        .filter(F.col("approx_share") >= min_share)
    )


def _replace_with_ranks(df: DataFrame) -> DataFrame:
    """Replace every value with its average rank within its column."""
    values_df = df.selectExpr(
        f"posexplode({array_of(df.columns)}) AS (variable, value)"
    )
    ranks_df = materialize(compute_average_ranks(values_df, ["variable"]), "ranks")
    for index, name in enumerate(df.columns):
        lookup_df = ranks_df.filter(f"variable = {index}").selectExpr(
            "value", f"rank AS {name}"
        )
        df = df.withColumnRenamed(name, "value").join(lookup_df, "value").drop("value")
    return df
