"""Reports and samples by sector. Sectors can be heavily skewed, so an entire sector is never sorted at once."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from quartermill.functions.dates import quarter_label
from quartermill.functions.expressions import (
    array_of,
    comma_separated,
    to_aliased_columns,
    struct_of,
)
from quartermill.operators.features import PERIOD_WINDOW
from quartermill.operators.ranking import compute_exact_medians, with_preceding_weight
from quartermill.operators.symbol_models import PERCENTAGE_ERRORS
from quartermill.schemas import PREDICTORS, QUARTERLY, SERIES_KEY, TARGET
from quartermill.sources.scratch import materialize

# Placeholder labels for a missing sector and for total rows.
NO_SECTOR = "(none)"
ALL = "(all)"

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def with_sector(df: DataFrame, companies: DataFrame, *attributes: str) -> DataFrame:
    """Add each symbol's ``sector``, which is never null, and any additional company attributes."""
    return df.join(
        companies.select("symbol", "sector", *attributes), "symbol", "left"
    ).fillna({"sector": NO_SECTOR})


def compute_quarterly_medians(features: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute exact predictor medians by sector and calendar quarter, with subtotals and a grand total."""
    with_quarter = features.selectExpr("*", f"{quarter_label('period')} AS quarter")
    with_previous_quarter = with_quarter.selectExpr(
        "*", f"lag(quarter) OVER ({PERIOD_WINDOW}) AS previous"
    )
    # Flagging each symbol's first row, overall and per quarter, turns the distinct counts into plain sums.
    first_row_flags = (
        "previous IS NULL AS opens_series",
        "previous IS DISTINCT FROM quarter AS opens_quarter",
    )
    flagged = with_sector(with_previous_quarter, companies).selectExpr(
        "sector", "quarter", *PREDICTORS, *first_row_flags
    )
    agg_exprs = {
        "feature_rows": "count(*)",
        "symbols": "count_if(if(label.quarter IS NULL, opens_series, opens_quarter))",
    }
    return _summarize_with_totals(
        materialize(flagged, "sector-quarters"),
        ["sector", "quarter"],
        agg_exprs,
        PREDICTORS,
    )


def build_scorecard(verdicts: DataFrame, companies: DataFrame) -> DataFrame:
    """Report how often the regression beats the baseline and the median percentage errors, by sector and overall."""
    sector_verdicts = with_sector(verdicts, companies).select(
        "sector", "verdict", *PERCENTAGE_ERRORS
    )
    evaluated_count = "count_if(verdict <> 'INSUFFICIENT_DATA')"
    beats_count = "count_if(verdict = 'BEATS')"
    agg_exprs = {
        "symbols": "count(*)",
        "evaluated": evaluated_count,
        "beats": beats_count,
        "beat_share": f"try_divide({beats_count}, {evaluated_count})",
    }
    return _summarize_with_totals(
        materialize(sector_verdicts, "sector-verdicts"),
        ["sector"],
        agg_exprs,
        list(PERCENTAGE_ERRORS),
    )


def find_growth_leaders(
    features: DataFrame, companies: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` symbols by sales growth in each sector and calendar quarter.

    Candidates are counted in a separate aggregation so that Spark can apply the top-N limit within each task before
    the shuffle. The ranking and the count read the same materialized rows, so the features are computed once.
    """
    group_cols = ["sector", "quarter"]
    latest_in_quarter = (
        features.filter("sales_growth_yoy IS NOT NULL")
        .selectExpr(
            *SERIES_KEY, "sales_growth_yoy", f"{quarter_label('period')} AS quarter"
        )
        .selectExpr("*", f"lead(quarter) OVER ({PERIOD_WINDOW}) AS following")
        .filter("following IS DISTINCT FROM quarter")
    )
    candidates = materialize(
        with_sector(latest_in_quarter.drop("following"), companies, "name"),
        "growth-entrants",
    )
    rank_window = "PARTITION BY sector, quarter ORDER BY sales_growth_yoy DESC, symbol"
    return (
        candidates.selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {top_n:d}")
        .join(
            candidates.groupBy(*group_cols).agg(
                *to_aliased_columns(candidates="count(*)")
            ),
            group_cols,
        )
        .select(
            *group_cols,
            "place",
            "symbol",
            "name",
            "period",
            "sales_growth_yoy",
            "candidates",
        )
    )


def compute_feature_quantiles(features: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the exact count, minimum and maximum, and approximate quantiles per sector and feature."""
    probabilities = comma_separated(*map(str, QUANTILES.values()))
    summaries = (
        struct_of(
            feature=repr(name),
            value_count=f"count({name})",
            min_value=f"min({name})",
            max_value=f"max({name})",
            quantiles=f"percentile_approx({name}, array({probabilities}), {QUANTILE_ACCURACY})",
        )
        for name in (TARGET, *PREDICTORS)
    )
    return (
        with_sector(features, companies)
        .groupBy("sector")
        .agg(*to_aliased_columns(summaries=array_of(summaries)))
        .selectExpr("sector", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def stratified_symbols(
    facts: DataFrame, companies: DataFrame, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``downsample_factor`` symbols per sector, rounded up, taking the lowest seeded hashes."""
    quarterly_facts = facts.filter(f"period_type = '{QUARTERLY}'")
    symbols = quarterly_facts.groupBy("symbol").agg(
        *to_aliased_columns(quarters="count(DISTINCT period)")
    )
    hashed_symbols = with_sector(symbols, companies).selectExpr(
        "*", f"xxhash64({seed:d}, symbol) AS lot", "1 AS weight"
    )
    sample_size = f"ceil(sector_symbols / {downsample_factor:d})"
    return (
        with_preceding_weight(
            materialize(hashed_symbols, "sector-symbols"),
            ["sector"],
            ["lot", "symbol"],
            "shiftright(lot, 48)",
        )
        .withColumnRenamed("total_weight", "sector_symbols")
        .filter(f"weight_before < {sample_size}")
        .selectExpr(
            "symbol",
            "sector",
            "sector_symbols",
            "quarters",
            f"sector_symbols / {sample_size} AS weight",
        )
    )


def _summarize_with_totals(
    df: DataFrame,
    dimensions: Sequence[str],
    agg_exprs: Mapping[str, str],
    median_cols: Sequence[str],
) -> DataFrame:
    """Build a cube of ``agg_exprs`` and exact medians of ``median_cols``. Empty input still yields a grand total row.

    The aggregates may reference ``label``, a struct of the group's dimensions in which null denotes a total.
    """
    grouping_sets = product(*((name, "string(NULL)") for name in dimensions))
    *group_labels, grand_total_label = labels = [
        struct_of(**dict(zip(dimensions, grouping_set)))
        for grouping_set in grouping_sets
    ]
    aggregated = (
        df.selectExpr("*", f"explode({array_of(group_labels)}) AS label")
        .groupBy("label")
        .agg(*to_aliased_columns(**agg_exprs))
        .union(
            df.selectExpr("*", f"{grand_total_label} AS label").agg(
                *to_aliased_columns(label=grand_total_label, **agg_exprs)
            )
        )
    )
    values_df = df.selectExpr(
        *dimensions, f"posexplode({array_of(median_cols)}) AS (variable, value)"
    )
    groups_expr = array_of(
        struct_of(label=label, variable="variable") for label in labels
    )
    median_aggs = {
        f"median_{name}": f"max(if(variable = {index}, median, NULL))"
        for index, name in enumerate(median_cols)
    }
    medians_by_variable = compute_exact_medians(
        values_df, [*dimensions, "variable"], groups_expr
    ).selectExpr("group.*", "median")
    return aggregated.join(
        medians_by_variable.groupBy("label").agg(*to_aliased_columns(**median_aggs)),
        "label",
        "left",
    ).selectExpr(
        *(f"coalesce(label.{name}, '{ALL}') AS {name}" for name in dimensions),
        *agg_exprs,
        *median_aggs,
    )
