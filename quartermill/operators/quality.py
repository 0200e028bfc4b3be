"""Data quality checks: integrity of the stored tables and completeness of the quarterly series."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from quartermill.functions.dates import QUARTER_DAYS, YEAR_DAYS, is_days_in_range
from quartermill.functions.expressions import (
    any_of,
    array_of,
    is_in,
    to_aliased_columns,
    struct_of,
)
from quartermill.functions.numbers import finite, rmse
from quartermill.operators.features import (
    IMPUTATION_FLAGS,
    PERIOD_WINDOW,
    LOOKBACK_WINDOW,
    EXPANDING_WINDOW,
    FULL_SERIES_WINDOW,
)
from quartermill.operators.merging import get_first_loaded_facts, find_duplicate_facts
from quartermill.operators.training import IS_CLEAN, MIN_CLEAN_ROWS
from quartermill.schemas import (
    ANNUAL,
    FACT_KEY,
    METRIC_COLUMNS,
    QUARTERLY,
    SERIES_KEY,
    TARGET,
)
from quartermill.sources.scratch import materialize

FACT_RULES = (
    "repeated_key",
    "unknown_company",
    "unknown_period_type",
    "missing_eps",
    "non_finite_figure",
)
COMPANY_RULES = ("no_metrics", "missing_name")

# Allows half a cent of rounding error in each of four quarters.
ANNUAL_TOLERANCE = 0.02


def find_rule_violations(facts_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return every fact or company row that violates an integrity rule, once per violated ``rule``.

    Duplicate keys and unknown symbols are computed from aggregates and materialized first. They are usually small
    enough for a broadcast join with the facts; otherwise, adaptive query execution can handle skew in that join.
    """
    key_counts_df = facts_df.groupBy(*FACT_KEY).agg(
        *to_aliased_columns(id="min(id)", copies="count(*)")
    )
    duplicate_keys_df = materialize(key_counts_df.filter("copies > 1"), "repeated-keys")
    symbols_df = facts_df.select("symbol").distinct()
    unknown_symbols_df = materialize(
        _anti_join_companies(symbols_df, companies_df), "unknown-symbols"
    )
    row_rules = {
        "unknown_period_type": f"NOT {is_in('period_type', [QUARTERLY, ANNUAL])}",
        "missing_eps": f"{finite('eps')} IS NULL",
        "non_finite_figure": any_of(
            f"{name} IS DISTINCT FROM {finite(name)}" for name in METRIC_COLUMNS
        ),
    }
    violated_rules_expr = array_of(
        f"if({condition}, '{rule}', NULL)" for rule, condition in row_rules.items()
    )
    violation_dfs = [
        facts_df.filter(any_of(row_rules.values())).selectExpr(
            "*", f"explode(array_compact({violated_rules_expr})) AS rule"
        ),
        find_duplicate_facts(facts_df, duplicate_keys_df).selectExpr(
            *facts_df.columns, "'repeated_key' AS rule"
        ),
        facts_df.join(unknown_symbols_df, "symbol", "left_semi").selectExpr(
            "*", "'unknown_company' AS rule"
        ),
        companies_df.join(symbols_df, "symbol", "left_anti").selectExpr(
            "*", "'no_metrics' AS rule"
        ),
        companies_df.filter("coalesce(name, '') = ''").selectExpr(
            "*", "'missing_name' AS rule"
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
    )


def summarize_rule_violations(
    facts_df: DataFrame, companies_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    """Return one row per rule with its checked and failed row counts."""
    labels_df = (
        violations_df.select("rule")
        .union(facts_df.selectExpr("'facts'"))
        .union(companies_df.selectExpr("'companies'"))
    )
    result_structs = (
        struct_of(
            rule=repr(rule),
            checked=f"coalesce(counts['{table}'], 0)",
            failed=f"coalesce(counts['{rule}'], 0)",
        )
        for table, rules in (("facts", FACT_RULES), ("companies", COMPANY_RULES))
        for rule in rules
    )
    return (
        labels_df.groupBy("rule")
        .count()
        .agg(
            *to_aliased_columns(
                counts="map_from_entries(collect_list(struct(rule, count)))"
            )
        )
        .selectExpr(f"inline({array_of(result_structs)})")
        .selectExpr("*", "failed = 0 AS passed")
    )


def find_orphan_symbols(
    facts_df: DataFrame, companies_df: DataFrame, decoded_profiles_df: DataFrame
) -> DataFrame:
    """Find symbols with facts but no company row, flagging those that can be repaired from a landed profile."""
    profile_aggs = to_aliased_columns(
        profile_replies="count(DISTINCT response_id)",
        repairable="bool_or(reason IS NULL)",
    )
    fact_aggs = to_aliased_columns(
        fact_rows="count(*)", first_period="min(period)", last_period="max(period)"
    )
    return (
        _anti_join_companies(facts_df.groupBy("symbol").agg(*fact_aggs), companies_df)
        .join(
            decoded_profiles_df.groupBy("symbol").agg(*profile_aggs), "symbol", "left"
        )
        .fillna({"profile_replies": 0, "repairable": False})
    )


def find_mistyped_symbols(
    tables: Mapping[str, DataFrame], companies_df: DataFrame
) -> DataFrame:
    """Find unknown symbols in each table that differ from a company's symbol only in case or surrounding whitespace."""
    normalized_symbol = r"upper(regexp_replace(symbol, r'^[\s\p{Z}]+|[\s\p{Z}]+$', ''))"
    labelled_dfs = (
        df.selectExpr(f"'{name}' AS source", "symbol") for name, df in tables.items()
    )
    occurrences_df = reduce(DataFrame.union, labelled_dfs)
    unknown_symbols_df = _anti_join_companies(
        occurrences_df.groupBy("source", "symbol").agg(
            *to_aliased_columns(mentions="count(*)")
        ),
        companies_df,
    )
    lookup_df = companies_df.groupBy(*to_aliased_columns(plain=normalized_symbol)).agg(
        *to_aliased_columns(likely_symbol="min(symbol)")
    )
    matched_df = unknown_symbols_df.selectExpr(
        "*", f"{normalized_symbol} AS plain"
    ).join(lookup_df, "plain")
    return matched_df.select("source", "symbol", "likely_symbol", "mentions")


def find_irregular_intervals(series_df: DataFrame) -> DataFrame:
    """Find pairs of consecutive rows that are not about a quarter apart, flagging those spanned by a growth target."""
    return (
        series_df.selectExpr(
            "*",
            *(
                f"lead({name}) OVER ({PERIOD_WINDOW}) AS next_{name}"
                for name in ("period", "eps")
            ),
        )
        .selectExpr("*", "datediff(next_period, period) AS days")
        .filter(f"NOT {is_days_in_range('days', QUARTER_DAYS)}")
        .selectExpr(
            *SERIES_KEY,
            "next_period",
            "days",
            f"if(days < {QUARTER_DAYS[0]}, 'short', 'gap') AS kind",
            "coalesce(eps <> 0 AND next_eps IS NOT NULL, false) AS has_target",
        )
    )


def compute_series_coverage(series_df: DataFrame) -> DataFrame:
    """Compute each symbol's date range, null counts per metric and runs of regularly spaced quarters."""
    metric_by_alias = dict(
        zip(
            ("missing_sales", "missing_eps", "missing_margin", "missing_debt"),
            METRIC_COLUMNS,
        )
    )
    run_aggs = to_aliased_columns(
        run_length="count(*)",
        run_end="max(period)",
        **{
            alias: f"count_if({metric} IS NULL)"
            for alias, metric in metric_by_alias.items()
        },
    )
    symbol_aggs = to_aliased_columns(
        quarters="sum(run_length)",
        first_period="min(run_start)",
        last_period="max(run_end)",
        **{alias: f"sum({alias})" for alias in metric_by_alias},
        runs="count(*)",
        longest_run="max(run_length)",
        longest_run_start="max_by(run_start, struct(run_length, run_start))",
    )
    return (
        series_df.selectExpr(
            "*", f"datediff(period, lag(period) OVER ({PERIOD_WINDOW})) AS step"
        )
        .selectExpr(
            "*",
            f"max(if({is_days_in_range('step', QUARTER_DAYS)}, NULL, period)) OVER ({EXPANDING_WINDOW}) AS run_start",
        )
        .groupBy("symbol", "run_start")
        .agg(*run_aggs)
        .groupBy("symbol")
        .agg(*symbol_aggs)
    )


def count_exclusion_reasons(features_df: DataFrame) -> DataFrame:
    """Count the feature rows used, and those excluded for each reason, per year."""
    reason_expr = f"""CASE WHEN current_eps IS NULL THEN 'no_eps'
                      WHEN current_eps = 0 THEN 'zero_eps'
                      WHEN {TARGET} IS NULL THEN 'no_target'
                      WHEN sales_growth_yoy IS NULL THEN 'no_yoy'
                      WHEN eps_momentum_qoq IS NULL THEN 'no_qoq'
                      WHEN net_margin IS NULL THEN 'no_margin'
                      WHEN total_debt_to_equity IS NULL THEN 'no_debt'
                      WHEN sum(int({IS_CLEAN})) OVER ({FULL_SERIES_WINDOW}) < {MIN_CLEAN_ROWS} THEN 'too_few_rows'
                      ELSE 'used' END"""
    return (
        features_df.selectExpr(
            "symbol", "year(period) AS year", f"{reason_expr} AS reason"
        )
        .groupBy("year", "reason")
        .agg(
            *to_aliased_columns(
                feature_rows="count(*)", symbols="count(DISTINCT symbol)"
            )
        )
        .selectExpr(
            "*", "feature_rows / sum(feature_rows) OVER (PARTITION BY year) AS share"
        )
    )


def compute_imputation_errors(series_df: DataFrame) -> DataFrame:
    """Compute MAE and RMSE per imputed metric and method by imputing observed values from the preceding four rows."""
    imputation_exprs, result_structs = [], []
    for name in IMPUTATION_FLAGS:
        imputation_exprs.append(f"avg({name}) OVER ({LOOKBACK_WINDOW}) AS mean_{name}")
        imputation_exprs.append(
            f"last({name}) IGNORE NULLS OVER ({LOOKBACK_WINDOW}) AS last_{name}"
        )
        actual = f"if(mean_{name} IS NULL, NULL, {name})"
        for method, imputed in {
            "trailing_mean": f"mean_{name}",
            "last_value": f"last_{name}",
            "zero": "0",
        }.items():
            error_aggs = {
                "cases": f"count({actual})",
                "mae": f"avg(abs({actual} - {imputed}))",
                "rmse": rmse(actual, imputed),
            }
            result_structs.append(
                struct_of(figure=repr(name), method=repr(method), **error_aggs)
            )
    summary_df = series_df.selectExpr("*", *imputation_exprs).agg(
        *to_aliased_columns(results=array_of(result_structs))
    )
    return summary_df.selectExpr("inline(results)")


def reconcile_annual_eps(facts_df: DataFrame) -> DataFrame:
    """Compare each annual EPS value with the sum of quarterly EPS for the year ending on its period."""
    year_window = f"PARTITION BY symbol ORDER BY day RANGE {YEAR_DAYS[0] - 1} PRECEDING"
    is_complete = "eps IS NOT NULL AND quarters = 4"
    status_expr = f"""CASE WHEN difference IS NULL THEN 'incomplete'
                      WHEN abs(difference) <= {ANNUAL_TOLERANCE} THEN 'match'
                      ELSE 'mismatch' END"""
    return (
        get_first_loaded_facts(
            facts_df.filter(is_in("period_type", [QUARTERLY, ANNUAL]))
        )
        .selectExpr(
            "*",
            "unix_date(period) AS day",
            f"if(period_type = '{QUARTERLY}', eps, NULL) AS part",
        )
        .selectExpr(
            "*",
            f"count(part) OVER ({year_window}) AS quarters",
            f"sum(part) OVER ({year_window}) AS summed",
        )
        .filter(f"period_type = '{ANNUAL}'")
        .selectExpr(
            *SERIES_KEY,
            "eps AS annual_eps",
            "quarters",
            f"if({is_complete}, round(summed, 6), NULL) AS quarterly_eps",
            f"if({is_complete}, round(eps - summed, 6), NULL) AS difference",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def _anti_join_companies(symbols_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Anti join via a left outer join, so that Catalyst does not push it below the aggregate onto all fact rows."""
    known_symbols_df = companies_df.selectExpr("symbol", "true AS is_known")
    return (
        symbols_df.join(known_symbols_df, "symbol", "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )
