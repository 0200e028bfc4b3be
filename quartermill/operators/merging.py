"""Reconcile incoming rows with stored ones: inserts, upserts, deduplication, restatements and point-in-time views.

Both sides are reduced to one row per key before joining, so a key with millions of duplicates causes no join skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quartermill.functions.dates import utc_date
from quartermill.functions.expressions import (
    any_of,
    array_of,
    comma_separated,
    to_aliased_columns,
    struct_of,
)
from quartermill.functions.numbers import finite, nullify_non_finite_metrics
from quartermill.operators.keys import first_per_key, last_per_key
from quartermill.schemas import COMPANY_ATTRIBUTES, FACT_KEY, METRIC_COLUMNS, QUARTERLY

# Columns that order responses and staged rows from oldest to newest.
RESPONSE_ORDER = ("fetched_at", "response_id")
STAGED_ORDER = ("fetched_at", "record_id")


def clean_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Drop staged rows without a period and replace non-finite metrics with null."""
    return staged_df.filter("period IS NOT NULL").withColumns(
        nullify_non_finite_metrics()
    )


def get_first_loaded_facts(facts_df: DataFrame) -> DataFrame:
    """Return the first-loaded fact row per key, with non-finite metrics replaced with null."""
    return first_per_key(facts_df, FACT_KEY, ["id"]).withColumns(
        nullify_non_finite_metrics()
    )


def get_latest_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Return the most recently fetched staged row per key, after applying ``clean_staged_rows``."""
    return last_per_key(clean_staged_rows(staged_df), FACT_KEY, STAGED_ORDER)


def get_first_candidates(
    candidates_df: DataFrame, facts_df: DataFrame, landing_id_col: str
) -> DataFrame:
    """Return the metrics with the lowest ``landing_id_col`` per candidate key, flagging existing keys as ``is_stored``.

    Stored keys are unioned in with a null landing id, so deduplication and the existence check share one shuffle.
    """
    metric_aggs = {name: f"min_by({name}, {landing_id_col})" for name in METRIC_COLUMNS}
    return (
        candidates_df.unionByName(facts_df.select(*FACT_KEY), allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            *to_aliased_columns(
                **metric_aggs,
                **{landing_id_col: f"min({landing_id_col})"},
                is_stored=f"bool_or({landing_id_col} IS NULL)",
            )
        )
        .filter(f"{landing_id_col} IS NOT NULL")
    )


def filter_earliest_candidates(
    candidates_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    landing_id_col: str,
) -> DataFrame:
    """Return the earliest candidate per key, unless a stored row for that key has a lower or equal landing id."""
    metric_aggs = {name: f"min_by({name}, {landing_id_col})" for name in METRIC_COLUMNS}
    return (
        candidates_df.unionByName(
            stored_df.selectExpr(*key_cols, f"{landing_id_col} AS stored_id"),
            allowMissingColumns=True,
        )
        .groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                **metric_aggs,
                **{landing_id_col: f"min({landing_id_col})"},
                stored_id="min(stored_id)",
            )
        )
        .filter(f"stored_id IS NULL OR {landing_id_col} < stored_id")
        .drop("stored_id")
    )


def merge_facts(facts_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Upsert the latest staged metrics, returning one row per key with its ``action``. Inserts have no ``id`` yet."""
    return _upsert(
        get_first_loaded_facts(facts_df),
        get_latest_staged_rows(staged_df),
        FACT_KEY,
        METRIC_COLUMNS,
    )


def merge_companies(companies_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Upsert the latest profile attributes, returning one row per symbol with its ``action``."""
    return _upsert(
        companies_df,
        last_per_key(profiles_df, ["symbol"], RESPONSE_ORDER),
        ["symbol"],
        COMPANY_ATTRIBUTES,
    )


def get_latest_with_first_seen(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    first_seen_col: str,
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with ``first_seen_col`` set to its minimum for that key.

    The operation is associative and idempotent, so partial results can be merged in any grouping, even with duplicates.
    """
    value_cols = [
        name for name in df.columns if name not in (*key_cols, first_seen_col)
    ]
    latest_expr = f"max_by(struct({comma_separated(*value_cols)}), struct({comma_separated(*order_cols)}))"
    return (
        df.groupBy(*key_cols)
        .agg(
            *to_aliased_columns(
                latest=latest_expr, **{first_seen_col: f"min({first_seen_col})"}
            )
        )
        .selectExpr(
            *(f"latest.{name}" if name in value_cols else name for name in df.columns)
        )
    )


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the first-loaded row per key, adding the number of ``copies`` and whether they are ``conflicting``."""
    metric_aggs = {name: f"min_by({name}, id)" for name in METRIC_COLUMNS}
    has_conflict = any_of(
        f"count({name}) NOT IN (0, count(*)) OR NOT min({name}) <=> max({name})"
        for name in METRIC_COLUMNS
    )
    return (
        facts_df.withColumns(nullify_non_finite_metrics())
        .groupBy(*FACT_KEY)
        .agg(
            *to_aliased_columns(
                id="min(id)", **metric_aggs, copies="count(*)", conflicting=has_conflict
            )
        )
        .selectExpr(*facts_df.columns, "copies", "conflicting")
    )


def find_duplicate_facts(facts_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the fact rows that share a key with a row in ``originals_df`` but have a different ``id``."""
    original_ids_df = originals_df.selectExpr(*FACT_KEY, "id AS kept_id")
    return (
        facts_df.join(original_ids_df, list(FACT_KEY))
        .filter("id <> kept_id")
        .selectExpr(*facts_df.columns, "kept_id")
    )


def find_restatements(facts_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the latest non-null staged value per stored key and metric, where it fills or changes the stored value."""
    latest_non_null_aggs = {
        f"latest_{name}": f"max(if({name} IS NULL, NULL, struct({comma_separated(*STAGED_ORDER, name)})))"
        for name in METRIC_COLUMNS
    }
    comparisons = (
        struct_of(
            figure=repr(name),
            stored_value=name,
            latest_value=f"latest_{name}.{name}",
            fetched_at=f"latest_{name}.fetched_at",
        )
        for name in METRIC_COLUMNS
    )
    return (
        get_first_loaded_facts(facts_df)
        .join(
            clean_staged_rows(staged_df)
            .groupBy(*FACT_KEY)
            .agg(*to_aliased_columns(**latest_non_null_aggs)),
            list(FACT_KEY),
        )
        .selectExpr(*FACT_KEY, f"inline({array_of(comparisons)})")
        .filter(
            "latest_value IS NOT NULL AND latest_value IS DISTINCT FROM stored_value"
        )
        .selectExpr(
            "*",
            "if(stored_value IS NULL, 'filled', 'restated') AS kind",
            "try_divide(latest_value - stored_value, abs(stored_value)) AS relative_change",
        )
    )


def get_stored_eps(facts_df: DataFrame) -> DataFrame:
    """Return the first-loaded EPS per key as ``stored_eps``, dropping keys where it is null or non-finite."""
    return (
        facts_df.groupBy(*FACT_KEY)
        .agg(*to_aliased_columns(stored_eps=finite("min_by(eps, id)")))
        .filter("stored_eps IS NOT NULL")
    )


def find_eps_conflicts(stored_eps_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return each distinct staged EPS value that differs from its key's ``stored_eps``, with its first fetch time."""
    return (
        clean_staged_rows(staged_df)
        .groupBy(*FACT_KEY, "eps")
        .agg(*to_aliased_columns(first_seen_at="min(fetched_at)"))
        .join(stored_eps_df, list(FACT_KEY))
        .filter("eps <> stored_eps")
        .selectExpr(
            *FACT_KEY,
            "eps AS new_eps",
            "stored_eps",
            "first_seen_at",
            "signum(eps) * signum(stored_eps) < 0 AS sign_changed",
        )
    )


def get_latest_quarter_as_of(
    staged_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return each symbol's latest quarter as known strictly before each cutoff (midnight UTC).

    Rows are pre-aggregated by the first cutoff after their fetch, and only the aggregates are exploded to later cutoffs.
    Each collected set of periods is bounded by the calendar, however often the symbol is fetched.
    """
    cutoffs_expr, first_cutoff_expr = _build_cutoff_expressions(cutoffs)
    latest_cols = (
        f"newest.{name}" for name in ("period", *METRIC_COLUMNS, "fetched_at")
    )
    return (
        clean_staged_rows(staged_df)
        .filter(f"period_type = '{QUARTERLY}'")
        .groupBy("symbol", *to_aliased_columns(first_cutoff=first_cutoff_expr))
        .agg(
            *to_aliased_columns(
                newest=f"max(struct({comma_separated('period', *STAGED_ORDER, *METRIC_COLUMNS)}))",
                periods="collect_set(period)",
            )
        )
        .selectExpr("*", f"explode({cutoffs_expr}) AS as_of")
        .filter("as_of >= first_cutoff")
        .groupBy("as_of", "symbol")
        .agg(
            *to_aliased_columns(
                newest="max(newest)",
                periods_known="bigint(size(array_distinct(flatten(collect_list(periods)))))",
            )
        )
        .selectExpr("as_of", "symbol", *latest_cols, "periods_known")
    )


def get_series_as_of(
    facts_df: DataFrame, staged_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the metrics per ``as_of`` cutoff and key after upserting the rows fetched strictly before that cutoff.

    Rows are deduplicated by key and the first cutoff after their fetch, and only then exploded to later cutoffs.
    """
    cutoffs_expr, first_cutoff_expr = _build_cutoff_expressions(cutoffs)
    fetched_df = (
        clean_staged_rows(staged_df)
        .selectExpr("*", f"{first_cutoff_expr} AS since")
        .filter("since IS NOT NULL")
    )
    versions_df = last_per_key(fetched_df, [*FACT_KEY, "since"], STAGED_ORDER)
    valid_to_expr = f"lead(since) OVER (PARTITION BY {comma_separated(*FACT_KEY)} ORDER BY since NULLS FIRST)"
    is_current = (
        "(since IS NULL OR day >= since) AND (superseded IS NULL OR day < superseded)"
    )
    return (
        versions_df.unionByName(
            get_first_loaded_facts(facts_df), allowMissingColumns=True
        )
        .selectExpr("*", f"{valid_to_expr} AS superseded")
        .selectExpr(
            f"explode(filter({cutoffs_expr}, day -> {is_current})) AS as_of",
            *FACT_KEY,
            *METRIC_COLUMNS,
        )
    )


def _build_cutoff_expressions(cutoffs: Sequence[date]) -> tuple[str, str]:
    """Build SQL expressions for the array of cutoffs and for the first cutoff after a row's ``fetched_at``."""
    date_literals = [f"DATE '{cutoff.isoformat()}'" for cutoff in sorted(set(cutoffs))]
    when_clauses = (
        f"WHEN {utc_date('fetched_at')} < {literal} THEN {literal}"
        for literal in date_literals
    )
    return array_of(date_literals), f"CASE {' '.join(when_clauses)} END"


def _upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge two DataFrames with unique keys. A source row overwrites all ``value_cols``, even with nulls."""
    action_expr = f"""CASE WHEN is_stored IS NULL THEN 'inserted'
                      WHEN arrival <> struct({comma_separated(*value_cols)}) THEN 'updated'
                      ELSE 'unchanged' END"""
    merged_exprs = {
        name: f"if(arrival IS NULL, {name}, arrival.{name}) AS {name}"
        for name in value_cols
    }
    return (
        target_df.selectExpr("*", "true AS is_stored")
        .join(
            source_df.selectExpr(
                *key_cols, f"struct({comma_separated(*value_cols)}) AS arrival"
            ),
            list(key_cols),
            "full",
        )
        .selectExpr(
            *(merged_exprs.get(name, name) for name in target_df.columns),
            f"{action_expr} AS action",
        )
    )
