"""Group consecutive fetches into runs (gaps and islands): attribute versions, metric revisions and retry chains.

A continuously polled symbol has an unbounded number of fetches, so its history cannot be processed in a single window
partition. Skewed symbols are range-partitioned into slices of roughly equal size, which are collapsed in parallel and
then merged using one summary row per slice. All other symbols need a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartermill.functions.expressions import (
    all_of,
    comma_separated,
    to_aliased_columns,
)
from quartermill.sources.scratch import materialize

# Symbols with more rows than this are range-partitioned. A single task handles up to this many in about a second.
SKEW_THRESHOLD_ROWS = 200_000

# With more skewed symbols than this, all symbols are range-partitioned instead of listing the skewed ones.
MAX_LISTED_SYMBOLS = 1_000


@dataclass(frozen=True)
class RunSpec:
    """Specification for grouping consecutive rows into runs.

    Rows are grouped by ``key``, which must include ``symbol``, and ordered by ``fetched_at``, then ``row_id``; rows
    with the same id are duplicates. ``continues`` takes SQL references to two consecutive rows, each a struct of the
    ordering columns and ``values``, and returns the condition under which the second row continues the first row's run.
    """

    key: Sequence[str]
    row_id: str
    values: Sequence[str]
    continues: Callable[[str, str], str]

    def runs(self, rows: DataFrame, skew_filter: Column | None) -> DataFrame:
        """Return one row per run: key, 1-based ``version``, ``opening`` and ``closing`` rows, ``size``, ``next_start``.

        ``skew_filter`` selects the symbols to range-partition (see ``build_skewed_symbol_filter``); it never affects
        the result.
        """
        rows = rows.selectExpr(*self.key, "fetched_at", self.row_id, *self.values)
        if skew_filter is None:
            return self._collapse(rows, self.key)
        return self.runs(rows.filter(~skew_filter), None).unionByName(
            self._sliced_runs(rows.filter(skew_filter))
        )

    def _joins(self, previous_row: str, current_row: str) -> str:
        return f"coalesce({previous_row} IS NOT NULL AND {self.continues(previous_row, current_row)}, false)"

    def _collapse(self, rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Collapse rows into runs: keep run starts and each group's last row, then find each run's end with ``lead``."""
        window_spec = f"PARTITION BY {comma_separated(*group_cols)} ORDER BY fetched_at, {self.row_id}"
        row_struct = (
            f"struct({comma_separated('fetched_at', self.row_id, *self.values)})"
        )
        is_duplicate = f"previous.{self.row_id} <=> {self.row_id}"
        return (
            rows.selectExpr(
                "*",
                f"lag({row_struct}) OVER ({window_spec}) AS previous",
                f"bigint(dense_rank() OVER ({window_spec})) AS place",
                f"lead({self.row_id}) OVER ({window_spec}) IS NULL AS is_last",
            )
            .selectExpr(
                "*",
                f"NOT ({is_duplicate} OR {self._joins('previous', row_struct)}) AS is_start",
            )
            .filter("is_start OR is_last")
            .selectExpr(
                *group_cols,
                "is_start",
                f"row_number() OVER ({window_spec}) AS version",
                f"{row_struct} AS opening",
                f"coalesce(lead(if(is_start, previous, {row_struct})) OVER ({window_spec}), {row_struct}) AS closing",
                f"coalesce(lead(if(is_start, place, place + 1)) OVER ({window_spec}), place + 1) - place AS size",
                f"lead(if(is_start, fetched_at, NULL)) OVER ({window_spec}) AS next_start",
            )
            .filter("is_start")
            .drop("is_start")
        )

    def _sliced_runs(self, rows: DataFrame) -> DataFrame:
        group_cols = [*self.key, "slice"]
        partitioned = rows.distinct().repartitionByRange(
            *self.key, "fetched_at", self.row_id
        )
        # Spark resamples the range boundaries for every job, so materialize the partial runs before reusing them.
        partial_runs = materialize(
            self._collapse(
                partitioned.withColumn("slice", F.spark_partition_id()), group_cols
            ),
            "run-pieces",
        )
        window_spec = f"PARTITION BY {comma_separated(*self.key)} ORDER BY slice"
        slice_offsets = (
            partial_runs.groupBy(*group_cols)
            .agg(
                *to_aliased_columns(
                    opening="min(opening)", closing="max(closing)", pieces="count(*)"
                )
            )
            .selectExpr("*", f"lag(closing) OVER ({window_spec}) AS previous")
            .selectExpr(
                *group_cols,
                f"sum(pieces - int({self._joins('previous', 'opening')})) OVER ({window_spec}) - pieces AS runs_before",
                f"lead(opening.fetched_at) OVER ({window_spec}) AS next_slice_start",
            )
        )
        merge_aggs = to_aliased_columns(
            opening="min(opening)",
            closing="max(closing)",
            size="sum(size)",
            next_start="max_by(coalesce(next_start, next_slice_start), slice)",
        )
        version = to_aliased_columns(version="int(version + runs_before)")
        return (
            partial_runs.join(slice_offsets, group_cols)
            .groupBy(*self.key, *version)
            .agg(*merge_aggs)
        )


def build_unchanged_run_spec(
    key: Sequence[str], row_id: str, value_cols: Sequence[str]
) -> RunSpec:
    """Build a spec whose runs continue while all ``value_cols`` are unchanged, using null-safe equality."""

    def values_match(previous_row: str, current_row: str) -> str:
        return all_of(
            f"{previous_row}.{name} <=> {current_row}.{name}" for name in value_cols
        )

    return RunSpec(key, row_id, value_cols, values_match)


def build_skewed_symbol_filter(
    rows: DataFrame, max_rows: int = SKEW_THRESHOLD_ROWS
) -> Column | None:
    """Return a filter matching at least the symbols with more than ``max_rows`` rows, or None if there are none."""
    skewed_counts = rows.groupBy("symbol").count().filter(F.col("count") > max_rows)
    skewed_symbols = [row.symbol for row in skewed_counts.take(MAX_LISTED_SYMBOLS + 1)]
    if not skewed_symbols:
        return None
    return (
        F.col("symbol").isin(skewed_symbols)
        if len(skewed_symbols) <= MAX_LISTED_SYMBOLS
        else F.lit(True)
    )
